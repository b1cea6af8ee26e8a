"""Byte pair merges as a deterministic automaton (Berglund, Martens and van der Merwe, 2024).

The arcs are labelled with tokens, and the automaton accepts exactly the token sequences that byte
pair encoding can produce. Each word therefore has exactly one path whose labels concatenate to the
word, and that path is its encoding.

Construction starts with a single state that has a self-loop for every byte. Merging ``u`` and ``v``
adds an arc ``uv`` alongside every arc ``u``, pointing to the target state of ``v``. It also gives
``u`` a new target state, a copy of the old one without the arc ``v``. A token's target state is
thus independent of the source state, and states differ only in their missing arcs. Missing arcs are
stored as ranges: a state without ``v`` also lacks all later tokens that start with ``v``, and these
are numbered consecutively.
"""

from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from reelspark.llm import texts
from reelspark.operators.arrays import concat_ranges

NO_TOKEN = -1

# Encoding is vectorised while at least this many words are unfinished; the rest use a scalar loop.
_LOCKSTEP_WORDS = 24


@dataclass(frozen=True)
class TokenAutomaton:
    # Indexed by token id: the token's bytes, target state, arc number and longest proper prefix.
    # ``target`` has the start state as an extra last entry, for ``NO_TOKEN``.
    labels: np.ndarray
    label_bounds: np.ndarray
    target: np.ndarray
    arc: np.ndarray
    shorter: np.ndarray
    # Alternating starts and ends of the missing arc ranges, encoded as ``state * len(arc) + arc``.
    gaps: np.ndarray
    # A double-array trie of the labels: byte ``b`` leads from node ``n`` to ``base[n] + b`` if that
    # node's ``parent`` is ``n``. ``longest`` is the longest token on the path to a node.
    base: np.ndarray
    parent: np.ndarray
    longest: np.ndarray

    def accepts(self, prev_token: np.ndarray, token: np.ndarray) -> np.ndarray:
        """Return whether the state after ``prev_token`` has an arc for ``token``."""
        flat_idx = self.target[prev_token] * len(self.arc) + self.arc[token]
        return (
            np.searchsorted(self.gaps, flat_idx.astype(self.gaps.dtype), "right") % 2
            == 0
        )

    def encode(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty words, returning the tokens and their per-word bounds.

        Tries the longest matching label first and backtracks when no arc matches. At most one path
        reaches each byte, so the running time is linear in the word length.
        """
        token_lengths = np.diff(self.label_bounds)
        token_ending_at = np.full(len(data) + 1, NO_TOKEN, np.int32)
        start = bounds[:-1]
        end = bounds[1:]
        pos = bounds[:-1].copy()
        token = self._longest_labels(data, pos, end)
        while len(pos) >= _LOCKSTEP_WORDS:
            accepted = self.accepts(
                np.where(pos > start, token_ending_at[pos], NO_TOKEN), token
            )
            pos += token_lengths[token] * accepted
            token_ending_at[pos[accepted]] = token[accepted]
            active = np.flatnonzero(pos < end)
            start = start[active]
            end = end[active]
            pos = pos[active]
            accepted = accepted[active]
            token = self.shorter[token[active]]
            token[accepted] = self._longest_labels(data, pos[accepted], end[accepted])
            while len(backtrack_idx := np.flatnonzero(token == NO_TOKEN)):
                prev_token = token_ending_at[pos[backtrack_idx]]
                token_ending_at[pos[backtrack_idx]] = NO_TOKEN
                pos[backtrack_idx] -= token_lengths[prev_token]
                token[backtrack_idx] = self.shorter[prev_token]
        for word_state in zip(
            start.tolist(), end.tolist(), pos.tolist(), token.tolist()
        ):
            self._finish(memoryview(data), memoryview(token_ending_at), *word_state)
        token_ends = np.flatnonzero(token_ending_at != NO_TOKEN)
        return token_ending_at[token_ends], np.searchsorted(token_ends, bounds, "right")

    def decode(
        self, tokens: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token labels and their bounds, skipping unknown tokens."""
        is_known = (tokens >= 0) & (tokens < len(self.arc))
        starts = self.label_bounds[tokens * is_known]
        lengths = self.label_bounds[(tokens + 1) * is_known] - starts
        return (
            self.labels[concat_ranges(starts, lengths)],
            texts.lengths_to_bounds(lengths)[bounds],
        )

    def _longest_labels(
        self, data: np.ndarray, pos: np.ndarray, end: np.ndarray
    ) -> np.ndarray:
        deepest_node = np.zeros(len(pos), np.int32)
        word_idx = np.arange(len(pos))
        node = deepest_node.copy()
        while len(word_idx):
            child = self.base[node] + data.take(pos, mode="clip")
            active = np.flatnonzero((self.parent[child] == node) & (pos < end))
            word_idx = word_idx[active]
            node = child[active]
            pos = pos[active] + 1
            end = end[active]
            deepest_node[word_idx] = node
        return self.longest[deepest_node]

    def _finish(
        self, data, token_ending_at, start: int, end: int, pos: int, token: int
    ) -> None:
        """Finish encoding one word in a scalar loop, so long words do not stall the batch."""
        tables = self.target, self.arc, self.shorter, self.gaps, self.label_bounds
        target, arc, shorter, gaps, label_bounds = map(memoryview, tables)
        base, parent, longest = map(memoryview, (self.base, self.parent, self.longest))
        while pos < end:
            prev_token = token_ending_at[pos] if pos > start else NO_TOKEN
            if token == NO_TOKEN:
                token_ending_at[pos], token = NO_TOKEN, shorter[prev_token]
                pos -= label_bounds[prev_token + 1] - label_bounds[prev_token]
            elif bisect_right(gaps, target[prev_token] * len(arc) + arc[token]) % 2:
                token = shorter[token]
            else:
                pos += label_bounds[token + 1] - label_bounds[token]
                token_ending_at[pos], node = token, 0
                for byte in data[pos:end]:
                    if parent[base[node] + byte] != node:
                        break
                    node = base[node] + byte
                token = longest[node]


def compile_merges(
    labels: Sequence[bytes], merges: Sequence[tuple[int, int, int]]
) -> TokenAutomaton:
    """Build the automaton from each id's bytes and the (left, right, merged) ids in rank order."""
    alphabet = [token for token, label in enumerate(labels) if len(label) == 1]
    if sorted(labels[token][0] for token in alphabet) != list(range(256)):
        raise ValueError("The vocabulary must have exactly one token for every byte")
    arc, n_removed_arcs = _number_arcs(len(labels), alphabet, merges)

    target = dict.fromkeys(alphabet, 0)
    gaps: list[list[int]] = [[]]
    reachable_tokens = set(alphabet)
    for (left, right, merged), count in zip(merges, n_removed_arcs):
        if merged in target or left not in target or right not in target:
            raise ValueError("Every merge must make a new token from earlier ones")
        missing_arcs = gaps[target[left]]
        if {left, right} <= reachable_tokens and bisect_right(
            missing_arcs, arc[right]
        ) % 2 == 0:
            reachable_tokens.add(merged)
        target[merged] = target[right]
        target[left] = len(gaps)
        gaps.append(_add_range(missing_arcs, arc[right], arc[right] + count))

    states = sorted({target[token] for token in reachable_tokens})
    flat_gaps = np.concatenate(
        [np.array(gaps[s], np.int64) + s * len(labels) for s in states]
    )
    shorter, *trie = _build_label_trie(
        {labels[token]: token for token in reachable_tokens}, len(labels)
    )
    return TokenAutomaton(
        np.frombuffer(b"".join(labels), np.uint8),
        texts.lengths_to_bounds([len(label) for label in labels]),
        np.array([target.get(token, 0) for token in range(len(labels) + 1)]),
        np.array(arc),
        shorter,
        flat_gaps.astype(np.min_scalar_type(len(gaps) * len(labels))),
        *trie,
    )


def _number_arcs(
    n_tokens: int, alphabet: list[int], merges: Sequence
) -> tuple[list, list]:
    """Return the arc numbers and how many arcs each merge removes, starting at its right token."""
    subtree_size = [1] * n_tokens
    offsets, n_removed_arcs = [], []
    for left, right, merged in reversed(merges):
        offsets.append(subtree_size[left])
        subtree_size[left] += subtree_size[merged]
        n_removed_arcs.append(subtree_size[right])
    arc, next_arc = [0] * n_tokens, 0
    for token in alphabet:
        arc[token], next_arc = next_arc, next_arc + subtree_size[token]
    for (left, _, merged), offset in zip(merges, reversed(offsets)):
        arc[merged] = arc[left] + offset
    return arc, n_removed_arcs[::-1]


def _add_range(endpoints: list[int], start: int, end: int) -> list[int]:
    """Add a range to a sorted list of alternating starts and ends."""
    lo = bisect_right(endpoints, start - 1)
    hi = bisect_right(endpoints, end)
    return endpoints[:lo] + [start][lo % 2 :] + [end][hi % 2 :] + endpoints[hi:]


def _build_label_trie(
    label_to_id: dict[bytes, int], n_tokens: int
) -> tuple[np.ndarray, ...]:
    """Build the ``shorter``, ``base``, ``parent`` and ``longest`` tables."""
    children: dict[bytes, set[int]] = {}
    for label in label_to_id:
        for depth, byte in enumerate(label):
            children.setdefault(label[:depth], set()).add(byte)

    # Each node's children are stored at ``base + byte``, after the children of the previous node.
    shorter = np.full(n_tokens, NO_TOKEN, np.int32)
    nodes = []
    next_free = 256
    queue = [(b"", 0, -1, NO_TOKEN)]
    for prefix, node, parent, longest in queue:
        if prefix in label_to_id:
            shorter[label_to_id[prefix]], longest = longest, label_to_id[prefix]
        base = 0
        if child_bytes := children.get(prefix):
            base = next_free - min(child_bytes)
            next_free = base + max(child_bytes) + 1
            queue += [
                (prefix + bytes([b]), base + b, node, longest) for b in child_bytes
            ]
        nodes.append((node, base, parent, longest))
    tables = np.full((3, next_free + 256), -1, np.int32)
    nodes = np.array(nodes).T
    tables[:, nodes[0]] = nodes[1:]
    return shorter, *tables
