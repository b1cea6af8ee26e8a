"""Fast checks for whether two strings are within a given Levenshtein distance."""

import sys
from bisect import bisect_left

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from reelspark.llm import texts
from reelspark.llm.batches import iter_sub_batches
from reelspark.operators.arrays import concat_ranges

# Seed length for the approximate seed-and-extend alignment.
_SEED_LENGTH = 8

# Maximum number of characters by which a seed match is extended in one step.
_STRIDE = 512

# Pairs with similar limits are batched, provided there are enough to amortize NumPy's overhead.
_FEWEST_PAIRS, _MOST_PAIRS = 32, 4096

# Pairs with a higher limit are not batched: each already makes full use of big-integer bit vectors.
_MAX_BAND_WIDTH = 640

_WORD_BITS = 64

# Q-gram length for the lower bound, which looks up the q-grams of one string in the other.
_FRAGMENT_LENGTH = 4

# The q-gram lookup table has one column per string. Its row index is hash + position bucket.
_TABLE_BITS = 16
_TABLE_STRINGS = 32
_PLACE_BITS = 6

# Minimum pair count and maximum length for indexing a string. Longer strings saturate their column.
_FEWEST_LOOKUPS, _LONGEST_LISTED = 4, 4000


class StringBatch:
    """A string column encoded for vectorized pairwise comparison."""

    def __init__(self, strings: pa.Array | pa.ChunkedArray):
        self._strings = strings.cast(pa.string()).to_pylist()
        self._length = np.fromiter(map(len, self._strings), np.int64)
        counts, rank = np.zeros((2, sys.maxunicode + 1), np.int64)
        for rows in iter_sub_batches(strings):
            np.add.at(counts, self._characters(rows), 1)
        alphabet = np.flatnonzero(counts)
        rank[alphabet[np.argsort(-counts[alphabet])]] = np.arange(len(alphabet))

        padding = _MAX_BAND_WIDTH + _WORD_BITS
        self._start = texts.lengths_to_bounds(self._length) + padding
        # Rare characters collide in the one-byte encoding, which can only underestimate a distance.
        self._symbols = np.zeros(self._start[-1] + padding, np.uint8)
        self._has_rare = np.zeros(len(strings), bool)
        for rows in iter_sub_batches(strings):
            ranks = rank[self._characters(rows)]
            bounds = self._start[rows.start : rows.stop + 1]
            self._symbols[bounds[0] : bounds[-1]] = ranks
            self._has_rare[rows] = texts.row_sums(ranks > 255, bounds - bounds[0], bool)

    def within_distance(
        self, left: np.ndarray, right: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        """Evaluate ``within_distance`` for pairs of row indexes, each with its own limit."""
        in_order = self._length[left] <= self._length[right]
        left, right = np.where(in_order, [left, right], [right, left])
        is_within = self._length[right] - self._length[left] <= limit
        pending = is_within & (self._length[right] > limit)
        banded = np.flatnonzero(pending & (limit <= _MAX_BAND_WIDTH))
        banded = banded[np.argsort(limit[banded])]
        width_bucket = np.floor(2 * np.log2(limit[banded] + _WORD_BITS))
        for bucket in np.split(banded, np.flatnonzero(np.diff(width_bucket)) + 1):
            if len(bucket) >= _FEWEST_PAIRS + limit[bucket].max(initial=0) // 3:
                for chunk in np.array_split(bucket, -(-len(bucket) // _MOST_PAIRS)):
                    a, b = left[chunk], right[chunk]
                    is_within[chunk] = self._in_band(a, b, limit[chunk])
                    pending[chunk] = is_within[chunk] & (
                        self._has_rare[a] | self._has_rare[b]
                    )
        pairs = zip(left[pending], right[pending], limit[pending].tolist())
        strings = self._strings
        is_within[pending] = [
            within_distance(strings[a], strings[b], n) for a, b, n in pairs
        ]
        return is_within

    def may_be_within(
        self, left: np.ndarray, right: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        """Apply a q-gram filter that rejects most unrelated pairs and has no false negatives.

        An edit changes at most one non-overlapping q-gram of the right string and only slightly
        shifts the others. This is much cheaper than computing distances when consecutive pairs
        share their left string.
        """
        is_candidate = np.ones(len(left), bool)
        has_enough_qgrams = self._length[right] // _FRAGMENT_LENGTH > limit
        eligible = np.flatnonzero(
            has_enough_qgrams & (self._length[[left, right]] <= _LONGEST_LISTED).all(0)
        )
        n_pairs = np.diff(
            np.flatnonzero(np.diff(left[eligible], prepend=-1, append=-1))
        )
        is_indexed = n_pairs >= _FEWEST_LOOKUPS
        eligible = eligible[np.repeat(is_indexed, n_pairs)]
        bounds = texts.lengths_to_bounds(n_pairs[is_indexed])
        for start in range(0, len(bounds) - 1, _TABLE_STRINGS):
            offsets = bounds[start : start + _TABLE_STRINGS + 1]
            chunk = eligible[offsets[0] : offsets[-1]]
            offsets = offsets - offsets[0]
            table = self._table(
                left[chunk[offsets[:-1]]],
                np.maximum.reduceat(limit[chunk], offsets[:-1]),
            )
            unique_right, inverse = np.unique(right[chunk], return_inverse=True)
            n_missing = self._n_missing(unique_right, table)[
                inverse, texts.bounds_to_row_ids(offsets)
            ]
            is_candidate[chunk] = n_missing <= limit[chunk]
        return is_candidate

    def _fragments(self, rows: np.ndarray, step: int) -> tuple[np.ndarray, ...]:
        """Return the hashes, positions and per-string bounds of every ``step``-th q-gram.

        Positions are measured in half characters from the midpoint of the string.
        """
        length = self._length[rows]
        counts = np.maximum((length - _FRAGMENT_LENGTH) // step + 1, 0)
        positions = step * concat_ranges(np.zeros_like(counts), counts)
        qgrams = np.ndarray(
            len(self._symbols) - _FRAGMENT_LENGTH, "<i4", self._symbols, strides=1
        )
        hashes = qgrams[np.repeat(self._start[rows], counts) + positions] * np.int32(
            -0x61C88647
        )
        positions += positions - np.repeat(length, counts)
        return hashes >> 32 - _TABLE_BITS, positions, texts.lengths_to_bounds(counts)

    def _table(self, rows: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """Build a lookup table marking each q-gram at every position reachable in ``limit`` edits.

        An edit shifts a q-gram by at most half a character relative to the midpoint.
        """
        hashes, positions, bounds = self._fragments(rows, 1)
        column = texts.bounds_to_row_ids(bounds)
        max_shift = np.repeat(limit, np.diff(bounds))
        cell, last_cell = (
            (hashes + (endpoint >> _PLACE_BITS)) * _TABLE_STRINGS + column
            for endpoint in (positions - max_shift, positions + max_shift)
        )
        table = np.zeros(_TABLE_STRINGS << _TABLE_BITS, np.uint16)
        for _ in range((2 * limit.max() >> _PLACE_BITS) + 2):
            table[cell] = 1
            cell = np.minimum(cell + _TABLE_STRINGS, last_cell)
        return table.reshape(-1, _TABLE_STRINGS)

    def _n_missing(self, rows: np.ndarray, table: np.ndarray) -> np.ndarray:
        """Count unmatched q-grams per string and table column, summing four columns per uint64."""
        hashes, positions, bounds = self._fragments(rows, _FRAGMENT_LENGTH)
        cell = hashes + (positions >> _PLACE_BITS)
        packed_table = table.view(np.uint64)
        n_found = []
        for start in range(0, len(rows), _TABLE_STRINGS):
            offsets = bounds[start : start + _TABLE_STRINGS + 1]
            hits = packed_table.take(cell[offsets[0] : offsets[-1]], axis=0)
            n_found.append(np.add.reduceat(hits, offsets[:-1] - offsets[0]))
        return np.diff(bounds)[:, None] - np.vstack(n_found).view(np.uint16)

    def _characters(self, rows: slice) -> np.ndarray:
        return np.frombuffer("".join(self._strings[rows]).encode("utf-32-le"), "<u4")

    def _in_band(
        self, shorter: np.ndarray, longer: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        """Check each pair with a banded edit distance, filling the DP matrices 64 rows at a time.

        The band covers the diagonals that a path within the limit can use. A pair exits early once
        the distance on the diagonal of its final cell exceeds the limit.
        """
        is_within = np.zeros(len(shorter), bool)
        active = np.arange(len(shorter))
        length_diff = self._length[longer] - self._length[shorter]
        slack = (limit - length_diff) // 2
        col_idx = np.arange(_WORD_BITS + limit.max())[:, None]
        windows = sliding_window_view(self._symbols, len(col_idx))
        # Left of the matrix, the top row decreases toward the origin, so padding is no shortcut.
        top_left = slack
        deltas = np.where(col_idx < slack, np.int8(-1), np.int8(1))
        row_offset = 0
        while len(active):
            unique_shorter, inverse = np.unique(shorter[active], return_inverse=True)
            rows = windows[self._start[unique_shorter] + row_offset, :_WORD_BITS]
            columns = windows[self._start[longer[active]] + row_offset - slack[active]]
            remaining = self._length[shorter[active]] - row_offset
            height = np.minimum(remaining, _WORD_BITS)
            deltas = _advance_strip(
                _build_match_masks(rows, inverse, columns), deltas, height
            )
            before_diagonal = col_idx < height + length_diff[active] + slack[active]
            is_within[active] = (
                top_left + height + (deltas * before_diagonal).sum(axis=0)
                <= limit[active]
            )
            still_active = is_within[active] & (remaining > _WORD_BITS)
            top_left = (top_left + _WORD_BITS + deltas[:_WORD_BITS].sum(axis=0))[
                still_active
            ]
            deltas = np.vstack(
                [deltas[_WORD_BITS:], np.ones_like(deltas[:_WORD_BITS])]
            ).compress(still_active, axis=1)
            active = active[still_active]
            row_offset = row_offset + _WORD_BITS
        return is_within


def _build_match_masks(
    rows: np.ndarray, row_idx: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Return, per column and pair, a bitmask of where ``rows[row_idx]`` has the column's symbol."""
    symbol_masks = np.zeros(256 * len(rows), np.uint64)
    bits = np.tile(1 << np.arange(_WORD_BITS, dtype=np.uint64), len(rows))
    np.add.at(symbol_masks, (256 * np.arange(len(rows))[:, None] + rows).ravel(), bits)
    return symbol_masks.take(256 * row_idx + np.ascontiguousarray(columns.T))


def _advance_strip(
    match_masks: np.ndarray, deltas: np.ndarray, height: np.ndarray
) -> np.ndarray:
    """Advance the horizontal ``deltas`` of each DP matrix by ``height`` rows."""
    last_bit = 1 << (height - 1).astype(np.uint64)
    one = np.ones(len(height), np.uint64)
    v_neg = np.zeros_like(one)
    v_pos = ~v_neg
    pos_carries = (deltas > 0).astype(np.uint64)
    neg_carries = (deltas < 0).astype(np.uint64)
    for matches, pos_carry, neg_carry in zip(match_masks, pos_carries, neg_carries):
        matches = matches | v_neg | neg_carry
        diag_zero = (((matches & v_pos) + v_pos) ^ v_pos) | matches
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = diag_zero & v_pos
        h_pos_shifted = h_pos << one | pos_carry
        v_pos = h_neg << one | neg_carry | ~(diag_zero | h_pos_shifted)
        v_neg = diag_zero & h_pos_shifted
        np.bitwise_and(h_pos, last_bit, pos_carry)
        np.bitwise_and(h_neg, last_bit, neg_carry)
    return (pos_carries != 0).view(np.int8) - (neg_carries != 0).view(np.int8)


def within_distance(left: str, right: str, limit: int) -> bool:
    """Return whether the exact edit distance is at most ``limit``, trying cheap bounds first."""
    left, right = sorted((left, right), key=len)
    length_diff = len(right) - len(left)
    if length_diff > limit:
        return False
    # Stripping the common prefix and suffix preserves the distance, as does reversing both strings.
    for _ in range(2):
        prefix_len = _common_prefix_length(left, right)
        left = left[prefix_len:][::-1]
        right = right[prefix_len:][::-1]
    if len(right) <= limit or _distance_upper_bound(left, right, limit) <= limit:
        return True
    # Distances never decrease along a DP diagonal, so the prefixes give a lower bound.
    if levenshtein(left[: 2 * limit], right[: 2 * limit + length_diff]) > limit:
        return False
    return len(left) <= 2 * limit or levenshtein(left, right) <= limit


def levenshtein(left: str, right: str) -> int:
    """Compute the edit distance with the bit-parallel algorithm of Myers (1999)."""
    char_masks: dict[str, int] = {}
    for position, character in enumerate(left):
        char_masks[character] = char_masks.get(character, 0) | 1 << position
    all_ones = (1 << len(left)) - 1
    v_pos, v_neg = all_ones, 0
    for character in right:
        matches = char_masks.get(character, 0) | v_neg
        diag_zero = (((matches & v_pos) + v_pos) ^ v_pos) | matches
        h_pos = (v_neg | ~(diag_zero | v_pos)) << 1 | 1
        v_pos = ((diag_zero & v_pos) << 1 | ~(diag_zero | h_pos)) & all_ones
        v_neg = diag_zero & h_pos & all_ones
    return len(right) + v_pos.bit_count() - v_neg.bit_count()


def _distance_upper_bound(left: str, right: str, limit: int) -> int:
    """Return an upper bound on the edit distance from a greedy seed-and-extend alignment."""
    cost = left_pos = right_pos = skipped = 0
    while left_pos + skipped + _SEED_LENGTH <= len(left) and cost + skipped <= limit:
        start = left_pos + skipped
        # Widen the search window and lengthen the seed as the unmatched gap grows.
        seed = left[start : start + _SEED_LENGTH + min(skipped // 2, 4 * _SEED_LENGTH)]
        match_pos = right.find(
            seed, right_pos, right_pos + 2 * skipped + 4 * _SEED_LENGTH
        )
        if match_pos < 0:
            skipped += _SEED_LENGTH // 2
            continue
        cost += max(skipped, match_pos - right_pos)
        match_len = _common_prefix_length(
            left[start : start + _STRIDE], right[match_pos : match_pos + _STRIDE]
        )
        left_pos = start + match_len
        right_pos = match_pos + match_len
        skipped = 0
    return cost + max(len(left) - left_pos, len(right) - right_pos)


def _common_prefix_length(left: str, right: str) -> int:
    """Return the length of the longest common prefix of two strings."""
    return bisect_left(
        range(1, len(left) + 1), True, key=lambda n: left[:n] != right[:n]
    )
