"""Brute-force reference implementations of the corpus operators. ``docs`` maps ID to text."""

import re
from collections import Counter
from itertools import combinations

import xxhash

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def connected_components(nodes, edges) -> dict:
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parent[high] = low
    return {node: find(node) for node in parent}


def simhash(text: str | None, shingle_words: int = 3) -> int:
    words = re.findall(WORD_PATTERN, ascii_lower(text))
    starts = range(max(len(words) - shingle_words + 1, 1)) if words else ()
    shingles = (" ".join(words[n : n + shingle_words]).encode() for n in starts)
    hashes = [f"{xxhash.xxh64_intdigest(shingle, 42):064b}" for shingle in shingles]
    bits = "".join("01"[2 * column.count("1") > len(hashes)] for column in zip(*hashes))
    return int(bits or "0", 2)


def simhash_components(
    fingerprints: dict[int, int], max_distance: int = 3
) -> dict[int, int]:
    pairs = combinations(fingerprints.items(), 2)
    similar_pairs = (
        (a, b) for (a, x), (b, y) in pairs if (x ^ y).bit_count() <= max_distance
    )
    return connected_components(fingerprints, similar_pairs)


def remove_duplicate_substrings(
    docs: dict, min_length: int
) -> dict[int, tuple[bytes, list]]:
    """Return the retained bytes and removed spans for each document."""
    seen, results = set(), {}
    for doc_id in sorted(docs):
        data = (docs[doc_id] or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            window = data[start : start + min_length]
            if window in seen:
                duplicate_mask[start : start + min_length] = b"x" * min_length
            seen.add(window)
        retained = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[doc_id] = retained, [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ]
    return results


def compute_contamination(
    docs: dict, items: list[tuple], ngram_size: int = 13
) -> dict[int, tuple]:
    """Return each document's word count, matched word count, item IDs and contamination flag."""

    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    ngram_index = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - ngram_size + 1, 1) if words else 0):
            ngram_index.setdefault(words[start : start + ngram_size], set()).add(
                item_id
            )
    lengths, results = set(map(len, ngram_index)), {}
    for doc_id, text in docs.items():
        words = tokenize(text)
        matched_positions = set()
        item_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if (ngram := words[start : start + length]) in ngram_index:
                    matched_positions.update(range(start, start + length))
                    item_ids |= ngram_index[ngram] - {None}
        is_contaminated = bool(matched_positions) and 20 * len(
            matched_positions
        ) >= len(words)
        results[doc_id] = (
            len(words),
            len(matched_positions),
            sorted(item_ids),
            is_contaminated,
        )
    return results


def compute_text_stats(text: str | None) -> tuple:
    """Return text quality counts and whether the text fails the base filter.

    The counts are words, word characters, symbols, duplicate lines and words in repeated trigrams.
    """
    text = text or ""
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )
