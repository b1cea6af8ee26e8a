"""Vectorised tokenisation, hashing and sliding windows over texts concatenated into one array.

``bounds`` is an offsets array with one more entry than there are rows: row ``n`` covers the
half-open range from ``bounds[n]`` to ``bounds[n + 1]``.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from reelspark.operators.arrays import concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class WordSpans(NamedTuple):
    """Start and end byte offsets of each word, and the bounds that group words by row."""

    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray


def unpack(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and row bounds of a string or binary column, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def pack(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary column from bytes and row bounds."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def extract_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """Extract the given spans of ``data`` as a binary column."""
    if (start[1:] < end[:-1]).any():
        return pack(
            data[concat_ranges(start, end - start)], lengths_to_bounds(end - start)
        )
    spans_and_gaps = pack(data, np.append(np.column_stack([start, end]), len(data)))
    return spans_and_gaps.take(np.arange(0, 2 * len(start), 2))


def decode_code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode valid UTF-8 into code points and their byte offsets."""
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    return code_points, np.flatnonzero(data & 0xC0 != 0x80)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def bounds_to_row_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each position."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def row_sums(values: np.ndarray, bounds: np.ndarray, dtype=np.int64) -> np.ndarray:
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), dtype)
    non_empty = np.diff(bounds) > 0
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=dtype)
    return sums


def sliding_windows(bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets and row bounds of all windows of length ``size`` within each row."""
    counts = np.maximum(np.diff(bounds) - size + 1, 0)
    return concat_ranges(bounds[:-1], counts), lengths_to_bounds(counts)


def ascii_lower(data: np.ndarray) -> np.ndarray:
    return data | ((data - np.uint8(ord("A")) < 26).view(np.uint8) << 5)


def is_space(data: np.ndarray) -> np.ndarray:
    """Flag ASCII whitespace: space, tab, line feed, vertical tab, form feed and carriage return."""
    return (data == 0x20) | (data - np.uint8(0x09) < 5)


def split_words(data: np.ndarray, bounds: np.ndarray) -> WordSpans:
    """Split each row into words on ASCII whitespace."""
    in_word = np.concatenate([[False], ~is_space(data), [False]])
    continues_word = in_word[:-1] & in_word[1:]
    continues_word[bounds] = False
    start = np.flatnonzero(in_word[1:] & ~continues_word)
    return WordSpans(
        start,
        np.flatnonzero(in_word[:-1] & ~continues_word),
        np.searchsorted(start, bounds),
    )


def normalize_whitespace(
    data: np.ndarray, words: WordSpans
) -> tuple[np.ndarray, WordSpans]:
    """Return the text with exactly one space after each word, and the updated word spans."""
    word_bytes, bounds = unpack(extract_spans(data, words.start, words.end))
    offsets = bounds + np.arange(len(bounds))
    normalized = np.full(offsets[-1], 0x20, np.uint8)
    is_word_byte = np.ones(len(normalized), bool)
    is_word_byte[offsets[1:] - 1] = False
    normalized[is_word_byte] = word_bytes
    return normalized, WordSpans(offsets[:-1], offsets[1:] - 1, words.bounds)


def split_lines(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the line bounds, including trailing line feeds, and the row index of each line."""
    line_bounds = np.union1d(bounds, np.flatnonzero(data == 0x0A) + 1)
    return line_bounds, np.searchsorted(bounds, line_bounds[:-1], "right") - 1


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit values."""
    values = values + _GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    return values ^ (values >> 31)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=1)


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each span. Spans must be non-empty."""
    lengths = end - start
    values = sliding_uint64(data)

    def hash_block(offsets: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        remaining = bytes_left.astype(np.uint64)
        return mix64(
            (values[offsets] << (64 - 8 * np.minimum(remaining, 8)))
            + remaining * _GOLDEN_RATIO_64
        )

    hashes = hash_block(start, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, n_extra_blocks)
    block_offsets = 8 * concat_ranges(np.ones_like(n_extra_blocks), n_extra_blocks)
    extra_hashes = hash_block(
        start[span_idx] + block_offsets, lengths[span_idx] - block_offsets
    )
    hashes[long_spans] += row_sums(
        extra_hashes, lengths_to_bounds(n_extra_blocks), np.uint64
    )
    return hashes


def hash_ngrams(values: np.ndarray, size: int) -> np.ndarray:
    """Compute a 64-bit hash of every complete n-gram of ``size`` consecutive values."""
    count = max(len(values) - size + 1, 0)
    hashes = values[:count].astype(np.uint64)
    for step in range(1, size):
        hashes *= _GOLDEN_RATIO_64
        hashes += values[step : step + count]
    return mix64(hashes)


def majority_bits(
    hashes: np.ndarray, bounds: np.ndarray, counter_bits: int = 8
) -> np.ndarray:
    """Compute each row's SimHash: the bits that are set in over half of its 64-bit hashes.

    Counters are packed into a 64-bit integer (SWAR), so one sum counts several bit positions.
    Rows that could overflow the counters are recomputed with wider ones.
    """
    sizes, top_bit = np.diff(bounds), counter_bits - 1
    low_bit_mask = np.uint64(sum(1 << bit for bit in range(0, 64, counter_bits)))
    # Bias each counter so that its top bit is set exactly when the count is a majority.
    bias = ((1 << top_bit) - 1 - sizes // 2).astype(np.uint64) * low_bit_mask
    bits = np.zeros(len(sizes), np.uint64)
    for shift in range(counter_bits):
        counters = row_sums((hashes >> shift) & low_bit_mask, bounds, np.uint64) + bias
        bits |= ((counters >> top_bit) & low_bit_mask) << shift
    overflow_rows = np.flatnonzero(sizes >> counter_bits)
    if len(overflow_rows):
        overflow_hashes = hashes[
            concat_ranges(bounds[overflow_rows], sizes[overflow_rows])
        ]
        bits[overflow_rows] = majority_bits(
            overflow_hashes, lengths_to_bounds(sizes[overflow_rows]), 2 * counter_bits
        )
    return bits


def dense_ids(*columns: np.ndarray) -> np.ndarray:
    """Assign collision-free, zero-based ids to distinct tuples of small non-negative integers."""
    ids = np.zeros(len(columns[0]), np.int64)
    for column in columns:
        radix = int(column.max(initial=0)) + 1
        if (int(ids.max(initial=0)) + 1) * radix >= 1 << 63:
            ids = pd.factorize(ids)[0]
        ids = ids * radix + column
    return pd.factorize(ids)[0]


def span_ids(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Dictionary-encode the span contents as zero-based ids."""
    return np.asarray(extract_spans(data, start, end).dictionary_encode().indices)


def anchor_offsets(hashes: np.ndarray, width: int, period: int) -> np.ndarray:
    """Select a content-defined offset below ``period`` for each window of ``width`` hashes.

    The offset is that of the minimum hash, modulo ``period``, which should divide ``width``.
    Overlapping windows tend to share an anchor (mod-minimizer; Groot Koerkamp and Pibiri, 2024).
    """
    minima, window_size = hashes << 16, 1
    while window_size < width:
        step = min(window_size, width - window_size)
        minima = np.minimum(minima[:-step], minima[step:] + np.uint64(step))
        window_size += step
    return minima.astype(np.uint16) % np.uint16(period)
