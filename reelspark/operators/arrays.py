"""Small NumPy and Arrow helpers for code that runs inside tasks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelspark.functions.numbers import SCORE_SCALE

# Score matrices are processed in chunks of about this many cells, for CPU cache locality.
CHUNK_CELLS = 500_000


def flatten(lists) -> tuple[np.ndarray, pa.Array]:
    """Flatten a list column into parent row indices and elements."""
    lengths = np.asarray(pc.list_value_length(lists).fill_null(0))
    return np.repeat(np.arange(len(lists)), lengths), pc.list_flatten(lists)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for every (start, length) pair."""
    ends = np.cumsum(lengths)
    return np.arange(lengths.sum()) + np.repeat(starts - (ends - lengths), lengths)


def sort_with_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort non-negative integers, returning the sorted values and their original indices.

    If each value and its index pack into one int64, sorting those is much faster than ``argsort``.
    """
    values, n_bits = values.astype(np.int64), len(values).bit_length()
    if values.max(initial=0) >> 63 - n_bits:
        order = np.argsort(values, kind="stable")
        return values[order], order
    order = np.arange(len(values))
    values <<= n_bits
    values |= order
    values.sort()
    np.bitwise_and(values, (1 << n_bits) - 1, out=order)
    values >>= n_bits
    return values, order


def quantize_scores(scores: np.ndarray) -> np.ndarray:
    """Scale and round scores to the precision used for ranking."""
    return np.rint(scores * SCORE_SCALE)


def top_k_columns(scores: np.ndarray, k: int) -> np.ndarray:
    """Return each row's top ``k`` column indices by descending score. Ties go to the lower index.

    For a small ``k``, repeated ``argmax`` is much faster than sorting.
    """
    remaining = np.maximum(quantize_scores(scores), np.finfo(float).min, order="C")
    rows = np.arange(len(remaining))
    columns = np.empty((len(remaining), min(k, remaining.shape[1])), np.int64)
    for rank in range(columns.shape[1]):
        columns[:, rank] = remaining.argmax(axis=1)
        remaining[rows, columns[:, rank]] = -np.inf
    return columns


def top_k_per_group(
    group_ids, scores, tie_break, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and one-based ranks of the top ``k`` entries in each group."""
    order = np.lexsort((tie_break, -quantize_scores(scores), group_ids))
    sizes = np.bincount(group_ids)
    rank = concat_ranges(np.ones_like(sizes), sizes)
    return order[rank <= k], rank[rank <= k].astype(np.int32)


def iter_chunks(batch: pa.RecordBatch, cells_per_row: int):
    """Split a batch into slices small enough to score at once."""
    step = max(16, CHUNK_CELLS // max(cells_per_row, 1))
    return (batch.slice(start, step) for start in range(0, len(batch), step))
