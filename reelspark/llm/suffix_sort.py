"""In-memory suffix sorting for a single bucket."""

import numpy as np

from reelspark.operators.arrays import concat_ranges


def multikey_quicksort(strings: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a byte matrix (Bentley and Sedgewick, 1997).

    Each range is three-way partitioned on one eight-byte character of a random pivot, and the equal
    partition advances to the next character. All unsorted ranges are split in one vectorized step.
    """
    padded = np.pad(strings, ((0, 0), (0, -strings.shape[1] % 8)))
    characters = np.ascontiguousarray(padded).view(">u8").astype(np.uint64)
    rng = np.random.default_rng(0)
    order = np.arange(len(strings))
    start = np.array([0])
    size = np.array([len(strings)])
    depth = np.array([0])
    while (unsorted := (size > 1) & (depth < characters.shape[1])).any():
        start = start[unsorted]
        size = size[unsorted]
        depth = depth[unsorted]
        positions = concat_ranges(start, size)
        range_id = np.repeat(np.arange(len(size)), size)
        rows = order[positions]
        character = characters[rows, depth[range_id]]
        pivot = characters[order[start + rng.integers(size)], depth][range_id]
        partition_id = 3 * range_id + (character >= pivot) + (character > pivot)
        order[positions] = rows[np.argsort(partition_id, kind="stable")]
        size = np.bincount(partition_id, minlength=3 * len(size)).reshape(-1, 3)
        start = start[:, None] + size.cumsum(axis=1) - size
        depth = depth[:, None] + (0, 1, 0)
    return order


def build_suffix_array(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's rank and each rank's longest common prefix length with the previous rank."""
    order = multikey_quicksort(strings)
    sorted_strings = strings[order]
    mismatches = np.ones((len(strings), strings.shape[1] + 1), bool)
    mismatches[1:, :-1] = sorted_strings[1:] != sorted_strings[:-1]
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    return rank, mismatches.argmax(axis=1)
