"""Join keys for lines of any length, tuned so that lines at a given edit similarity share a key.

A seed is a character n-gram sampled by its hash. Lines are grouped into length classes, and a pair
is joined in the class of the longer line, so a line has seeds in every class where it could match.
"""

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelspark.llm import texts
from reelspark.operators.arrays import concat_ranges, sort_with_indices

# The shortest line in a class gets one seed per eight characters, clamped to these bounds. With
# fewer seeds, each must be shorter to reach the same recall, which yields more false positives.
_FEWEST_SEEDS, _MOST_SEEDS = 48, 96

# A seed is hashed from two 64-bit words.
_MAX_SEED_LENGTH = 16

# Seeds are partitioned into this many key groups by the top five bits of their hash.
NUM_KEY_GROUPS = 32

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class LengthClass(NamedTuple):
    """A range of line lengths with its seed size and n-gram sampling rate."""

    shortest: int
    stop: int
    size: int
    rate: float

    def n_seeds(self, length: np.ndarray) -> np.ndarray:
        """Estimate the number of seeds for each line length."""
        n_ngrams = np.maximum(length - self.size + 1, 0)
        n_sampled = n_ngrams * self.rate
        return np.minimum(
            n_sampled + NUM_KEY_GROUPS * np.exp(-n_sampled / NUM_KEY_GROUPS), n_ngrams
        )


def allowed_edits(longer_length, min_similarity: float):
    return np.round((1 - min_similarity) * longer_length, 9).astype(np.int64)


def one_byte_per_character(lines: pa.Array) -> pa.Array:
    """Reduce each UTF-8 character to its last byte.

    This preserves lengths in characters and never increases an edit distance.
    """
    data, bounds = texts.unpack(lines)
    if data.max(initial=0) < 0x80:
        return texts.pack(data, bounds)
    drop_idx = np.flatnonzero(data & 0xC0 == 0x80) - 1
    return texts.pack(
        np.delete(data, drop_idx), bounds - np.searchsorted(drop_idx, bounds)
    )


def build_length_classes(min_similarity: float, miss: float) -> list[LengthClass]:
    """Build classes for all lengths, with a target false negative rate of ``miss``.

    The rate applies to pairs whose similarity is exactly ``min_similarity``.
    """
    classes, low = [], 1
    while low < 1 << 31:
        high = low + low // 2 + 1
        # Capping the length is safe: seeds of longer lines overlap less, which improves recall.
        seed_size = _choose_seed_size(
            range(min(low, 2048), high)[:16], min_similarity, miss
        )
        min_length = low - int(allowed_edits(low, min_similarity))
        classes.append(LengthClass(min_length, high, seed_size, _sampling_rate(low)))
        low = high
    return classes


def iter_seed_keys(
    lines: pa.Array, classes: list[LengthClass], part: int = 0, n_parts: int = 1
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the row ids, join keys and positions of the seeds in each length class.

    Lines must have one byte per character. A seed that repeats within its line has position -1.
    Key groups are split across ``n_parts`` partitions, at most ``NUM_KEY_GROUPS``, and only
    partition ``part`` is returned.
    """
    lengths = np.asarray(pc.binary_length(lines))
    for min_length, stop, seed_size, rate in classes:
        class_rows = np.flatnonzero((lengths >= min_length) & (lengths < stop))
        if len(class_rows):
            row_ids, hashes, positions = _seeds(
                lines.take(class_rows), seed_size, rate, part, n_parts
            )
            yield class_rows[row_ids], (hashes + np.uint64(stop)).view(
                np.int64
            ), positions


def _seeds(lines: pa.Array, size: int, rate: float, part: int, n_parts: int) -> tuple:
    data, bounds = texts.unpack(lines)
    values = texts.sliding_uint64(data).copy()
    hashes = (
        values & np.uint64((1 << 8 * size) - 1) if size < 8 else values
    ) * _HASH_MULTIPLIER
    if size > 8:
        hashes ^= hashes >> 32
        hashes[: 8 - size] += values[size - 8 :]
        hashes *= _HASH_MULTIPLIER
    key_groups = hashes.view(np.uint8)[7::8] >> 3
    start = NUM_KEY_GROUPS * part // n_parts
    stop = NUM_KEY_GROUPS * (part + 1) // n_parts
    is_eligible = key_groups - np.uint8(start) < stop - start
    n_incomplete = np.minimum(np.diff(bounds), size - 1)
    is_eligible[concat_ranges(bounds[1:] - n_incomplete, n_incomplete)] = False
    offsets = np.flatnonzero(is_eligible)
    bin_idx = np.repeat(
        NUM_KEY_GROUPS * np.arange(len(lines)),
        np.diff(np.searchsorted(offsets, bounds)),
    )
    bin_idx += key_groups.take(offsets)
    hashes = texts.mix64(hashes.take(offsets))
    ranks = (hashes >> 32).view(np.int64)
    # Always sample each key group's minimum, so lines with few distinct n-grams still get seeds.
    min_ranks = np.full(NUM_KEY_GROUPS * len(lines), 1 << 32)
    np.minimum.at(min_ranks, bin_idx, ranks)
    sampled = np.flatnonzero(
        ranks <= np.maximum(min_ranks, int(rate * 2**32) - 1).take(bin_idx)
    )
    seeds, order = sort_with_indices(
        bin_idx.take(sampled) // NUM_KEY_GROUPS << 32 | ranks.take(sampled)
    )
    is_boundary = np.ones(len(seeds) + 1, bool)
    is_boundary[1:-1] = seeds[1:] != seeds[:-1]
    is_first = is_boundary[:-1]
    row_ids = seeds[is_first] >> 32
    sampled = sampled.take(order[is_first])
    positions = np.where(
        is_boundary[1:][is_first], offsets.take(sampled) - bounds.take(row_ids), -1
    )
    return row_ids, hashes.take(sampled), positions


def _sampling_rate(length: int) -> float:
    return min(max(length / 8, _FEWEST_SEEDS), _MOST_SEEDS, length) / length


@cache
def _choose_seed_size(lengths: range, min_similarity: float, miss: float) -> int:
    """Return the largest seed size whose false negative rate is at most ``miss``, or 1 if none is.

    ``lengths`` holds the shortest lengths in a class, which are the worst case.
    """
    rate = _sampling_rate(lengths[0])
    cases = [(length, int(allowed_edits(length, min_similarity))) for length in lengths]
    for seed_size in range(_MAX_SEED_LENGTH, 1, -1):
        if all(_miss_probability(*case, seed_size, rate) <= miss for case in cases):
            return seed_size
    return 1


def _miss_probability(length: int, n_edits: int, seed_size: int, rate: float) -> float:
    """Return the probability that randomly placed edits leave no seed intact.

    The gaps between edits are geometric variables conditioned on their sum, whose distribution is
    computed by convolution.
    """
    gaps = np.arange(length - n_edits + 1)
    p_gap = (1 - (n_edits + 1) / (length + 1)) ** gaps
    p_gap /= p_gap.sum()
    p_no_seed = p_gap * (1 - rate) ** np.maximum(gaps - seed_size + 1, 0)
    spectra = np.fft.rfft([p_no_seed, p_gap], 4 << length.bit_length()) ** (n_edits + 1)
    p_missed, p_total = np.fft.irfft(spectra)[:, gaps[-1]]
    return p_missed / p_total
