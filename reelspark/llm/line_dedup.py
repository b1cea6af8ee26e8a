"""Remove exact and near-duplicate lines across a corpus."""

import math
import string
from collections.abc import Callable, Iterator
from contextvars import copy_context
from dataclasses import dataclass
from functools import partial, reduce
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, octet_length

from reelspark.llm import texts
from reelspark.llm.batches import iter_sub_batches
from reelspark.llm.collisions import pack_keys
from reelspark.llm.edit_distance import StringBatch
from reelspark.llm.frames import deduplicate_by_id, stage
from reelspark.llm.line_seeds import (
    NUM_KEY_GROUPS,
    LengthClass,
    allowed_edits,
    build_length_classes,
    one_byte_per_character,
    iter_seed_keys,
)
from reelspark.llm.screening import KeyPartition, screened_members
from reelspark.llm.spans import remove_text_spans
from reelspark.llm.units import FetchFn, compute_span_digests, find_duplicate_spans
from reelspark.operators.arrays import concat_ranges
from reelspark.sources.scratch import short_lived_staging

# A line's features are its distinct byte n-grams of this size.
_GRAM_BYTES = 4

# SimHash blocks with fewer features carry too little information to be used as join keys.
_MIN_BLOCK_FEATURES = 6

# Very long lines share nearly all 4-grams, so 16-grams are used from this byte offset onward.
_LONG_LINE_BYTES = 4096

# Pack the line index and feature hash into 32 bits, which sort several times faster than 64.
_SORTED_LINES = 255
_HASH_BITS = 24

# Keys and their sketches are many times larger than the text, so they are joined in passes. Each
# pass shuffles at most roughly the size of the text or this many bytes, whichever is larger.
PASS_BYTES = 256 << 20

# Rows per page. Lines are stored sorted by length, so a pass can skip pages outside its range.
_PAGE_LINES = 1000

# A line's sketch is a MinHash of its character 5-grams, with 128 bins of 4 bits each.
_SKETCH_GRAM, _BINS, _BIN_BITS = 5, 128, 4

# The sketch also stores character counts modulo 256 and the line length. ``vague`` flags repetitive
# lines, whose MinHash is unreliable because a few edits can change most of it.
_SKETCH_DTYPE = np.dtype(
    [
        ("bits", "u8", (2, _BIN_BITS)),
        ("counts", "i1", 16),
        ("length", "i4"),
        ("vague", "?"),
    ]
)

_SEPARATORS = string.punctuation + string.whitespace
_NORMALIZATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + _SEPARATORS).encode(),
    (string.ascii_lowercase + " " * len(_SEPARATORS)).encode(),
)


def dedup_lines(
    docs: DataFrame,
    min_similarity: float = 0.85,
    n_blocks: int = 12,
    block_bits: int = 48,
    recall: float = 0.99,
) -> DataFrame:
    """Deduplicate lines, keeping the first in each cluster by ``doc_id`` and position.

    Lines are lowercased, with ASCII punctuation and whitespace collapsed to single spaces. Two
    lines match if ``1 - edit_distance / longer_length`` is at least ``min_similarity``, and
    clusters are the connected components of the matches.

    Candidate pairs share one of ``n_blocks`` SimHash blocks of ``block_bits`` bits, as nearly
    identical lines do, or a seed (a sampled n-gram), which every line has. They are prefiltered
    on compact sketches before their text is shuffled. The seeds and prefilter are tuned to the
    threshold and line length, so that a pair exactly at the threshold, with randomly placed edits,
    is found with probability ``recall``. Recall is higher for fewer or adjacent edits, such as a
    changed word, and lower for evenly spaced ones.

    Adds ``kept``, the text without the removed lines and their line feeds, and ``removed``, the
    removed byte spans. Lines containing only punctuation and whitespace are always kept, and null
    text stays null. Rows with the same id are deduplicated to the longest document, and rows with a
    null id pass through unchanged. Other columns are preserved unless named ``kept`` or
    ``removed``.
    """
    if not 1 <= block_bits <= 56 or not 1 <= n_blocks <= 128:
        raise ValueError("There must be 1 to 128 blocks of 1 to 56 bits")
    if not (0 < min_similarity <= 1 and 0 < recall < 1):
        raise ValueError("The similarity must be in (0, 1] and the recall in (0, 1)")
    docs = deduplicate_by_id(docs)
    miss_rate = (1 - recall) / 2
    classes = build_length_classes(min_similarity, miss_rate)
    search = _Search(min_similarity, n_blocks, block_bits, miss_rate, classes)
    candidate_fn = partial(_find_candidates, search)
    verifier = partial(_make_edit_verifier, min_similarity)
    duplicates = find_duplicate_spans(
        docs, _lines, normalise_lines, verifier, candidate_fn, in_bulk=True
    )
    return remove_text_spans(docs, stage(duplicates.select("doc_id", "start", "end")))


def normalise_lines(lines: pa.Array) -> pa.Array:
    """Lowercase binary lines, collapse ASCII punctuation and whitespace to one space, and trim."""
    data, bounds = texts.unpack(lines)
    if data.max(initial=0) >= 0x80:
        try:
            decoded = lines.cast(pa.string())
        except pa.ArrowInvalid:
            decoded = pa.array(
                [line.decode(errors="replace") for line in lines.to_pylist()]
            )
        data, bounds = texts.unpack(pc.utf8_lower(decoded))
    data = np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8)
    is_space = data == ord(" ")
    extra_spaces = np.flatnonzero(is_space[:-1] & is_space[1:])
    collapsed = texts.pack(
        np.delete(data, extra_spaces), bounds - np.searchsorted(extra_spaces, bounds)
    )
    return pc.ascii_trim(collapsed.view(pa.string()), " ").view(pa.binary())


def simhash_blocks(
    lines: pa.Array, n_blocks: int, block_bits: int
) -> np.ma.MaskedArray:
    """Return a row of SimHash blocks per normalised line, masking blocks with too few features.

    Each feature is assigned to a single block by its hash. An edit therefore changes a few blocks
    and leaves the rest intact, whereas standard SimHash would perturb every block slightly.
    """
    blocks = np.ma.masked_all(len(lines) * n_blocks, np.int64)
    for start in range(0, len(lines), _SORTED_LINES):
        chunk = lines[start : start + _SORTED_LINES]
        features = _extract_features(chunk)
        hash_bounds = (np.arange(len(chunk) * n_blocks + 1) << _HASH_BITS) // n_blocks
        block_bounds = np.searchsorted(features, hash_bounds.astype(np.uint32))
        hashes = texts.mix64((features & (1 << _HASH_BITS) - 1).astype(np.uint64))
        valid_blocks = np.flatnonzero(np.diff(block_bounds) >= _MIN_BLOCK_FEATURES)
        bits = texts.majority_bits(hashes, block_bounds) >> (64 - block_bits)
        blocks[start * n_blocks + valid_blocks] = bits[valid_blocks]
    return blocks.reshape(-1, n_blocks)


def _extract_features(lines: pa.Array) -> np.ndarray:
    """Return the sorted, distinct features, each packed as a line index followed by a hash."""
    data, bounds = texts.unpack(lines)
    lengths = np.diff(bounds)
    hashes = texts.sliding_uint64(data).astype(np.uint32)
    hashes *= np.uint32(0x9E3779B1)
    hashes ^= hashes >> 15
    hashes *= np.uint32(0x85EBCA77)
    tail_idx = concat_ranges(
        bounds[:-1] + _LONG_LINE_BYTES, np.maximum(lengths - _LONG_LINE_BYTES, 0)
    )
    hashes[tail_idx] = sum(
        hashes[tail_idx - n * _GRAM_BYTES] * np.uint32(2 * n + 1) for n in range(4)
    )
    features = np.repeat(np.arange(len(lines), dtype=np.uint32) << _HASH_BITS, lengths)
    features |= hashes >> (32 - _HASH_BITS)
    # Replace n-grams that cross a line end with a sentinel that sorts last and ends the array.
    n_incomplete = np.minimum(lengths, _GRAM_BYTES - 1)
    features[concat_ranges(bounds[1:] - n_incomplete, n_incomplete)] = (
        _SORTED_LINES << _HASH_BITS
    )
    features.sort()
    return features[:-1].compress(features[:-1] != features[1:])


def _lines(batch: pa.RecordBatch) -> Iterator[dict]:
    data, bounds = texts.unpack(batch["text"])
    line_bounds, row_ids = texts.split_lines(data, bounds)
    all_lines = texts.pack(data, line_bounds)
    for chunk in iter_sub_batches(all_lines):
        lines = normalise_lines(all_lines[chunk])
        non_empty = np.flatnonzero(pc.binary_length(lines))
        lines = lines.take(non_empty)
        line_idx = non_empty + chunk.start
        content, content_bounds = texts.unpack(lines)
        yield {
            "doc_id": batch["doc_id"].take(row_ids[line_idx]),
            "start": line_bounds[line_idx] - bounds[row_ids[line_idx]],
            "end": line_bounds[line_idx + 1] - bounds[row_ids[line_idx]],
            "digest": compute_span_digests(
                content, content_bounds[:-1], content_bounds[1:]
            ),
            "keys": pa.repeat(b"", len(lines)),
        }


def _find_candidates(search: "_Search", fetch: FetchFn) -> tuple[DataFrame, DataFrame]:
    schema = "node bigint, length int, payload binary, blocks binary, sketch binary"
    lines = fetch(search.describe, schema)
    # Sort by length so that each batch needs seeds for only one or two length classes.
    lines = lines.sortWithinPartitions(octet_length("payload"))
    # The staged lines are as large as the corpus, so retain only the candidates after the search.
    stage_in_outer_scope = partial(copy_context().run, stage)
    with short_lived_staging(lines.sparkSession):
        lines = stage(lines, page_rows=_PAGE_LINES)
        members = stage_in_outer_scope(_find_bucket_members(search, lines))
        payloads = lines.select("node", "payload").join(members, "node", "left_semi")
        return members, stage_in_outer_scope(payloads)


def _find_bucket_members(search: "_Search", lines: DataFrame) -> DataFrame:
    member_dfs = [lines.selectExpr("node", "node AS key").limit(0)]
    for classes, partitions in _plan_passes(search, lines):
        pass_lines = lines.where(
            col("length").between(classes[0].shortest, classes[-1].stop - 1)
        )
        member_dfs.append(
            stage(
                screened_members(
                    pass_lines, partitions, _SKETCH_DTYPE.itemsize, search.screen
                )
            )
        )
    members = reduce(lambda acc, df: acc.union(df), member_dfs).distinct()
    return members.withColumn("slot", lit(0))


def _plan_passes(
    search: "_Search", lines: DataFrame
) -> Iterator[tuple[list, list[KeyPartition]]]:
    """Yield the length classes and corresponding key partitions for each pass.

    A partition covers all keys of its class or a subset of the key groups. Each line is read only
    in the passes that include its length classes.
    """
    n_cores = lines.sparkSession.sparkContext.defaultParallelism
    # Safe to collect: there are at most sqrt(2 * total characters) distinct lengths.
    histogram = lines.groupBy("length").count().toArrow()
    lengths, counts = (np.asarray(column, np.int64) for column in histogram.columns)
    remaining_bytes = max_bytes = max(int(lengths @ counts), PASS_BYTES)
    classes, partitions = [], []
    for length_class in search.classes:
        in_class = (lengths >= length_class.shortest) & (lengths < length_class.stop)
        if not in_class.any():
            continue
        n_rows = int(counts[in_class].sum())
        n_keys = counts[in_class] @ (
            length_class.n_seeds(lengths[in_class]) + search.n_blocks
        )
        for n_parts in (1 << n for n in range(NUM_KEY_GROUPS.bit_length())):
            class_partitions = [
                KeyPartition(
                    n_rows,
                    math.ceil(n_keys / n_parts),
                    partial(search.keys, length_class, n, n_parts),
                )
                for n in range(n_parts)
            ]
            _, n_bytes = class_partitions[0].layout(_SKETCH_DTYPE.itemsize, n_cores)
            if n_bytes <= max_bytes:
                break
        for partition in class_partitions:
            if partitions and n_bytes > remaining_bytes:
                yield classes, partitions
                classes = []
                partitions = []
                remaining_bytes = max_bytes
            classes.append(length_class)
            partitions.append(partition)
            remaining_bytes -= n_bytes
    if partitions:
        yield classes, partitions


@dataclass(frozen=True)
class _Search:
    """Join key generation and prefiltering, each allowed a false negative rate of ``miss``."""

    min_similarity: float
    n_blocks: int
    block_bits: int
    miss: float
    classes: list[LengthClass]

    def describe(self, batch: pa.RecordBatch) -> Iterator[dict]:
        lines = batch["payload"]
        keys = simhash_blocks(lines, self.n_blocks, self.block_bits)
        keys = keys | np.arange(self.n_blocks) << self.block_bits
        sketches = _compute_sketches(one_byte_per_character(lines))
        sketch_bounds = _SKETCH_DTYPE.itemsize * np.arange(len(lines) + 1)
        yield {
            "node": batch["node"],
            "length": sketches["length"].copy(),
            "payload": lines,
            "blocks": pack_keys(
                keys.compressed(), texts.lengths_to_bounds(keys.count(axis=1))
            ),
            "sketch": texts.pack(sketches.view(np.uint8), sketch_bounds),
        }

    def keys(
        self, length_class: LengthClass, part: int, n_parts: int, batch: pa.RecordBatch
    ) -> Iterator:
        """Yield the SimHash block keys and seed keys for one partition of a length class.

        Like seeds, blocks are joined per class: similar lines share the class of the longer one.
        """
        lengths = np.asarray(batch["length"])
        in_class = (lengths >= length_class.shortest) & (lengths < length_class.stop)
        if in_class.any():
            data, bounds = texts.unpack(batch["blocks"])
            keys = texts.mix64(data.view(np.uint64))
            row_ids = texts.bounds_to_row_ids(bounds // keys.itemsize)
            in_partition = in_class[row_ids] & (keys % n_parts == part)
            yield row_ids[in_partition], keys[in_partition], -1
            yield from iter_seed_keys(
                one_byte_per_character(batch["payload"]), [length_class], part, n_parts
            )

    def screen(self, sketches: np.ndarray) -> "_Screen":
        return _Screen(sketches.view(_SKETCH_DTYPE), self.min_similarity, self.miss)


class _Screen:
    """Prefilter for lines that share a key, based on key position, character counts and MinHash."""

    def __init__(self, sketches: np.ndarray, min_similarity: float, miss_rate: float):
        self._bits, self._counts, self._length, self._vague = (
            sketches[name].copy() for name in _SKETCH_DTYPE.names
        )
        self._edits = allowed_edits(self._length, min_similarity).astype(np.int32)
        self._longest = int(self._length.max(initial=0))
        longest_match = np.minimum(
            np.ceil(self._length / min_similarity), self._longest
        )
        self._reach = allowed_edits(longest_match, min_similarity).astype(np.int32)
        p_intact = min_similarity**_SKETCH_GRAM
        self._fewest = _min_matching_bins(
            p_intact / (2 - p_intact), NormalDist().inv_cdf(1 - miss_rate)
        )

    def window(
        self, row_ids: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the position range in which to search for each key's matches.

        An edit shifts a seed by at most half a position relative to the middle of its line.
        """
        start = (
            2 * positions.astype(np.int64) - self._length.take(row_ids) + self._longest
        )
        end = np.where(
            positions < 0, 2 * self._longest, start + self._reach.take(row_ids)
        )
        return np.where(positions < 0, 0, start + 1), end + 1

    def close(self, rows: np.ndarray, positions: np.ndarray) -> np.ndarray:
        lengths = self._length.take(rows)
        max_edits = np.maximum(*self._edits.take(rows))
        length_diff = lengths[0] - lengths[1]
        shift = positions[0] - positions[1]
        # Shifting a seed by one position relative to either end of its line costs one edit.
        min_edits = np.abs(shift) + np.abs(length_diff - shift)
        pair_idx = np.flatnonzero(
            (min_edits <= max_edits) | (np.minimum(*positions) < 0)
        )
        counts = self._counts.take(rows.take(pair_idx, axis=1), axis=0)
        pair_idx = pair_idx.compress(
            _passes_count_filter(
                *counts, length_diff.take(pair_idx), max_edits.take(pair_idx)
            )
        )
        rows = rows.take(pair_idx, axis=1)
        passes_minhash = _passes_bin_filter(
            *self._bits.take(rows, axis=0), self._fewest
        )
        return pair_idx[passes_minhash | np.logical_or(*self._vague.take(rows))]


def _compute_sketches(lines: pa.Array) -> np.ndarray:
    """Compute sketches for lines encoded as one byte per character. Empty bins are zero."""
    sketches = np.zeros(len(lines), _SKETCH_DTYPE)
    sketches["counts"], sketches["length"] = _count_characters(lines)
    # Pad each line so that characters at either end appear in as many n-grams as the others.
    padding, separator = (
        pa.scalar(b" " * n, lines.type) for n in (_SKETCH_GRAM - 1, 0)
    )
    data, bounds = texts.unpack(pc.binary_join_element_wise(padding, lines, separator))
    ngrams = texts.sliding_uint64(np.append(data, data[: _SKETCH_GRAM - 1]))[
        : len(data)
    ]
    hashes = texts.mix64(ngrams << (64 - 8 * _SKETCH_GRAM))
    bin_idx = _BINS * texts.bounds_to_row_ids(bounds) + (
        hashes.view(np.int64) & _BINS - 1
    )
    min_hashes = np.full((len(lines), _BINS), 1 << 31, np.uint32)
    np.minimum.at(min_hashes.ravel(), bin_idx, (hashes >> 33).astype(np.uint32))
    non_empty = min_hashes < 1 << 31
    values = (min_hashes % (2**_BIN_BITS - 1) + 1).astype(np.uint8) * non_empty
    for bit in range(_BIN_BITS):
        sketches["bits"][..., bit] = np.packbits(values & 1 << bit, axis=1).view(
            np.uint64
        )
    n_distinct = non_empty.sum(axis=1) * 2.0**31 / (min_hashes.mean(axis=1) + 1)
    sketches["vague"] = sketches["length"] > 4 * n_distinct
    return sketches


def _min_matching_bins(jaccard: float, z_score: float) -> np.ndarray:
    """Build a lookup table of the minimum number of matching bins required of a pair.

    Each threshold is ``z_score`` standard deviations below the count expected at the given Jaccard
    similarity. The table is indexed by the number of bins non-empty in either line, then in both.
    """
    n_either, n_both = np.ogrid[: _BINS + 1, : _BINS + 1]
    n_either, n_both = np.maximum(n_either, 1), np.minimum(n_both, n_either)
    expected = jaccard * n_either + np.maximum(n_both - jaccard * n_either, 0) / (
        2**_BIN_BITS - 1
    )
    return expected - z_score * np.sqrt(expected * (1 - expected / n_either)) - 0.5


def _passes_bin_filter(
    left: np.ndarray, right: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    bit_planes = (bits.reshape(-1, _BIN_BITS).T for bits in (left, right, left ^ right))
    left_filled, right_filled, mismatched = (
        reduce(np.bitwise_or, words) for words in bit_planes
    )
    masks = (
        left_filled | right_filled,
        left_filled & right_filled,
        left_filled & ~mismatched,
    )
    n_either, n_both, n_matching = (
        n[::2] + n[1::2] for n in map(np.bitwise_count, masks)
    )
    return n_matching >= thresholds.take(
        n_either.astype(np.int64) * len(thresholds) + n_both
    )


def _count_characters(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = texts.unpack(lines)
    buckets = data * np.uint8(157) >> 4
    counts = np.bincount(
        16 * texts.bounds_to_row_ids(bounds) + buckets, minlength=16 * len(lines)
    )
    return counts.astype(np.int8).reshape(-1, 16), np.diff(bounds)


def _passes_count_filter(
    left: np.ndarray, right: np.ndarray, length_diff, limit
) -> np.ndarray:
    """Check whether each pair's character counts allow an edit distance within ``limit``.

    There are no false negatives: an edit changes the counts and length by at most two in total.
    """
    count_diffs = np.abs(left - right).view(np.uint16).ravel()
    # Each 64-bit word packs four partial sums; the multiplication adds them into the top 16 bits.
    sums = ((count_diffs & 0xFF) + (count_diffs >> 8)).view(np.int64)
    l1_distance = (sums[::2] + sums[1::2]) * 0x0001_0001_0001_0001 >> 48
    return l1_distance + np.abs(length_diff) <= 2 * limit


def _make_edit_verifier(
    min_similarity: float, rows: pa.Table, _: np.ndarray
) -> Callable:
    """Build an edit distance verifier that compares a pair once even if it is in many buckets."""
    nodes = np.unique_all(np.asarray(rows["node"]))
    payloads = rows["payload"].take(nodes.indices)
    line_ids = nodes.inverse_indices
    lines = StringBatch(payloads)
    chunk_stats = (
        _count_characters(one_byte_per_character(payloads[chunk]))
        for chunk in iter_sub_batches(payloads)
    )
    counts, lengths = map(np.concatenate, zip(*chunk_stats))
    max_edits = allowed_edits(lengths, min_similarity)

    def is_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_ids, unique_pairs = pd.factorize(
            line_ids[left] * len(lengths) + line_ids[right]
        )
        left, right = np.divmod(unique_pairs, len(lengths))
        length_diff = lengths[left] - lengths[right]
        limit = np.maximum(max_edits[left], max_edits[right])
        is_match = _passes_count_filter(
            *counts.take(np.stack([left, right]), axis=0), length_diff, limit
        )
        for check in (lines.may_be_within, lines.within_distance):
            candidates = np.flatnonzero(is_match)
            is_match[candidates] = check(
                left[candidates], right[candidates], limit[candidates]
            )
        return is_match[pair_ids]

    return is_similar
