"""Sketch-based candidate filtering that splits join buckets before any text is shuffled."""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple, Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from reelspark.llm import texts
from reelspark.llm.batches import limit_batch_bytes, iter_sub_batches
from reelspark.llm.collisions import merge_labels
from reelspark.operators.arrays import concat_ranges, sort_with_indices

# Target size in bytes of the keys and sketches processed by one task.
SHARD_BYTES = 64 << 20

# Number of keys a task buffers before flushing.
MAX_BUFFERED_ENTRIES = 1_000_000

# Approximate rows per flushed batch. With many shards, each key carries its own copy of a sketch.
_BATCH_ROWS = 20_000

# Approximate keys per sort chunk in a shard. Sorting needs several times their size in memory.
_SORT_CHUNK_ENTRIES = 500_000

# A key that occurs more often than this in one task is hot. Its rows are not collected in a single
# shard, and its bucket is not split.
HOT_KEY_THRESHOLD = 500

# Approximate keys and pairs per chunk when filtering a shard, sized for CPU cache locality.
_RUN_ENTRIES, _RUN_PAIRS = 30_000, 30_000

# The upper 32 bits of a key select its shard, and only the lower 32 are shuffled. Keys that collide
# as a result share a bucket, which adds a few candidate pairs but never drops any.
_ENTRY_DTYPE = np.dtype([("key", "u4"), ("place", "i2")])
_MEMBER_DTYPE = np.dtype([("node", "i8"), ("key", "i8")])

# The sentinel ``place`` that marks a key as hot in its shard, and the largest valid ``place``.
_WITNESS = np.iinfo(np.int16).min
_LAST_PLACE = np.iinfo(np.int16).max

# A shuffle record stores each row's node, sketch and entry count once, regardless of its key count.
_SHUFFLE_COLS = ("nodes", "sketches", "counts", "entries", "crowds")


class KeyPartition(NamedTuple):
    """A set of keys that are only compared with each other, with estimated row and key counts.

    ``keys_of`` yields row indices into a batch, their keys (uniformly distributed hashes), and each
    key's offset in its row, or -1 as a wildcard. Offsets that overflow int16 also become wildcards.
    """

    n_rows: int
    n_keys: int
    keys_of: Callable[[pa.RecordBatch], Iterable[tuple[np.ndarray, ...]]]

    def layout(self, sketch_bytes: int, n_cores: int) -> tuple[int, int]:
        """Return the number of shards and the estimated total shuffle size in bytes."""
        row_bytes = sketch_bytes + 12
        key_bytes = self.n_keys * _ENTRY_DTYPE.itemsize
        n_shards = min(self.n_keys // MAX_BUFFERED_ENTRIES + 1, n_cores)
        while True:
            n_shard_rows = self.n_rows * n_shards
            n_bytes = key_bytes - row_bytes * n_shard_rows * math.expm1(
                -self.n_keys / n_shard_rows
            )
            if n_bytes <= n_shards * SHARD_BYTES:
                return n_shards, math.ceil(n_bytes)
            n_shards = math.ceil(n_bytes / SHARD_BYTES)


class CandidateFilter(Protocol):
    """Filters candidate pairs using each key's ``offset`` and the sketch of its ``row``."""

    def window(
        self, row: np.ndarray, offset: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's zero-based sort position and the last position it can match."""

    def close(self, rows: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the indices of the pairs that may match. The inputs hold one pair per column."""


def screened_members(
    nodes: DataFrame,
    partitions: list[KeyPartition],
    sketch_bytes: int,
    make_filter: Callable[[np.ndarray], CandidateFilter],
) -> DataFrame:
    """Return each ``node`` and its group ``key`` for rows that share a key and may be connected.

    ``nodes`` has the columns ``node``, ``payload`` and ``sketch``. ``make_filter`` takes the raw
    sketch bytes. A group's key depends only on its nodes, so a group found under multiple keys
    only needs to be verified once.
    """
    n_cores = nodes.sparkSession.sparkContext.defaultParallelism
    bounds = texts.lengths_to_bounds(
        [partition.layout(sketch_bytes, n_cores)[0] for partition in partitions]
    )

    def route_to_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffers = [_ShuffleBuffer(range(*shards)) for shards in pairwise(bounds)]
        for sub_batch in (
            batch[rows]
            for batch in batches
            for rows in iter_sub_batches(batch["payload"])
        ):
            for partition, buffer in zip(partitions, buffers):
                buffer.add(sub_batch, list(partition.keys_of(sub_batch)))
            if sum(buffer.n_entries for buffer in buffers) >= MAX_BUFFERED_ENTRIES:
                yield from max(buffers, key=lambda buffer: buffer.n_entries).parcels()
        for buffer in buffers:
            if buffer.n_entries:
                yield from buffer.parcels()

    def filter_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffers = {name: bytearray() for name in _SHUFFLE_COLS}
        for batch in batches:
            for name in _SHUFFLE_COLS:
                buffers[name] += memoryview(texts.unpack(batch[name])[0])
        dtypes = np.int64, np.uint8, np.int32, _ENTRY_DTYPE, _MEMBER_DTYPE
        node, sketches, counts, entries, hot_members = map(
            np.frombuffer, map(buffers.pop, _SHUFFLE_COLS), dtypes
        )
        if len(node) or len(hot_members):
            pair_filter = make_filter(sketches)
            del sketches
            groups = _iter_candidate_groups(
                batch["shard"][0].as_py(), node, counts, entries, pair_filter
            )
            members = pd.DataFrame(
                np.concatenate([hot_members, *groups])
            ).drop_duplicates()
            yield pa.RecordBatch.from_pandas(members, preserve_index=False)

    limit_batch_bytes(nodes.sparkSession)
    routed = nodes.mapInArrow(
        route_to_shards,
        ", ".join(["shard int", *(f"{n} binary" for n in _SHUFFLE_COLS)]),
    )
    shards = routed.repartitionById(int(bounds[-1]), "shard")
    return shards.mapInArrow(filter_shard, "node bigint, key bigint")


class _ShuffleBuffer:
    """Map-side buffer for the entries of one ``KeyPartition``, flushed to its ``shards``."""

    def __init__(self, shards: range):
        self._shards = shards
        self._clear()

    def _clear(self) -> None:
        self._rows, self._entries, self._n_rows, self.n_entries = [], [], 0, 0

    def add(
        self, batch: pa.RecordBatch, key_chunks: list[tuple[np.ndarray, ...]]
    ) -> None:
        for row, keys, offset in key_chunks:
            entries = np.empty(len(row), _ENTRY_DTYPE)
            entries["key"], entries["place"] = keys, np.where(
                offset > _LAST_PLACE, -1, offset
            )
            shard = ((keys.view(np.uint64) >> 32) * len(self._shards) >> 32).view(
                np.int64
            )
            self._entries.append((shard, row + self._n_rows, entries.view(np.uint8)))
            self.n_entries += len(row)
        if key_chunks:
            sketches = texts.unpack(batch["sketch"])[0].reshape(len(batch), -1)
            self._rows.append((np.array(batch["node"]), sketches.copy()))
            self._n_rows += len(batch)

    def parcels(self) -> Iterator[pa.RecordBatch]:
        """Flush the buffer as batches of shuffle records.

        A hot key sends one sentinel entry to its shard. Its member records can go to any shard.
        """
        node, sketches = map(np.concatenate, zip(*self._rows))
        shard, row, entries = map(np.concatenate, zip(*self._entries))
        entries = entries.view(_ENTRY_DTYPE)
        n_shards = len(self._shards)
        self._clear()

        hot_idx, hot_keys = _find_hot_keys(shard + self._shards.start, entries["key"])
        hot_members = _to_member_records(node[row[hot_idx]], hot_keys)
        shard_row = shard * len(node) + row
        if len(hot_idx):
            entries["place"][hot_idx] = _WITNESS
            duplicate_idx = hot_idx[pd.Index(hot_keys).duplicated()]
            shard_row = np.delete(shard_row, duplicate_idx)
            entries = np.delete(entries, duplicate_idx)

        del shard, row
        shard_row, order = sort_with_indices(shard_row)
        runs = _run_bounds(shard_row)
        shard, row = np.divmod(shard_row[runs[:-1]], len(node))
        row_bounds = np.searchsorted(shard, np.arange(n_shards + 1))
        for start, stop in pairwise(_run_bounds(row_bounds[:-1] // _BATCH_ROWS)):
            row_idx = row[row_bounds[start] : row_bounds[stop]]
            offsets = runs[row_bounds[start] : row_bounds[stop] + 1]
            bounds = row_bounds[start : stop + 1] - row_bounds[start]
            columns = [
                pa.array(self._shards[start:stop], pa.int32()),
                _pack_binary(node[row_idx], bounds),
                _pack_binary(sketches.take(row_idx, axis=0), bounds),
                _pack_binary(np.diff(offsets).astype(np.int32), bounds),
                _pack_binary(
                    entries.take(order[offsets[0] : offsets[-1]]),
                    offsets[bounds] - offsets[0],
                ),
                _pack_binary(
                    hot_members,
                    np.arange(start, stop + 1) * len(hot_members) // n_shards,
                ),
            ]
            yield pa.record_batch(columns, ["shard", *_SHUFFLE_COLS])


def _find_hot_keys(shard: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of entries with hot keys, and their bucket keys."""
    slot = key.astype(np.uint16)
    candidate_idx = np.flatnonzero((np.bincount(slot) > HOT_KEY_THRESHOLD).take(slot))
    bucket_keys = shard[candidate_idx] << 32 | key[candidate_idx]
    bucket_ids = pd.factorize(bucket_keys)[0]
    is_hot = np.bincount(bucket_ids)[bucket_ids] > HOT_KEY_THRESHOLD
    return candidate_idx[is_hot], bucket_keys[is_hot]


def _iter_candidate_groups(
    shard: int,
    node: np.ndarray,
    counts: np.ndarray,
    entries: np.ndarray,
    pair_filter: CandidateFilter,
) -> Iterator[np.ndarray]:
    entry_rows = np.repeat(np.arange(len(node), dtype=np.int32), counts)
    for key, order in _iter_shared_keys(entries["key"]):
        row = entry_rows.take(order).astype(np.int64)
        offset = entries["place"][order].astype(np.int32)
        if (is_sentinel := offset == _WITNESS).any():
            is_hot = np.isin(key, key[is_sentinel])
            yield _to_member_records(node[row[is_hot]], shard << 32 | key[is_hot])
            key = key[~is_hot]
            row = row[~is_hot]
            offset = offset[~is_hot]
        pos, max_pos = pair_filter.window(row, offset)
        bucket_base = texts.bounds_to_row_ids(_run_bounds(key)) * (
            max_pos.max(initial=0) + 1
        )
        pos, order = sort_with_indices(bucket_base + pos)
        row = row.take(order)
        offset = offset.take(order)
        max_pos = (bucket_base + max_pos).take(order)
        labels = _label_components(pos, max_pos, row, offset, pair_filter)
        linked = np.flatnonzero(np.bincount(labels).take(labels) > 1)
        members = node[row[linked]]
        labels = labels[linked]
        group_keys = np.zeros(len(row), np.int64)
        np.add.at(
            group_keys, labels, texts.mix64(members.view(np.uint64)).view(np.int64)
        )
        yield _to_member_records(members, group_keys[labels])


def _iter_shared_keys(keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield duplicate keys and their indices in sorted chunks that never split a bucket."""
    n_chunks = min(1 << (len(keys) // _SORT_CHUNK_ENTRIES).bit_length(), 256)
    chunk_ids = keys.astype(np.uint8) & n_chunks - 1
    for indices in (np.flatnonzero(chunk_ids == i) for i in range(n_chunks)):
        key, order = sort_with_indices(keys[indices])
        starts = np.unique(np.searchsorted(key, key[::_RUN_ENTRIES]))
        for start, stop in pairwise([*starts, len(key)]):
            equals_prev = np.pad(key[start + 1 : stop] == key[start : stop - 1], 1)
            shared_idx = start + np.flatnonzero(equals_prev[1:] | equals_prev[:-1])
            yield key.take(shared_idx), indices.take(order.take(shared_idx))


def _label_components(
    pos, max_pos, row: np.ndarray, offset: np.ndarray, pair_filter: CandidateFilter
) -> np.ndarray:
    """Label each entry with the index of the first entry in its connected component.

    Each entry is compared with later entries up to its ``max_pos``. Adjacent entries are compared
    first, so a bucket of near-duplicates needs no further pairs to be enumerated.
    """
    labels = np.arange(len(row))

    def merge_matches(pairs: np.ndarray) -> None:
        merge_labels(
            labels, pairs[:, pair_filter.close(row.take(pairs), offset.take(pairs))]
        )

    left = np.flatnonzero(pos[1:] <= max_pos[:-1])
    merge_matches(np.stack([left, left + 1]))
    label_bounds = _run_bounds(labels)
    right_start = np.maximum(
        np.repeat(label_bounds[1:], np.diff(label_bounds))[left], left + 2
    )
    n_pairs = np.maximum(np.searchsorted(pos, max_pos[left], "right") - right_start, 0)
    for start, stop in pairwise(_run_bounds(np.cumsum(n_pairs) // _RUN_PAIRS)):
        chunk = slice(start, stop)
        pairs = np.stack(
            [
                np.repeat(left[chunk], n_pairs[chunk]),
                concat_ranges(right_start[chunk], n_pairs[chunk]),
            ]
        )
        is_unmerged = np.not_equal(*labels.take(pairs))
        merge_matches(
            pairs if is_unmerged.all() else pairs.compress(is_unmerged, axis=1)
        )
    return labels


def _run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the boundaries of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def _to_member_records(node: np.ndarray, key: np.ndarray) -> np.ndarray:
    return np.column_stack([node, key]).view(_MEMBER_DTYPE).ravel()


def _pack_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    row_bytes = values.itemsize * math.prod(values.shape[1:])
    return texts.pack(values.ravel().view(np.uint8), row_bytes * bounds)
