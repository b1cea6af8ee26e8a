"""Joining rows on multiple hash keys each, without materialising all pairs that share a key."""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    sequence,
    shiftleft,
    struct,
    when,
    xxhash64,
)

from reelspark.llm import texts
from reelspark.llm.batches import limit_batch_bytes
from reelspark.llm.frames import stage
from reelspark.operators.arrays import flatten, concat_ranges
from reelspark.operators.graph import connected_components
from reelspark.operators.joins import bucket, skew_join, spread

# Takes the rows of some tiles and each row's tile id, and returns a predicate on row index pairs.
# Except in bulk mode, each call to the predicate has at most one distinct left row per tile.
Verifier = Callable[
    [pa.Table, np.ndarray], Callable[[np.ndarray, np.ndarray], np.ndarray]
]

# Number of keys that a task buffers at a time while looking for duplicates.
SHARD_KEYS = 500_000

# Buckets are split into slices of about this many rows, or fewer to stay within the byte limit.
SLICE_ROWS = 1000
SLICE_BYTES = 2 << 20

# In bulk mode, a verifier gets up to this many slices, and this many of their pairs per call.
_BULK_SLICES, _BULK_PAIRS = 24, 500_000

_ENTRY_DTYPE = np.dtype(
    [("key", "i8"), ("node", "i8"), ("slot", "i4"), ("repeated", "?")]
)
_KEY_BYTES = _ENTRY_DTYPE["key"].itemsize


def pack_keys(keys: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each row's 64-bit keys into a binary value, which Spark stores faster than an array."""
    return texts.pack(keys.view(np.uint8), _KEY_BYTES * bounds)


def find_shared_keys(keyed_df: DataFrame) -> DataFrame:
    """Return the entries of the ``keys`` lists whose key occurs more than once in the dataset.

    ``keyed_df`` has ``node`` and ``keys`` (an array or the output of ``pack_keys``) and should be
    staged. Returns ``node``, ``key`` and ``slot``, the index in the list. Most keys are unique, so
    many are packed into each shuffled row. A key that repeats within a task is already known to be
    shared: one entry goes to the key's shard and the rest are salted, so that a hot key does not
    skew a single shard.
    """
    is_packed = dict(keyed_df.dtypes)["keys"] == "binary"
    keys_per_row = (
        octet_length("keys") / _KEY_BYTES if is_packed else array_size("keys")
    )
    n_keys = keyed_df.agg(F.sum(keys_per_row)).first()[0] or 1
    n_shards = max(math.ceil(n_keys / SHARD_KEYS), _get_shuffle_partitions(keyed_df))

    def shard_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(_entries(batch))
            if sum(map(len, buffer)) >= SHARD_KEYS:
                yield _pack_shards(np.concatenate(buffer), n_shards)
                buffer = []
        if buffer:
            yield _pack_shards(np.concatenate(buffer), n_shards)

    limit_batch_bytes(keyed_df.sparkSession)
    packed_shards = keyed_df.select("node", "keys").mapInArrow(
        shard_entries, "shard bigint, entries binary"
    )
    return packed_shards.groupBy("shard").applyInArrow(
        _filter_shared_entries, "node bigint, key bigint, slot int"
    )


def _entries(batch: pa.RecordBatch) -> np.ndarray:
    if batch["keys"].type in (pa.binary(), pa.large_binary()):
        data, bounds = texts.unpack(batch["keys"])
        row_ids = texts.bounds_to_row_ids(bounds // _KEY_BYTES)
        keys = data.view(np.int64)
    else:
        row_ids, keys = flatten(batch["keys"])
    entries = np.zeros(len(row_ids), _ENTRY_DTYPE)
    entries["key"], entries["node"] = keys, np.asarray(batch["node"])[row_ids]
    entries["slot"] = (
        np.arange(len(row_ids)) - texts.lengths_to_bounds(np.bincount(row_ids))[row_ids]
    )
    return entries


def _pack_shards(entries: np.ndarray, n_shards: int) -> pa.RecordBatch:
    keys = pd.Index(entries["key"])
    entries["repeated"] = keys.duplicated(keep=False)
    salted_keys = entries["key"] + np.where(
        keys.duplicated(), entries["node"] + entries["slot"], 0
    )
    shard_ids = (texts.mix64(salted_keys.view(np.uint64)) % n_shards).astype(np.int64)
    shards, sizes = np.unique(shard_ids, return_counts=True)
    packed = entries.take(np.argsort(shard_ids)).view(np.uint8)
    bounds = texts.lengths_to_bounds(sizes * _ENTRY_DTYPE.itemsize)
    return pa.record_batch({"shard": shards, "entries": texts.pack(packed, bounds)})


def _filter_shared_entries(parcels: pa.Table) -> pa.Table:
    entries = texts.unpack(parcels["entries"])[0].view(_ENTRY_DTYPE)
    is_shared = entries["repeated"] | pd.Index(entries["key"]).duplicated(keep=False)
    return pa.table(
        {name: entries[name][is_shared] for name in ("node", "key", "slot")}
    )


def cluster_verified_pairs(
    members: DataFrame, payloads: DataFrame, verifier: Verifier, in_bulk: bool = False
) -> DataFrame:
    """Return each ``node``'s component ``root`` in the graph of verified pairs that share a key.

    ``members`` comes from ``find_shared_keys``. ``payloads`` has ``node`` and the binary
    ``payload`` that the verifier needs. Both should be staged. Isolated nodes are omitted.

    The connected components are the same as with an all-pairs comparison, but pairs already known
    to be connected are skipped, and only a spanning forest is written. The first pass compares rows
    within slices of bounded size. For buckets with several slices, a second pass compares members
    outside the largest component with all other members, one pair of slices per tile.

    Set ``in_bulk`` for a verifier that is only efficient on large batches of pairs. It is called
    less often, at the cost of redundant comparisons between nodes that the same call connects.
    """
    sizes = payloads.select("node", octet_length("payload").alias("size"))
    load = greatest(lit(1 / SLICE_ROWS), least(col("size") / SLICE_BYTES, lit(0.5)))
    members = members.join(sizes, "node").select(
        "node", "key", "slot", load.alias("load")
    )
    bucket_aggs = F.sum("load").alias("total"), F.min("node").alias("lead")
    buckets = stage(members.groupBy("key").agg(*bucket_aggs))
    total_load, max_load = buckets.agg(F.sum("total"), F.max("total")).first()
    oversized_buckets = buckets.where("total > 1").select(
        "key", ceil("total").alias("n_slices")
    )

    def build_spanning_forest(rows: pa.Table) -> pa.Table:
        edges = _build_tile_forests(rows, verifier, _BULK_PAIRS if in_bulk else 0)
        return _merge_forests(edges) if in_bulk else edges

    def find_edges(tiles: DataFrame, n_slices: float) -> DataFrame:
        slices_per_task, tasks_per_partition = (_BULK_SLICES, 1) if in_bulk else (1, 4)
        n_tasks = max(
            math.ceil(n_slices / slices_per_task),
            tasks_per_partition * _get_shuffle_partitions(tiles),
        )
        tiles = tiles.select("node", "key", "slot", "tile", "label", "inside")
        if in_bulk:
            tiles = skew_join(tiles, _assign_bucket_addresses(buckets), "key")
        task_id = bucket(n_tasks, "address" if in_bulk else "key", "tile")
        tiles = tiles.join(payloads, "node").withColumn("task", task_id)
        task_groups = spread(tiles, "task").groupBy("task")
        return stage(
            task_groups.applyInArrow(build_spanning_forest, "a bigint, b bigint")
        )

    slices = skew_join(members, oversized_buckets, "key", "left").withColumns(
        {
            "tile": bucket(coalesce("n_slices", lit(1)), "node").cast("bigint"),
            "label": col("node"),
            "inside": lit(False),
        }
    )
    roots = connected_components(find_edges(slices, total_load or 1))
    if (max_load or 0) <= 1:
        return roots
    labelled = skew_join(members, oversized_buckets, "key", "left_semi").join(
        roots, "node", "left"
    )
    tiles = stage(
        _build_outsider_tiles(
            stage(labelled.withColumn("label", coalesce("root", "node")))
        )
    )
    edges = find_edges(tiles, tiles.agg(F.sum("load")).first()[0] or 1)
    return roots if edges.isEmpty() else connected_components(edges.union(roots))


def _assign_bucket_addresses(buckets: DataFrame) -> DataFrame:
    """Co-locate small buckets with the same minimum node by ``address``; they share many pairs."""
    n_addresses = ceil(col("total") * _BULK_SLICES)
    return buckets.select(
        "key", xxhash64("lead", bucket(n_addresses, "key")).alias("address")
    )


def _build_outsider_tiles(members: DataFrame) -> DataFrame:
    """Replicate members into tiles pairing each slice outside the largest component with all others."""
    component_loads = members.groupBy("key", "label").agg(F.sum("load").alias("load"))
    slice_plans = component_loads.groupBy("key").agg(
        F.max(struct("load", "label"))["label"].alias("main"),
        ceil(F.sum("load") - F.max("load")).alias("n_outer"),
        ceil(F.max("load")).alias("n_inner"),
    )
    members = skew_join(members, stage(slice_plans.where("n_outer > 0")), "key")
    in_largest = col("label") == col("main")
    n_outer = col("n_outer")
    n_inner = col("n_inner")
    slice_id = when(in_largest, n_outer + bucket(n_inner, "node")).otherwise(
        bucket(n_outer, "node")
    )
    n_replicas = when(in_largest, n_outer).otherwise(n_outer + n_inner)
    replicated = members.withColumn("other", explode(sequence(lit(0), n_replicas - 1)))
    return replicated.withColumns(
        {"tile": _pair_key(slice_id, col("other")), "inside": in_largest}
    )


def _pair_key(left: Column, right: Column) -> Column:
    return shiftleft(least(left, right).cast("bigint"), 32) + greatest(left, right)


def _build_tile_forests(rows: pa.Table, verifier: Verifier, max_pairs: int) -> pa.Table:
    """Return the edges of a spanning forest for each tile.

    All tiles are processed together. In each round, the first remaining row of a tile (the pivot)
    is compared with the remaining rows that have a different label, merged with its matches, and
    removed. The number of pivots per round grows as far as ``max_pairs`` allows.
    """
    rows = rows.sort_by(
        [(name, "ascending") for name in ("key", "tile", "inside", "node")]
    )
    key, tile, label = (
        pd.factorize(np.asarray(rows[n]))[0] for n in ("key", "tile", "label")
    )
    tile = texts.dense_ids(key, tile)
    label = texts.dense_ids(tile, label)
    is_match = verifier(rows, tile)
    node = np.asarray(rows["node"])
    remaining = np.arange(len(rows))
    edges = [np.empty((2, 0), np.int64)]
    n_pivots = 1
    while len(remaining):
        n_pivots = max(min(n_pivots, max_pairs // len(remaining)), 1)
        sizes = np.unique_counts(tile[remaining]).counts
        is_pivot = concat_ranges(np.zeros_like(sizes), sizes) < n_pivots
        pivots = np.flatnonzero(is_pivot)
        n_following = np.repeat(np.cumsum(sizes), sizes)[pivots] - pivots - 1
        pairs = remaining[
            np.stack(
                [np.repeat(pivots, n_following), concat_ranges(pivots + 1, n_following)]
            )
        ]
        pairs = pairs[:, label[pairs[0]] != label[pairs[1]]]
        edges += merge_labels(label, pairs[:, is_match(*pairs)])
        has_candidates = np.bincount(tile[pairs[0]], minlength=tile[-1] + 1) > 0
        remaining = remaining[~is_pivot & has_candidates[tile[remaining]]]
        n_pivots = 4 * n_pivots
    a, b = node[np.hstack(edges)]
    return pa.table({"a": a, "b": b})


def _merge_forests(edges: pa.Table) -> pa.Table:
    """Merge a task's tile forests into one, dropping redundant edges from overlapping tiles."""
    node, endpoints = np.unique(
        np.concatenate([edges["a"], edges["b"]]), return_inverse=True
    )
    spanning_edges = merge_labels(np.arange(len(node)), endpoints.reshape(2, -1))
    a, b = node[np.hstack([np.empty((2, 0), np.int64), *spanning_edges])]
    return pa.table({"a": a, "b": b})


def merge_labels(label: np.ndarray, pairs: np.ndarray) -> list[np.ndarray]:
    """Union the labels of each pair in place, and return only the pairs that caused a merge."""
    spanning_edges = []
    while pairs.size:
        low, high = np.sort(label[pairs], axis=0)
        high, first_idx = np.unique(high, return_index=True)
        spanning_edges.append(pairs[:, first_idx])
        parent = np.arange(len(label))
        parent[high] = low[first_idx]
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        label[:] = parent[label]
        pairs = pairs[:, label[pairs[0]] != label[pairs[1]]]
    return spanning_edges


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
