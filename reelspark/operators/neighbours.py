"""Approximate nearest neighbours by cosine similarity, using a k-means tree built level by level.

Every vector is a *member* of one cell and *probes* the few cells with the nearest centroids.
Oversized cells are split until none remain, so the number of comparisons per vector is bounded
regardless of the dataset size.

While the tree is built, the centroids are broadcast and each vector stays a single row. Vectors
are replicated only for the search. The nearest cell is searched first, which sets a similarity
threshold for pruning candidates from the remaining cells.
"""

from collections.abc import Iterable, Iterator
from functools import cache, partial
from itertools import count
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    arrays_zip,
    col,
    collect_list,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from reelspark.functions.numbers import score_desc
from reelspark.operators.arrays import CHUNK_CELLS, iter_chunks, flatten, concat_ranges
from reelspark.operators.blocks import apply_broadcast_block, apply_cogrouped_blocks
from reelspark.operators.joins import bucket, by_size, skew_join
from reelspark.operators.ranking import top_per_group
from reelspark.sources.scratch import eager_shuffle_cleanup, stage

# The root is always split into up to MAX_FAN_OUT cells of about AIM_CELL members. A cell that
# still has more than MAX_CELL members is split again.
MAX_CELL = 4000
AIM_CELL = 500
MAX_FAN_OUT = 256

# A level whose centroids have more coordinates than this is broadcast in multiple passes.
BROADCAST_COORDINATES = 2_000_000

_SAMPLES_PER_CENTROID = 30
_KMEANS_ITERATIONS = 8

# Values are normalized only when used, because the raw values compress far better.
_VECTOR_SCHEMA = "features array<bigint>, values array<double>, norm double"
_VECTOR_COLUMNS = ["id", "features", "values", "norm"]

# ``home`` is the cell a point is a member of, if any. ``blocks`` are its probed cells, nearest first.
_POINT_SCHEMA = f"id bigint, {_VECTOR_SCHEMA}, home bigint, blocks array<bigint>, closeness array<double>"
_NEIGHBOURS_SCHEMA = "others array<bigint>, cosines array<double>"


def find_nearest_neighbours(entries: DataFrame, k: int, probes: int) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each vector.

    ``entries`` holds distinct (id, feature, value) rows. Returns ``id``, ``rank``, ``other`` and
    ``similarity``, which is the exact cosine and always positive. More ``probes`` improve recall.
    """
    with eager_shuffle_cleanup(entries.sparkSession):
        points = stage(
            _assign_to_root_cell(entries.toDF("id", "feature", "value"), k), "zstd"
        )
        for level in count():
            members = points.where("home IS NOT NULL").select(
                *_VECTOR_COLUMNS, col("home").alias("block")
            )
            cell_sizes = members.groupBy("block").count()
            cells_to_split = stage(
                cell_sizes.where(col("count") > (MAX_CELL if level else 0))
            )
            if cells_to_split.isEmpty():
                break
            points = _assign_to_child_cells(
                points, _compute_centroids(members, cells_to_split), probes
            )

        first_probes = points.select(
            *_VECTOR_COLUMNS, "blocks", get("blocks", 0).alias("block")
        )
        kernel = partial(_knn_kernel, k=k, carried=[*_VECTOR_COLUMNS, "blocks"])
        schema = (
            f"id bigint, {_VECTOR_SCHEMA}, blocks array<bigint>, {_NEIGHBOURS_SCHEMA}"
        )
        first_probes = first_probes.withColumn("floor", lit(0.0))
        first_pass = stage(
            apply_cogrouped_blocks(first_probes, "id", members, kernel, schema), "zstd"
        )

    # The tolerance keeps candidates that may tie with the k-th neighbour at six decimal places.
    threshold = when(size("cosines") == k, array_min("cosines") - 2e-6)
    other_probes = first_pass.withColumn("floor", greatest(threshold, lit(0.0)))
    other_probes = other_probes.select(
        *_VECTOR_COLUMNS, "floor", explode(F.slice("blocks", 2, probes)).alias("block")
    )
    kernel = partial(_knn_kernel, k=k, carried=["id"])
    second_pass = apply_cogrouped_blocks(
        other_probes, "id", members, kernel, f"id bigint, {_NEIGHBOURS_SCHEMA}"
    )
    neighbour_lists = (
        first_pass.select(second_pass.columns)
        .union(second_pass)
        .where(size("others") > 0)
    )
    pairs = inline(arrays_zip("others", "cosines")).alias("other", "similarity")
    candidates = by_size(neighbour_lists, "id").select("id", pairs)
    top_k = top_per_group(candidates, ["id"], [score_desc("similarity"), "other"], k)
    return top_k.select("id", "rank", "other", "similarity")


def _assign_to_root_cell(entries: DataFrame, k: int) -> DataFrame:
    entry = struct(xxhash64("feature").alias("feature"), "value")
    sorted_entries = sort_array(collect_list(entry))
    by_id = by_size(entries.where(col("value") != 0), "id").groupBy("id")
    vectors = by_id.agg(
        sorted_entries["feature"].alias("features"),
        sorted_entries["value"].cast("array<double>").alias("values"),
        sqrt(F.sum(col("value") ** 2)).alias("norm"),
    )
    vectors = stage(vectors, "zstd")
    # Among duplicate unit vectors, only the k + 1 lowest ids can be returned as neighbours.
    unit_vectors = vectors.withColumn(
        "values", transform("values", lambda value: value / col("norm"))
    )
    root_cell = lit(0).cast("bigint")
    members = top_per_group(unit_vectors, ["features", "values"], ["id"], k + 1)
    points = vectors.join(members.select("id", root_cell.alias("home")), "id", "left")
    return points.withColumns(
        {"blocks": array(root_cell), "closeness": array(lit(0.0))}
    )


def _compute_centroids(members: DataFrame, cells_to_split: DataFrame) -> DataFrame:
    """Fit child centroids for each cell being split, using a sample of its members."""
    fan_out = least(lit(MAX_FAN_OUT), F.ceil(col("count") / AIM_CELL))
    sampling_cols = {"fan_out": fan_out, "lot": pmod(xxhash64("id", "block"), "count")}
    split_members = skew_join(members, cells_to_split, "block").withColumns(
        sampling_cols
    )
    sample = split_members.where(col("lot") < col("fan_out") * _SAMPLES_PER_CENTROID)
    centres = sample.groupBy("block").applyInArrow(
        _fit_centroids, f"block bigint, n int, {_VECTOR_SCHEMA}"
    )
    return stage(centres.withColumn("child", xxhash64("block", "n")))


def _assign_to_child_cells(
    points: DataFrame, centres: DataFrame, probes: int
) -> DataFrame:
    """Reassign points from the cells being split to their child cells."""
    n_passes = ceil(
        (centres.agg(F.sum(size("values"))).first()[0] or 1) / BROADCAST_COORDINATES
    )
    for pass_idx in range(n_passes):
        pass_centres = centres.where(bucket(n_passes, "block") == pass_idx)
        # Prune to ``probes`` on the last pass only: a point's cells are comparable once all are split.
        kernel = partial(
            _assign_cells_kernel,
            probes=probes,
            n_kept=probes if pass_idx == n_passes - 1 else probes**2,
        )
        points = stage(
            apply_broadcast_block(points, pass_centres, kernel, _POINT_SCHEMA), "zstd"
        )
    return points


def _build_vocabulary(vectors: pa.Table) -> pa.Array:
    return pc.unique(pc.list_flatten(vectors["features"])).sort()


def _to_dense_matrix(vectors, vocabulary: pa.Array) -> np.ndarray:
    row, features = flatten(vectors["features"])
    column = np.asarray(pc.index_in(features, vocabulary).fill_null(len(vocabulary)))
    matrix = np.zeros((len(vectors), len(vocabulary) + 1))
    values = np.asarray(pc.list_flatten(vectors["values"]))
    matrix[row, column] = values / np.asarray(vectors["norm"])[row]
    return matrix[:, :-1]


def _top_n_indices(scores: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of the ``n`` highest scores in each row."""
    n = min(n, scores.shape[1])
    return (
        np.repeat(np.arange(len(scores)), n),
        np.argpartition(scores, -n)[:, -n:].ravel(),
    )


def _to_list_array(row: np.ndarray, values: np.ndarray, n_rows: int) -> pa.ListArray:
    offsets = np.searchsorted(row, np.arange(n_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def _fit_centroids(sample: pa.Table) -> pa.Table:
    sample = sample.sort_by([("lot", "ascending"), ("id", "ascending")])
    vocabulary = _build_vocabulary(sample)
    vectors = _to_dense_matrix(sample, vocabulary)
    centres = vectors[: sample["fan_out"][0].as_py()].copy()
    for _ in range(_KMEANS_ITERATIONS):
        assignments = (vectors @ centres.T).argmax(axis=1)
        sums = np.eye(len(centres))[:, assignments] @ vectors
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centres, where=norms > 0)
    offsets = np.arange(len(centres) + 1, dtype=np.int32) * len(vocabulary)
    return pa.table(
        {
            "block": sample["block"][: len(centres)],
            "n": np.arange(len(centres), dtype=np.int32),
            "features": pa.ListArray.from_arrays(
                offsets, np.tile(vocabulary, len(centres))
            ),
            "values": pa.ListArray.from_arrays(offsets, centres.ravel()),
            "norm": np.ones(len(centres)),
        }
    )


def _assign_cells_kernel(
    centres: pa.Table, batches: Iterable[pa.RecordBatch], probes: int, n_kept: int
) -> Iterator[pa.RecordBatch]:
    centres = centres.combine_chunks()
    centre_rows_by_parent = _group_indices_by_value(np.asarray(centres["block"]))

    @cache
    def get_child_centroids(block: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        child_centres = centres.take(centre_rows_by_parent[block]).sort_by("n")
        vocabulary = _build_vocabulary(child_centres)
        return (
            vocabulary,
            np.asarray(child_centres["child"]),
            _to_dense_matrix(child_centres, vocabulary).T,
        )

    def iter_nearest_children(
        points: pa.RecordBatch, row: np.ndarray, block: np.ndarray, n: int
    ) -> Iterator:
        """Yield the ``n`` nearest child cells and their similarities for rows in split blocks."""
        for parent, indices in _group_indices_by_value(block).items():
            if parent in centre_rows_by_parent:
                vocabulary, children, matrix = get_child_centroids(parent)
                n_chunks = ceil(len(indices) / max(CHUNK_CELLS // max(matrix.shape), 1))
                for rows in np.array_split(row[indices], n_chunks):
                    chunk = points.take(rows)
                    # Deterministic jitter spreads near-duplicates across near-identical centroids.
                    jitter = np.outer(np.asarray(chunk["id"]), children) * (
                        1e-6 / 2**63
                    )
                    similarity = _to_dense_matrix(chunk, vocabulary) @ matrix + jitter
                    row_idx, child_idx = _top_n_indices(similarity, n)
                    yield rows[row_idx], children[child_idx], similarity[
                        row_idx, child_idx
                    ]

    for batch in batches:
        points = batch.select(_VECTOR_COLUMNS)
        assignments = np.array(batch["home"].fill_null(0))
        is_unassigned = np.asarray(batch["home"].is_null())
        for rows, cells, _ in iter_nearest_children(
            points, np.flatnonzero(~is_unassigned), assignments[~is_unassigned], 1
        ):
            assignments[rows] = cells

        row, block = map(np.asarray, flatten(batch["blocks"]))
        is_unsplit = ~np.isin(block, list(centre_rows_by_parent))
        unsplit_probes = (
            row[is_unsplit],
            block[is_unsplit],
            np.asarray(pc.list_flatten(batch["closeness"]))[is_unsplit],
        )
        candidate_probes = zip(
            unsplit_probes, *iter_nearest_children(points, row, block, probes)
        )
        row, block, similarity = map(np.concatenate, candidate_probes)
        counts = np.bincount(row)
        top_indices = np.lexsort((block, -similarity, row))[
            concat_ranges(np.zeros_like(counts), counts) < n_kept
        ]
        list_arrays = (
            _to_list_array(row[top_indices], values[top_indices], len(points))
            for values in (block, similarity)
        )
        columns = [
            *points.columns,
            pa.array(assignments, mask=is_unassigned),
            *list_arrays,
        ]
        yield pa.record_batch(
            columns, [*_VECTOR_COLUMNS, "home", "blocks", "closeness"]
        )


def _group_indices_by_value(values: np.ndarray) -> dict[int, np.ndarray]:
    return pd.Series(values).groupby(values).indices


def _knn_kernel(
    members: pa.Table, batches: Iterable[pa.RecordBatch], k: int, carried: list[str]
) -> Iterator[pa.RecordBatch]:
    """Yield each point's ``carried`` columns and top ``k`` neighbours above its ``floor`` threshold."""
    members = members.sort_by("id")
    vocabulary = _build_vocabulary(members)
    member_ids = np.asarray(members["id"])
    matrix = _to_dense_matrix(members, vocabulary).T
    for points in (
        chunk for batch in batches for chunk in iter_chunks(batch, max(matrix.shape))
    ):
        cosines = _to_dense_matrix(points, vocabulary) @ matrix
        cosines[np.asarray(points["id"])[:, None] == member_ids] = 0
        row, column = _top_n_indices(cosines, k)
        above_threshold = cosines[row, column] > np.asarray(points["floor"])[row]
        row, column = row[above_threshold], column[above_threshold]
        list_arrays = (
            _to_list_array(row, x, len(points))
            for x in (member_ids[column], cosines[row, column])
        )
        columns = [*points.select(carried).columns, *list_arrays]
        yield pa.record_batch(columns, [*carried, "others", "cosines"])
