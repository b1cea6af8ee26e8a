"""Exact top-k search over items described by feature sets.

A query assigns weights to features. An item's score is the sum of its features' weights times its
own ``scale``. A cross join of queries and items is too expensive, and a join on features prunes
very little when the vocabulary is small. However, items with identical features and scale have the
same score and rank by id. The index stores one row per such equivalence *class* with only its
lowest ids, so its size depends on the feature vocabulary rather than the item count. Each task
prunes bands of classes by their score upper bounds and emits only the top ``k`` per query.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from math import ceil, inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    lit,
    map_keys,
    map_values,
    size,
    sort_array,
    try_divide,
    when,
)

from reelspark.functions.numbers import score_desc
from reelspark.operators.arrays import (
    top_k_per_group,
    iter_chunks,
    flatten,
    concat_ranges,
)
from reelspark.operators.blocks import (
    Kernel,
    apply_broadcast_block,
    apply_cogrouped_blocks,
)
from reelspark.operators.class_bands import ClassBands
from reelspark.operators.joins import bucket, by_size, explode_buckets, lookup_join
from reelspark.operators.ranking import top_per_group
from reelspark.sources.scratch import stage

# Items indexed per class on the first and second attempts. One extra item is stored to detect
# truncation. The final fallback indexes all items.
DEPTHS = (64, 999)

# Maximum number of classes and items per task. A single-block index is broadcast.
BLOCK_CLASSES = 64_000
BLOCK_ITEMS = 4_000_000

_CLASS_KEY = ["features", "scale"]
_RESULT_COLUMNS = ["query_id", "rank", "item_id", "score"]


class MatchIndex:
    """An index over ``items``: a unique ``item_id``, sorted ``features`` and optionally ``scale``.

    Queries are DataFrames with a unique ``query_id`` and ``weights``, a map from feature to weight.
    """

    def __init__(self, items: DataFrame, depths: Sequence[int] | None = None):
        self._items = _add_scale(items)
        self._depth, *self._further = (DEPTHS if depths is None else depths) or [inf]
        if self._depth == inf:
            self._classes, self._n_blocks = _partition_all_items(self._items)
        else:
            top_items = top_per_group(
                self._items, _CLASS_KEY, ["item_id"], self._depth + 1
            )
            classes = _group_into_classes(top_items, _CLASS_KEY)
            self._classes, self._n_blocks = _assign_blocks(classes, size("item_ids"))

    def best(
        self,
        queries: DataFrame,
        k: int,
        excluded: DataFrame | None = None,
        min_overlap: int = 0,
    ) -> DataFrame:
        """Return each query's top ``k`` items as ``query_id``, ``rank``, ``item_id`` and ``score``.

        Ties go to the lowest id. The (``query_id``, ``item_id``) pairs in ``excluded`` are filtered
        out, as are items with fewer than ``min_overlap`` of the query's features.
        """
        if k > self._depth:
            return self._deeper().best(queries, k, excluded, min_overlap)
        probes = _replicate_queries(queries, self._n_blocks)
        if excluded is None:
            empty_array = array().cast("array<bigint>")
            return self._search(
                probes.withColumn("excluded", empty_array), k, min_overlap
            )
        exclusion_lists = stage(self._exclusion_lists(excluded, k))
        probes = by_size(probes, "query_id", "block")
        probes = probes.join(
            exclusion_lists.drop("at_cut"), ["query_id", "block"], "left"
        )
        retry_queries = exclusion_lists.filter("at_cut").select("query_id")
        if retry_queries.isEmpty():
            return self._search(probes, k, min_overlap)

        # A query whose exclusions leave fewer than k items in a truncated class could miss results.
        # Retry these few queries against a deeper index.
        retry_queries = stage(queries.join(retry_queries, "query_id", "left_semi"))
        excluded = stage(lookup_join(excluded, retry_queries, "query_id", "left_semi"))
        results = self._search(
            probes.join(retry_queries, "query_id", "left_anti"), k, min_overlap
        )
        return results.unionByName(
            self._deeper().best(retry_queries, k, excluded, min_overlap)
        )

    def _deeper(self) -> "MatchIndex":
        return MatchIndex(self._items, self._further)

    def _exclusion_lists(self, excluded: DataFrame, k: int) -> DataFrame:
        """Collect excluded ids per query and block, so the block size bounds each list."""
        max_excluded = when(size("item_ids") > self._depth, size("item_ids") - k).alias(
            "spare"
        )
        item_id = explode("item_ids").alias("item_id")
        indexed = self._classes.select("block", "first_id", max_excluded, item_id)
        excluded_items = by_size(
            lookup_join(excluded, indexed, "item_id"), "query_id", "block"
        )
        by_class = excluded_items.groupBy("query_id", "block", "first_id", "spare")
        by_class = by_class.agg(collect_set("item_id").alias("lost"))
        return by_class.groupBy("query_id", "block").agg(
            F.flatten(collect_list("lost")).alias("excluded"),
            bool_or(size("lost") > col("spare")).alias("at_cut"),
        )

    def _search(self, probes: DataFrame, k: int, min_overlap: int) -> DataFrame:
        kernel = partial(_search_kernel, k=k, min_overlap=min_overlap)
        columns = "rank int, item_id bigint, score double"
        results = _run_kernel(probes, self._classes, self._n_blocks, kernel, columns)
        if self._n_blocks > 1:
            results = top_per_group(
                results, ["query_id"], [score_desc("score"), "item_id"], k
            )
        return results.select(_RESULT_COLUMNS)


def summarize_scores(queries: DataFrame, items: DataFrame) -> DataFrame:
    """Compute ``n_overlap``, ``mean_score`` and ``max_score`` over all items per ``query_id``."""
    sizes = _add_scale(items).groupBy(*_CLASS_KEY).agg(count("*").alias("n_items"))
    classes, n_blocks = _assign_blocks(sizes, n_listed=lit(0))
    columns = "n_items bigint, n_overlap bigint, total double, max_score double"
    block_stats = _run_kernel(
        _replicate_queries(queries, n_blocks),
        classes,
        n_blocks,
        _summary_kernel,
        columns,
    )
    return block_stats.groupBy("query_id").agg(
        F.sum("n_overlap").alias("n_overlap"),
        try_divide(F.sum("total"), F.sum("n_items")).alias("mean_score"),
        F.max(when(col("n_items") > 0, col("max_score"))).alias("max_score"),
    )


def _add_scale(items: DataFrame) -> DataFrame:
    scale = col("scale") if "scale" in items.columns else lit(1.0)
    return items.select("item_id", "features", scale.alias("scale"))


def _group_into_classes(items: DataFrame, key: list[str]) -> DataFrame:
    ids = sort_array(collect_list("item_id"))
    return items.groupBy(*key).agg(
        ids.alias("item_ids"), F.min("item_id").alias("first_id")
    )


def _assign_blocks(classes: DataFrame, n_listed: Column) -> tuple[DataFrame, int]:
    """Hash classes with short item lists into enough blocks for the class and item counts."""
    classes = stage(classes)
    n_classes, n_items = classes.agg(count("*"), F.sum(n_listed)).first()
    n_blocks = max(
        1, ceil(n_classes / BLOCK_CLASSES), ceil((n_items or 0) / BLOCK_ITEMS)
    )
    return classes.withColumn("block", bucket(n_blocks, *_CLASS_KEY)), n_blocks


def _partition_all_items(items: DataFrame) -> tuple[DataFrame, int]:
    """Partition all items into blocks, splitting large classes and their exclusions across them."""
    n_classes, n_items = items.agg(count_distinct(*_CLASS_KEY), count("*")).first()
    n_class_buckets = ceil(n_classes / BLOCK_CLASSES) or 1
    n_item_buckets = ceil(n_items / BLOCK_ITEMS) or 1
    block = bucket(n_class_buckets, *_CLASS_KEY) * n_item_buckets + bucket(
        n_item_buckets, "item_id"
    )
    classes = _group_into_classes(
        items.withColumn("block", block), [*_CLASS_KEY, "block"]
    )
    return stage(classes), n_class_buckets * n_item_buckets


def _replicate_queries(queries: DataFrame, n_blocks: int) -> DataFrame:
    return queries.select(
        "query_id",
        map_keys("weights").alias("features"),
        map_values("weights").alias("weights"),
        explode_buckets(n_blocks).alias("block"),
    )


def _run_kernel(
    probes: DataFrame, classes: DataFrame, n_blocks: int, kernel: Kernel, columns: str
) -> DataFrame:
    schema = f"query_id {dict(probes.dtypes)['query_id']}, {columns}"
    if n_blocks == 1:
        return apply_broadcast_block(probes, classes, kernel, schema)
    return apply_cogrouped_blocks(stage(probes), "query_id", classes, kernel, schema)


class _FeatureVocabulary:
    """The distinct features in a block, with a boolean class-by-feature matrix ``has``."""

    def __init__(self, classes: pa.Table):
        class_idx, features = flatten(classes["features"])
        self._names = pc.unique(features)
        self.size = len(self._names)
        self.has = np.zeros((len(classes), self.size), bool)
        self.has[class_idx, np.asarray(pc.index_in(features, self._names))] = True

    def spread(self, queries: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Encode queries as a dense query-by-feature weight matrix and a presence mask."""
        query_idx, features = flatten(queries["features"])
        feature_idx = np.asarray(
            pc.index_in(features, self._names).fill_null(self.size)
        )
        weights, query_mask = np.zeros((2, len(queries), self.size + 1))
        weights[query_idx, feature_idx], query_mask[query_idx, feature_idx] = (
            pc.list_flatten(queries["weights"]),
            1,
        )
        return weights[:, :-1], query_mask[:, :-1]


def _search_kernel(
    classes: pa.Table, batches: Iterable[pa.RecordBatch], k: int, min_overlap: int
) -> Iterator[pa.RecordBatch]:
    classes = classes.sort_by("first_id")
    vocab = _FeatureVocabulary(classes)
    bands = ClassBands(vocab.has, np.asarray(classes["scale"]))
    item_class, item_ids = flatten(classes["item_ids"])
    item_ids = np.asarray(item_ids)
    id_order = np.argsort(item_ids)
    sorted_ids = item_ids[id_order]
    sizes = np.bincount(item_class, minlength=len(classes))
    offsets = np.cumsum(sizes) - sizes

    cells_per_query = max(len(classes) // 16, 200)
    for queries in (
        chunk for batch in batches for chunk in iter_chunks(batch, cells_per_query)
    ):
        excluded_query, excluded_ids = flatten(queries["excluded"])
        excluded_idx = id_order[np.searchsorted(sorted_ids, np.asarray(excluded_ids))]
        excluded = excluded_query, item_class[excluded_idx]
        query_idx, class_idx, score = bands.contenders(
            *vocab.spread(queries), excluded, k, min_overlap
        )

        # The n-th best class without exclusions has at least n - 1 items ranked above it, so only
        # k + 1 - n are needed. For a class with exclusions, read k items plus the number excluded.
        exclusion_keys = np.sort(excluded_query << 32 | item_class[excluded_idx])
        pair_keys = query_idx << 32 | class_idx
        n_excluded = np.searchsorted(
            exclusion_keys, pair_keys, "right"
        ) - np.searchsorted(exclusion_keys, pair_keys)
        limits = np.where(n_excluded, k + n_excluded, 0)
        unfiltered = np.flatnonzero(n_excluded == 0)
        top_idx, class_rank = top_k_per_group(
            query_idx[unfiltered], score[unfiltered], class_idx[unfiltered], k
        )
        limits[unfiltered[top_idx]] = k + 1 - class_rank

        n_selected = np.minimum(limits, sizes[class_idx])
        item_idx = concat_ranges(offsets[class_idx], n_selected)
        query_idx = np.repeat(query_idx, n_selected)
        score = np.repeat(score, n_selected)
        allowed = ~np.isin(
            item_idx * len(queries) + query_idx,
            excluded_idx * len(queries) + excluded_query,
        )
        item_idx = item_idx[allowed]
        query_idx = query_idx[allowed]
        score = score[allowed]
        top_idx, rank = top_k_per_group(query_idx, score, item_ids[item_idx], k)
        yield pa.record_batch(
            {
                "query_id": queries["query_id"].take(query_idx[top_idx]),
                "rank": rank,
                "item_id": item_ids[item_idx[top_idx]],
                "score": score[top_idx],
            }
        )


def _summary_kernel(
    classes: pa.Table, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    vocab = _FeatureVocabulary(classes)
    feature_mask = vocab.has.T.astype(float)
    scaled_features = feature_mask * np.asarray(classes["scale"])
    sizes = np.asarray(classes["n_items"]).astype(np.float64)
    for queries in (
        chunk for batch in batches for chunk in iter_chunks(batch, len(sizes))
    ):
        weights, query_mask = vocab.spread(queries)
        scores = weights @ scaled_features
        yield pa.record_batch(
            {
                "query_id": queries["query_id"],
                "n_items": np.full(len(queries), sizes.sum(), np.int64),
                "n_overlap": ((query_mask @ feature_mask > 0) @ sizes).astype(np.int64),
                "total": scores @ sizes,
                "max_score": scores.max(axis=1, initial=-np.inf),
            }
        )
