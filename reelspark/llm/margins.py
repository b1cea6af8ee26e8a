"""Extend duplicate spans to cover adjacent words that also match the original."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    col,
    collect_list,
    get,
    inline,
    lag,
    lead,
    lit,
    struct,
    zip_with,
)

from reelspark.llm import texts
from reelspark.llm.batches import to_list_array, map_sub_batches
from reelspark.llm.frames import stage
from reelspark.operators.arrays import flatten, concat_ranges
from reelspark.operators.joins import collect_small_groups, skew_join

# A margin is the context scanned from byte offset ``at`` in direction ``step`` (1 or -1).
# ``words`` holds the word hashes and ``edges`` the offset of each word's outer boundary.
_MARGINS_SCHEMA = (
    "doc_id bigint, at int, step int, words array<bigint>, edges array<int>"
)


def find_shared_margins(
    docs: DataFrame, duplicates: DataFrame, max_words: int
) -> DataFrame:
    """Return spans of up to ``max_words`` words that adjoin both a duplicate and its original.

    ``duplicates`` has ``doc_id``, ``start`` and ``end`` columns, plus a ``keeper`` struct with the
    same fields for the original. Spans must align to word boundaries and must not be nested.
    Overlapping spans are extended only at their two outer boundaries, and each original's margin
    is read once for all of its duplicates.
    """
    duplicate_keys = ["doc_id", "at", "step"]
    original_keys = ["keeper_id", "keeper_at", "step"]
    boundaries = stage(_find_outer_boundaries(duplicates))
    positions = (
        boundaries.select(duplicate_keys)
        .union(boundaries.select(original_keys))
        .distinct()
    )
    positions = collect_small_groups(
        positions, ["doc_id"], collect_list(struct("at", "step")).alias("places")
    )
    matched_docs = docs.select("doc_id", col("text").cast("binary")).join(
        stage(positions), "doc_id"
    )
    margins = stage(
        map_sub_batches(
            matched_docs,
            "text",
            partial(_extract_margins, max_words=max_words),
            _MARGINS_SCHEMA,
        )
    )

    original_margins = margins.drop("edges").toDF(*original_keys, "keeper_words")
    pairs = skew_join(
        boundaries.join(margins, duplicate_keys), original_margins, original_keys
    )
    word_matches = zip_with(
        "words", "keeper_words", lambda left, right: left.eqNullSafe(right)
    )
    n_shared = array_position(array_append(word_matches, False), False).cast("int") - 1
    extended = pairs.withColumn("edge", get("edges", n_shared - 1)).filter(
        "edge IS NOT NULL"
    )
    return stage(
        extended.selectExpr("doc_id", "least(at, edge) start", "greatest(at, edge) end")
    )


def _find_outer_boundaries(duplicates: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    sides = [
        ("start", -1, lag("end").over(doc_window) > col("start")),
        ("end", 1, lead("start").over(doc_window) < col("end")),
    ]
    boundary_structs = [
        struct(
            col(side).alias("at"),
            lit(step).alias("step"),
            col("keeper.doc_id").alias("keeper_id"),
            col("keeper")[side].alias("keeper_at"),
            overlaps.eqNullSafe(True).alias("is_inner"),
        )
        for side, step, overlaps in sides
    ]
    boundaries = duplicates.select("doc_id", array(*boundary_structs).alias("ends"))
    return (
        boundaries.select("doc_id", inline("ends"))
        .filter("NOT is_inner")
        .drop("is_inner")
    )


def _extract_margins(batch: pa.RecordBatch, max_words: int) -> Iterator[dict]:
    data, bounds = texts.unpack(batch["text"])
    words = texts.split_words(data, bounds)
    row_ids, positions = flatten(batch["places"])
    offsets, steps = (np.asarray(field) for field in positions.flatten())
    next_word = np.searchsorted(words.start, bounds[row_ids] + offsets)
    n_available = np.where(
        steps > 0,
        words.bounds[row_ids + 1] - next_word,
        next_word - words.bounds[row_ids],
    )
    sizes = np.minimum(n_available, max_words)
    margin_bounds = texts.lengths_to_bounds(sizes)
    margin_ids = texts.bounds_to_row_ids(margin_bounds)
    word_idx = (next_word - (steps < 0))[margin_ids] + steps[
        margin_ids
    ] * concat_ranges(np.zeros_like(sizes), sizes)
    start = words.start[word_idx]
    end = words.end[word_idx]
    hashes = texts.hash_spans(texts.ascii_lower(data), start, end)
    yield {
        "doc_id": batch["doc_id"].take(row_ids),
        "at": offsets,
        "step": steps,
        "words": to_list_array(hashes.view(np.int64), margin_bounds),
        "edges": to_list_array(
            np.where(steps[margin_ids] > 0, end, start) - bounds[row_ids[margin_ids]],
            margin_bounds,
        ),
    }
