"""Exact similarity join for strings within a Levenshtein distance of two.

Each target is split into eight segments. Two edits leave at least six unchanged, so a target gets
one blocking key for each way to mask two segments, and a probe gets every key that a matching
target could have. A key covers three quarters of the string, which avoids collisions on common
prefixes such as "The Return of", and the number of keys is independent of string length. Hot keys,
as with numbered episodes, are refined recursively using only the masked part.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    floor,
    inline,
    length,
    levenshtein,
    lit,
    substring,
    xxhash64,
)

from reelspark.operators.joins import skew_join, spread
from reelspark.sources.scratch import stage

MAX_EDITS = 2

# Hot key threshold: keys shared by more targets than this are refined instead of joined.
CROWD = 32

_NUM_SEGMENTS = 8

# Length changes that the edits can cause in the first and second masked segments.
_LENGTH_DELTAS = [
    (first, second)
    for first in range(-MAX_EDITS, MAX_EDITS + 1)
    for second in range(-MAX_EDITS, MAX_EDITS + 1)
    if abs(first) + abs(second) <= MAX_EDITS
]


def match_closest_texts(probes: DataFrame, targets: DataFrame) -> DataFrame:
    """Match two single-column DataFrames, returning ``probe``, ``target`` and edit ``distance``.

    Each probe gets its exact match or, if there is none, every target within ``MAX_EDITS``.
    """
    probes = probes.toDF("probe").distinct()
    targets = targets.toDF("target").distinct()
    joined = stage(probes.join(targets, col("probe") == col("target"), "full"))
    candidates = _find_candidates(
        joined.filter("target IS NULL").selectExpr(
            "probe", "probe AS rest", "0 AS key"
        ),
        joined.filter("target IS NOT NULL").selectExpr(
            "target", "target AS rest", "0 AS key"
        ),
    )
    scored = candidates.withColumn(
        "distance", levenshtein("probe", "target", MAX_EDITS)
    )
    exact_matches = joined.dropna().withColumn("distance", lit(0))
    return exact_matches.unionByName(scored.filter("distance >= 0").distinct())


def _find_candidates(probes: DataFrame, targets: DataFrame) -> DataFrame:
    """Return pairs that share a ``key`` and whose ``rest`` values may be within ``MAX_EDITS``.

    Spark's size estimates ignore exploded rows, so merge hints prevent it from broadcasting them.
    """
    probes = _build_masked_keys(probes, _LENGTH_DELTAS)
    targets = _build_masked_keys(targets, [(0, 0)])
    splittable = targets.filter(length("rest") > MAX_EDITS)
    hot_keys = stage(splittable.groupBy("key").count().filter(col("count") > CROWD))
    if hot_keys.isEmpty():
        return skew_join(probes, targets.hint("merge"), "key").select("probe", "target")

    unskewed_targets = skew_join(targets, hot_keys, "key", "left_anti")
    pairs = skew_join(probes, unskewed_targets.hint("merge"), "key").select(
        "probe", "target"
    )
    probes = stage(skew_join(probes, hot_keys, "key", "left_semi").distinct())
    targets = stage(
        skew_join(targets, probes.select("key").distinct(), "key", "left_semi")
    )
    return pairs.union(_find_candidates(probes, targets))


def _explode_pairs(pairs) -> Column:
    return inline(expr(f"array({', '.join(f'struct{pair}' for pair in pairs)})"))


def _build_masked_keys(
    texts: DataFrame, length_deltas: list[tuple[int, int]]
) -> DataFrame:
    """Hash all but two segments of ``rest`` into ``key``, for each segment pair and length delta.

    The two masked segments become the new ``rest``.
    """
    delta_1, delta_2, first, second = map(
        col, ("grown_1", "grown_2", "first", "second")
    )
    target_length = col("n") - delta_1 - delta_2

    def get_offset(segment: Column) -> Column:
        return floor(segment * target_length / _NUM_SEGMENTS).cast("int")

    def slice_rest(start: Column, end: Column) -> Column:
        return substring("rest", start + 1, end - start)

    start_1 = get_offset(first)
    end_1 = get_offset(first + 1) + delta_1
    start_2 = get_offset(second) + delta_1
    end_2 = get_offset(second + 1) + delta_1 + delta_2
    unmasked = (
        slice_rest(lit(0), start_1),
        slice_rest(end_1, start_2),
        slice_rest(end_2, col("n")),
    )
    # Skip the empty segments of short strings: masking an adjacent segment covers the same matches.
    is_needed = (target_length < 2) | (
        (start_1 < get_offset(first + 1))
        & (get_offset(second) < get_offset(second + 1))
    )
    # A key from an earlier pass already fixes the target length, so the total delta must match.
    total_delta = delta_1 + delta_2
    delta_matches = (
        total_delta == col("growth") if "growth" in texts.columns else lit(True)
    )
    return (
        spread(texts, "key", "rest")
        .withColumn("n", length("rest"))
        .select("*", _explode_pairs(length_deltas).alias("grown_1", "grown_2"))
        .filter(delta_matches & (target_length >= 0))
        .select(
            "*",
            _explode_pairs(combinations(range(_NUM_SEGMENTS), 2)).alias(
                "first", "second"
            ),
        )
        .filter(is_needed & (start_1 <= end_1) & (start_2 <= end_2))
        .select(
            *texts.drop("rest", "key", "growth").columns,
            total_delta.alias("growth"),
            concat(slice_rest(start_1, end_1), slice_rest(start_2, end_2)).alias(
                "rest"
            ),
            xxhash64("key", target_length, first, second, *unmasked).alias("key"),
        )
    )
