"""Tests for join, row numbering and search operators against brute-force implementations."""

import math
import random
import re
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, md5, pmod, spark_partition_id

from reelspark.operators import blocks, edit_join, joins, neighbours
from reelspark.operators.joins import skew_join
from reelspark.operators.phrase_join import find_phrases
from reelspark.operators.ranking import add_row_numbers
from reelspark.session import changed_settings
from tests.measures import neighbour_recall
from tests.support import assert_rows, edit_distance, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("scalable_writes")


def test_skew_join_splits_hot_key_when_plain_join_does_not(spark):
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    }
    facts = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "id"
    )
    lookup = spark.range(500).groupBy(pmod("id", lit(100)).alias("key")).count()

    def uses_skew_join(joined) -> bool:
        totals = joined.groupBy("key").agg(F.sum("id"), F.max("count"))
        assert len(totals.collect()) == 51
        return "skew=true" in totals._jdf.queryExecution().executedPlan().toString()

    with changed_settings(spark, skew_conf):
        assert uses_skew_join(skew_join(facts, lookup, "key"))
        assert not uses_skew_join(facts.join(lookup, "key"))


def test_fan_out_join_balances_output_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(joins, "TILE_SIDE", 50)
    skewed_df = spark.range(900).selectExpr("if(id < 400, 0, id)", "id")
    sides = [skewed_df.toDF("key", name) for name in "ab"]
    joined = joins.fan_out_join(*sides, "key")
    assert_rows(joined, sides[0].join(sides[1], "key").collect())
    partition_sizes = [
        row[1] for row in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 8


def test_row_numbers_are_consecutive_across_partitions(spark):
    names = spark.range(3000).select(md5(col("id").cast("string")).alias("name"))
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered = add_row_numbers(names, ["name"], "n", start=7)
    assert len(numbered.inputFiles()) > 1
    assert_rows(numbered, enumerate(sorted(row.name for row in names.collect()), 7))


@pytest.mark.parametrize("crowd", [1000, 3], ids=["joined", "refined"])
def test_edit_distance_join_matches_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(edit_join, "CROWD", crowd)
    rng, alphabet = random.Random(3), "abé\U0001d400"

    def apply_random_edits(text: str) -> str:
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randrange(2) :]
            )
        return text

    targets = {
        "".join(rng.choices(alphabet, k=length))
        for length in [*range(1, 26)] * 2 + [90]
    }
    targets |= {f"theweeklyepisode{number}" for number in range(980, 1020)}
    probes = {apply_random_edits(target) for target in sorted(targets) * 2}
    distances = ((*pair, edit_distance(*pair)) for pair in product(probes, targets))
    expected = [row for row in distances if row[2] <= (0 if row[0] in targets else 2)]
    sides = (spark.createDataFrame(list(side), "string") for side in (probes, targets))
    assert_rows(edit_join.match_closest_texts(*sides), expected)


def test_overlapping_phrases_match_on_word_boundaries(spark):
    rng = random.Random(4)
    tokens = ["Al", "Bo", "é", "_", "7", " ", " ", ".", "-", "@", "\n"]
    texts = [
        (n // 2, "".join(rng.choices(tokens, k=rng.randrange(30)))) for n in range(120)
    ]
    phrases = ["".join(rng.choices(tokens, k=rng.randrange(1, 5))) for _ in range(150)]
    expected = [
        (owner, phrase)
        for owner, text in texts
        for phrase in set(phrases)
        if re.search(rf"(?<!\w){re.escape(phrase)}(?!\w)", text)
    ]
    dictionary = spark.createDataFrame([(phrase,) for phrase in phrases], "name string")
    actual = find_phrases(
        spark.createDataFrame(texts, "owner int, text string"), "text", dictionary
    )
    assert_rows(actual.select("owner", "phrase"), expected)


def test_nearest_neighbour_recall_with_deep_tree_and_duplicates(spark, monkeypatch):
    for name, value in {"MAX_CELL": 120, "AIM_CELL": 30, "MAX_FAN_OUT": 6}.items():
        monkeypatch.setattr(neighbours, name, value)
    monkeypatch.setattr(blocks, "SLICE_ROWS", 500)
    rng = random.Random(5)
    entries = [
        (n, f, rng.uniform(-1, 5)) for n in range(1200) for f in rng.sample(range(8), 3)
    ]
    duplicates = [(n, f, 2.0) for n in range(2000, 2600) for f in (0, 1)]
    near_duplicates = [
        (n, f, 2.0 + f * n * 1e-12) for n in range(3000, 3400) for f in (2, 3)
    ]
    entries += [*duplicates, *near_duplicates, (-1, 0, 0.0), (-2, 99, 1.0)]
    df = spark.createDataFrame(entries, "id bigint, feature int, value double")
    actual = collect_sorted_rows(neighbours.find_nearest_neighbours(df, 10, probes=4))
    assert neighbour_recall(actual, entries) >= 0.9
    assert not {-1, -2} & {row[0] for row in actual}
