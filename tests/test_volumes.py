"""Tests for shuffle volume and task sizing in expensive jobs, using synthetic data."""

from pyspark.sql import DataFrame
from reelspark.operators.neighbours import find_nearest_neighbours
from reelspark.session import changed_settings
from reelspark.sources.scratch import stage
from reelspark.trending.token_model import TokenModel
from tests.support import collect_shuffle_metric


def make_user_movie_pairs(spark) -> DataFrame:
    pairs = spark.range(20_000).selectExpr("id % 500", "pmod(xxhash64(id), 1000)")
    return stage(pairs.toDF("user_id", "movie_id").distinct())


def test_tokens_are_not_shuffled_unless_model_is_large(spark, monkeypatch):
    weights = spark.createDataFrame(
        [("shape", "Xx", 0, "PERSON", 2), ("word", "in", -1, "PLACE", 3)],
        "feature string, feature_value string, token_offset int, label string, weight int",
    )
    texts = spark.range(200).selectExpr(
        "id AS text_id", "concat(id, ' met Ann Lee in Ayr') text"
    )
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        entities = TokenModel(weights)(texts)
        assert sum(collect_shuffle_metric(entities, "shuffleRecordsWritten")) == 200
        assert {row[3:] for row in entities.collect()} == {
            ("Ann Lee", "PERSON"),
            ("Ayr", "PLACE"),
        }
        monkeypatch.setattr("reelspark.trending.token_model.BROADCAST_VALUES", 0)
        assert sorted(TokenModel(weights)(texts).collect()) == sorted(
            entities.collect()
        )


def test_neighbour_search_shuffles_fewer_records_than_it_returns(spark, monkeypatch):
    monkeypatch.setattr("reelspark.operators.neighbours.MAX_FAN_OUT", 4)
    monkeypatch.setattr("reelspark.operators.neighbours.AIM_CELL", 50)
    monkeypatch.setattr("reelspark.operators.neighbours.MAX_CELL", 200)
    vector_entries = spark.range(5000).selectExpr(
        "id div 5", "id % 5", "1D + pmod(xxhash64(id), 99)"
    )
    neighbours = find_nearest_neighbours(vector_entries, 10, 4)
    assert (
        sum(collect_shuffle_metric(neighbours, "shuffleRecordsWritten"))
        < neighbours.count()
        == 10_000
    )
    monkeypatch.setattr("reelspark.operators.neighbours.BROADCAST_COORDINATES", 30)
    batched_neighbours = find_nearest_neighbours(vector_entries, 10, 4)
    assert {row[:3] for row in batched_neighbours.collect()} == {
        row[:3] for row in neighbours.collect()
    }
