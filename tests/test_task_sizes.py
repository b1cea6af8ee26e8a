"""Tests that task count, not task size, grows with the number of ratings, using synthetic data."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from reelspark.operators import graph, joins
from reelspark.recommender import incremental, model
from reelspark.session import changed_settings
from reelspark.sources.journal import Journal
from reelspark.sources.tables import write_table
from tests.support import assert_rows


@pytest.fixture
def ratings(spark, root, monkeypatch):
    monkeypatch.setattr(joins, "TASK_BYTES", 10_000)
    df = spark.range(30_000).selectExpr("xxhash64(id div 2)", "id % 50", "1D + id % 4")
    return write_table(
        df.toDF("user_id", "movie_id", "rating"), root, "100% of ratings"
    )


@pytest.fixture
def genres(spark):
    return spark.range(50).selectExpr(
        "id AS movie_id", "if(id % 2 = 0, 'war', 'drama') AS tag"
    )


def max_task_size(df) -> int:
    rows_per_partition = (
        df.selectExpr("spark_partition_id()", "*").toArrow().column(0).value_counts()
    )
    return max(rows_per_partition.field("counts").to_pylist())


def test_profile_writes_have_bounded_task_size(
    spark, ratings, genres, root, monkeypatch
):
    journal = Journal(spark, f"{root}/journal")
    task_sizes = []

    def spy_write(table, df, keys=None):
        task_sizes.append(max_task_size(df))
        return Journal.write(journal, table, df, keys)

    monkeypatch.setattr(journal, "write", spy_write)
    incremental.add_ratings(journal, ratings.localCheckpoint(), genres)
    assert len(task_sizes) == 2 and max(task_sizes) < 3000


def test_rating_matrix_has_bounded_task_size(ratings):
    assert max_task_size(model.rating_matrix(ratings)) < 3000
    assert max_task_size(model.get_rated_pairs(ratings)) < 3000


def test_user_terms_have_bounded_task_size(spark, ratings, genres):
    profiles = model.user_profile(model.rating_matrix(ratings), genres)
    idf = genres.select("tag", lit(1.0).alias("idf")).distinct()
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert max_task_size(model.user_terms(ratings, profiles, idf)) < 3000


def test_profile_pivot_has_bounded_task_size(spark, ratings, genres):
    profiles = model.user_profile(model.rating_matrix(ratings), genres)
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            max_task_size(
                model.pivot_user_profiles(
                    ratings.select("user_id").distinct(), profiles
                )
            )
            < 3000
        )


def test_score_pairs_avoids_sort(spark, ratings, genres, root, monkeypatch, capsys):
    monkeypatch.setattr(joins, "HASHED_BYTES", 0)
    monkeypatch.setattr(joins, "TASK_BYTES", 100_000)
    movies = write_table(
        genres.selectExpr("movie_id", "array(tag) AS tags"), root, "movies"
    )
    users = (
        ratings.select("user_id").distinct().withColumn("terms", expr("map('war', 2D)"))
    )
    content_model = model.ContentModel(movies, write_table(users, root, "users"), None)
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        scores = model.score_pairs(content_model, ratings)
        scores.explain()
        assert "Sort" not in capsys.readouterr().out
        assert_rows(scores.groupBy("score").count(), [(0.0, 15_000), (2.0, 15_000)])


def test_bipartite_propagation_avoids_sort(spark, ratings, monkeypatch, capsys):
    monkeypatch.setattr(joins, "HASHED_BYTES", 0)
    monkeypatch.setattr(joins, "TASK_BYTES", 100_000)
    users = ratings.select("user_id", lit(1.0).alias("value")).distinct()
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        movies = graph.propagate_bipartite(
            ratings, users, ("user_id", "movie_id"), F.sum("value"), 3
        )
        movies.explain()
        assert "Sort" not in capsys.readouterr().out
        assert_rows(movies, [(movie, 600 * 2 * 600.0, 600) for movie in range(50)])
