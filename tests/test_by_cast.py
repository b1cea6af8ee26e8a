"""Tests for top-k recommendations based on actor preferences. All rows are synthetic."""

from math import log

import pytest

from reelspark.recommender import by_cast
from reelspark.session import changed_settings
from reelspark.sources.tables import create_literal_table
from tests.support import assert_rows, collect_shuffle_metric
from tests.test_task_memory import stored


@pytest.fixture(autouse=True)
def no_broadcasts(spark):
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.mark.parametrize("max_stars", [0, 1])
def test_avoids_shuffling_every_candidate(spark, monkeypatch, max_stars):
    monkeypatch.setattr(by_cast, "MAX_STARS", max_stars)
    cast_names_expr = "CASE WHEN id < 200 THEN 'Ann, Bo' WHEN id < 400 THEN 'Ann' END"
    catalogue = stored(spark, 800, movie_id="id", cast_names=cast_names_expr)
    ratings = stored(spark, 300, user_id="id", movie_id="0L", rating="2D")
    recommendations = by_cast.recommend_by_cast(catalogue, ratings, k=2)
    assert sum(collect_shuffle_metric(recommendations, "shuffleRecordsWritten")) < 6000
    score = 2 * log(2) + 2 * log(4)
    assert_rows(
        recommendations,
        [(user, rank, rank, score) for user in range(300) for rank in (1, 2)],
    )


@pytest.mark.parametrize("star_movies", [3, 250])
def test_cast_and_rating_edge_cases(spark, monkeypatch, star_movies):
    monkeypatch.setattr(by_cast, "STAR_MOVIES", star_movies)
    monkeypatch.setattr(by_cast, "TILE_SIDE", 1, raising=False)
    casts = [
        "Ann, Bo, Cy, Di",
        "Ann, Bo, Bo, Cy",
        "Ann, Ed",
        "Ann",
        "Ed",
        "Bo",
        None,
        "",
    ]
    movies = [*enumerate(casts, 1), (None, "Cy")]
    catalogue = create_literal_table(
        spark, movies, "movie_id bigint, cast_names string"
    )
    rows = [
        (1, 1, 3.0),
        (1, 1, 5.0),
        (1, 5, -9.0),
        (1, 6, None),
        (2, 1, 0.0),
        (2, 7, 4.0),
    ]
    rows += [(3, None, 4.0), (3, 99, 4.0), (None, 5, 1.0)]
    ratings = create_literal_table(
        spark, rows, "user_id bigint, movie_id bigint, rating double"
    )
    ann = 4 * log(9 / 4)
    bo = 4 * log(3)
    cy = 4 * log(3)
    ed = log(9 / 2)
    top_movies = [
        (1, 2, ann + bo + cy),
        (2, None, cy),
        (3, 4, ann),
        (4, 3, ann - 9 * ed),
    ]
    expected = [(1, *row) for row in top_movies] + [(None, 1, 3, ed)]
    assert_rows(by_cast.recommend_by_cast(catalogue, ratings), expected)
