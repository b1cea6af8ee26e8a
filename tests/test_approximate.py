"""Tests that the approximate jobs stay within their documented error bounds."""

from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import expr

from reelspark.operators import neighbours
from reelspark.plans import analytics, trending
from reelspark.trending.posts import estimate_frequent_people
from tests.measures import TAG_VECTORS_SQL, neighbour_recall
from tests.support import expected_rows, read_rows, collect_sorted_rows, run_sql


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_frequency_estimates(actual: list[tuple], exact_counts: Counter) -> None:
    total = exact_counts.total()
    frequent_names = {
        name for name, count in exact_counts.items() if count > total / 1000
    }
    assert frequent_names <= {row[0] for row in actual}
    for name, estimate, reported_total in actual:
        assert reported_total == total and exact_counts[name] >= total / 2000
        assert abs(estimate - exact_counts[name]) <= total / 2000


def test_frequent_people(spark, data_dir):
    exact_counts = Counter(
        row[-1] for row in expected_rows(data_dir, "person_mentions")
    )
    assert_frequency_estimates(
        collect_sorted_rows(trending.approx_frequent_people(spark, data_dir)),
        exact_counts,
    )


def test_frequent_people_when_cardinality_exceeds_sketch_capacity(spark):
    person_col = (
        expr("if(id % 4 = 0, -int(sqrt(id % 40000)), id)")
        .cast("string")
        .alias("person")
    )
    mentions = spark.range(400_000, numPartitions=8).select(person_col)
    exact_counts = Counter(mentions.toArrow()["person"].to_pylist())
    assert_frequency_estimates(
        collect_sorted_rows(estimate_frequent_people(mentions)), exact_counts
    )


def test_genre_audiences(spark, data_dir):
    genres = defaultdict(list)
    audiences = defaultdict(set)
    for movie, tag in expected_rows(data_dir, "movie_profile"):
        genres[movie].append(tag)
    for user, movie, _, rated_at in read_rows(data_dir, "ratings"):
        for period in (
            (f"{rated_at:%Y-%m}", f"{rated_at:%Y}", "all") if rated_at else ()
        ):
            for tag in genres[movie]:
                audiences[tag, period].add(user)
    actual = collect_sorted_rows(analytics.approx_genre_audience(spark, data_dir))
    assert sorted(row[:2] for row in actual) == sorted(audiences)
    for tag, period, estimate in actual:
        assert estimate == pytest.approx(len(audiences[tag, period]), rel=0.05, abs=2)


def test_taste_quantiles(spark, data_dir):
    weights = defaultdict(list)
    for _, tag, weight, _ in expected_rows(data_dir, "user_profile"):
        insort(weights[tag], weight)
    actual = collect_sorted_rows(analytics.approx_taste_quantiles(spark, data_dir))
    assert len(actual) == len({row[:2] for row in actual}) == 5 * len(weights)
    for tag, percentile, n_users, weight in actual:
        min_rank = bisect_left(weights[tag], weight - 1e-9) + 1
        max_rank = bisect_right(weights[tag], weight + 1e-9)
        tolerance = 1 + n_users / 100
        assert n_users == len(weights[tag]) and min_rank <= max_rank
        assert (
            min_rank - tolerance <= n_users * percentile / 100 <= max_rank + tolerance
        )


@pytest.fixture
def small_cells(monkeypatch):
    """Lower the cell size limits; otherwise the sample data fits one cell and search is exact."""
    monkeypatch.setattr(neighbours, "MAX_CELL", 300)
    monkeypatch.setattr(neighbours, "AIM_CELL", 40)


def test_similar_users(spark, data_dir, small_cells):
    actual = collect_sorted_rows(analytics.approx_similar_users(spark, data_dir))
    assert neighbour_recall(actual, expected_rows(data_dir, "user_profile")) >= 0.9


def test_similar_movies_by_tags(spark, data_dir, small_cells):
    actual = collect_sorted_rows(
        analytics.approx_similar_movies_by_tags(spark, data_dir)
    )
    assert neighbour_recall(actual, run_sql(data_dir, TAG_VECTORS_SQL)[1]) >= 0.8
