"""Tests for the ratings rollup by genre and period, using synthetic data."""

from datetime import datetime

import pytest

from reelspark.analytics.audiences import genre_time_rollup
from reelspark.operators import joins
from reelspark.session import changed_settings
from reelspark.sources.schemas import INPUT_SCHEMAS
from reelspark.sources.tables import create_literal_table
from tests.support import assert_rows, collect_shuffle_metric
from tests.test_task_memory import stored


def test_rollup_counts_distinct_users_per_period(spark):
    december = datetime(2023, 12, 31)
    january = datetime(2024, 1, 1)
    march = datetime(2024, 3, 1)
    valid = [(1, 1, 4.0, december), (1, 1, 4.0, december), (1, 1, 1.0, january)]
    valid += [(1, 2, 0.0, march), (2, 1, 3.0, march)]
    valid += [(None, 1, 6.0, march), (None, 3, 2.0, march)]
    invalid = [(3, 1, None, march), (3, 1, float("nan"), march), (3, 1, 5.0, None)]
    without_genre = [(3, None, 5.0, march), (3, 9, 5.0, march)]
    ratings = create_literal_table(
        spark, valid + invalid + without_genre, INPUT_SCHEMAS["ratings"]
    )
    tags = [(1, "war"), (2, "war"), (3, None)]
    genres = create_literal_table(spark, tags, "movie_id bigint, tag string")
    war_rows = [("2023-12", 2, 1, 4.0), ("2024-01", 1, 1, 1.0), ("2024-03", 3, 2, 3.0)]
    war_rows += [("2023", 2, 1, 4.0), ("2024", 4, 2, 2.5), ("all", 6, 2, 3.0)]
    null_genre_rows = [
        (None, period, 1, 0, 2.0) for period in ("2024-03", "2024", "all")
    ]
    assert_rows(
        genre_time_rollup(ratings, genres),
        [("war", *row) for row in war_rows] + null_genre_rows,
    )
    assert_rows(genre_time_rollup(ratings.limit(0), genres), [])


@pytest.mark.parametrize("streamed_tasks", [200, 2])
def test_shuffle_does_not_duplicate_ratings_per_rollup_level(
    spark, monkeypatch, streamed_tasks
):
    monkeypatch.setattr(joins, "TASK_BYTES", 10_000)
    monkeypatch.setattr(joins, "STREAMED_TASKS", streamed_tasks)
    rated_at_expr = "timestampadd(MONTH, id % 2, timestamp_ntz'2001-01-01')"
    column_exprs = {
        "user_id": "id div 2",
        "movie_id": "id % 100",
        "rating": "3D",
        "rated_at": rated_at_expr,
    }
    ratings = stored(spark, 20_000, **column_exprs)
    genres = stored(spark, 100, movie_id="id", tag="'war'")
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        rollup = genre_time_rollup(ratings, genres)
        assert max(collect_shuffle_metric(rollup, "shuffleRecordsWritten")) <= 20_000
    monthly_rows = [
        ("war", month, 10_000, 10_000, 3.0) for month in ("2001-01", "2001-02")
    ]
    total_rows = [("war", period, 20_000, 10_000, 3.0) for period in ("2001", "all")]
    assert_rows(rollup, monthly_rows + total_rows)
