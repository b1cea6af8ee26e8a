"""Tests that rating counts in the 24 hours after a request match a brute-force range join."""

import random
from datetime import datetime, timedelta

from reelspark.analytics.followups import count_ratings_within_24h
from reelspark.sources.tables import create_literal_table
from tests.support import assert_rows

DAY = timedelta(hours=24)


def test_high_volume_user_across_dst_gap(spark):
    rng = random.Random(8)

    def random_timestamp() -> datetime:
        minutes = 1440 * rng.randrange(3) + 15 * rng.choice([*range(20), 95])
        return datetime(2024, 3, 9) + timedelta(
            minutes=minutes, microseconds=rng.randrange(-1, 2)
        )

    requests = [
        (n, rng.choice([0, 0, 0, 1, 2, None]), random_timestamp()) for n in range(400)
    ]
    ratings = [
        (rng.choice([0] * 30 + [1]), rng.randrange(150), random_timestamp())
        for _ in range(400)
    ]
    expected = []
    for request, user, requested_at in requests:
        in_window = [
            row
            for row in ratings
            if row[0] == user and requested_at < row[2] <= requested_at + DAY
        ]
        first_rated_at = min((row[2] for row in in_window), default=None)
        expected.append(
            (request, user, len({row[1] for row in in_window}), first_rated_at)
        )

    actual = count_ratings_within_24h(
        create_literal_table(
            spark, requests, "request_id int, user_id int, requested_at timestamp_ntz"
        ),
        create_literal_table(
            spark, ratings, "user_id int, movie_id int, rated_at timestamp_ntz"
        ),
    )
    assert_rows(actual, expected)
