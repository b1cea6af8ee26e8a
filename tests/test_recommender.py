"""Tests for the content-based model and the feed against hand-calculated results."""

import re
from datetime import datetime
from math import log

import pytest

from reelspark.operators import joins
from reelspark.plans import recommendations
from reelspark.recommender import by_cast
from reelspark.sources.tables import create_literal_table
from reelspark.trending.feed import FeedCatalogue, build_feed
from reelspark.trending.posts import rank_top_people
from tests.support import (
    assert_matches_sql,
    assert_rows,
    collect_sorted_rows,
    write_inputs,
)

NOON = datetime(2024, 3, 1, 12)


@pytest.fixture(scope="module")
def worked_dir(spark, tmp_path_factory) -> str:
    genres = [
        "action, comedy",
        "action",
        "drama",
        "comedy, drama",
        None,
        "action, tv movie",
    ]
    ratings = [
        (1, 1, 4.0),
        (1, 1, 5.0),
        (1, 2, 3.0),
        (2, 3, 5.0),
        (2, 4, 2.0),
        (2, 6, 0.0),
    ]
    return write_inputs(
        tmp_path_factory.mktemp("worked"),
        tag_names=list(enumerate(["action", "comedy", "drama", "western"], 1)),
        movies=[(n, f"M{n} (2000)", None) for n in range(1, 7)],
        movie_metadata=[
            (n, f"M{n}", movie_genres, *[None] * 4)
            for n, movie_genres in enumerate(genres, 1)
        ],
        ratings=[(*row, None) for row in [*ratings, (3, 6, 2.0), (7, 99, 4.0)]],
        requests=[
            (
                1,
                NOON,
                None,
                False,
                ["comedy", "action", "comedy", "western", "noir", None],
            )
        ],
    )


def test_personalised_recommendations_match_expected_scores(spark, worked_dir):
    rankings = {
        1: [(4, 4.5 * log(3)), (6, 3.75 * log(2)), (3, 0.0), (5, 0.0)],
        2: [(1, 2 * log(3)), (2, 0.0), (5, 0.0)],
        3: [(1, 2 * log(2)), (2, 2 * log(2)), (3, 0.0), (4, 0.0), (5, 0.0)],
        7: [(movie, 0.0) for movie in range(1, 7)],
    }
    expected = [
        (user, rank, *entry)
        for user in rankings
        for rank, entry in enumerate(rankings[user], 1)
    ]
    assert_rows(recommendations.recommend_all_users(spark, worked_dir), expected)


def test_cold_start_uses_mean_genre_weights(spark, worked_dir):
    action, comedy = 2.875 * log(2), 3.25 * log(3)
    ranking = [
        (1, action + comedy),
        (4, comedy),
        (2, action),
        (6, action),
        (3, 0.0),
        (5, 0.0),
    ]
    expected = [
        (1, rank, n, f"M{n}", score) for rank, (n, score) in enumerate(ranking, 1)
    ]
    assert_rows(recommendations.recommend_by_genres(spark, worked_dir), expected)


@pytest.mark.parametrize(
    ("folder", "max_stars"), [("awkward_dir", 6), ("small_dir", 256)]
)
def test_indexing_frequent_actors_preserves_recommendations(
    spark, request, monkeypatch, folder, max_stars
):
    data_dir = request.getfixturevalue(folder)
    monkeypatch.setattr(joins, "TILE_SIDE", 4)
    monkeypatch.setattr(by_cast, "STAR_MOVIES", 2)
    monkeypatch.setattr(by_cast, "MAX_STARS", max_stars)
    actual = recommendations.recommend_by_cast(spark, data_dir)
    assert_matches_sql(actual, data_dir, "recommend_by_cast")


@pytest.mark.parametrize(
    ("names", "matches", "fillers"),
    [
        ([], [], [4, 2, 1]),
        (["Ann Lee"], [1, 3], [4]),
        (["Ed Poe"], [4, 6], [2]),
        (["Ann Lee", "Bo Ray"], [2, 1, 3], []),
        (["Bo Ray", "Ed Poe"], [4, 2, 1], []),
    ],
)
def test_feed_ranks_trending_before_popular_without_duplicates(
    spark, names, matches, fillers
):
    movies = [
        (1, "Ann Lee, Bo Ray", "Cy Fox", 900, 7.0),
        (2, "Bo Ray", "Di Orr", 800, 8.0),
        (3, None, "Ann Lee", 50, 6.0),
        (4, "Ed Poe", None, 700, 9.0),
        (5, None, None, 5, 9.9),
        (6, "Ed Poe", "Cy Fox", 600, 5.0),
    ]
    schema = "movie_id int, cast_names string, director string, num_votes int, average_vote double"
    catalogue = create_literal_table(spark, movies, schema).selectExpr(
        "*", "'' AS title"
    )
    people = create_literal_table(spark, [(name,) for name in names], "person string")
    feed = collect_sorted_rows(
        build_feed(people, FeedCatalogue.of(catalogue), k=3, pool=4)
    )
    assert [row[1] for row in feed] == matches + fillers
    assert [row[-1] for row in feed] == ["trending"] * len(matches) + ["popular"] * len(
        fillers
    )


def test_invalid_names_are_filtered_after_top_n_limit(spark):
    counts = [("@Ann Lee", 5), ("Bo Ray", 4), ("Ed Poe", 3)]
    ranked = rank_top_people(
        create_literal_table(spark, counts, "person string, mentions int"), n=2
    )
    assert_rows(ranked, [("Bo Ray", 2, 4)])
