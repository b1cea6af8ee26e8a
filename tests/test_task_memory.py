"""No task sorts or hashes a fixed share of a growing table. All rows are made up."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name

from reelspark.analytics.audiences import taste_quantiles
from reelspark.learning import segments
from reelspark.operators import joins, match_index
from reelspark.recommender import incremental, model, personal, serving
from reelspark.session import changed_settings
from reelspark.sources.journal import Journal
from reelspark.sources.scratch import stage
from reelspark.trending.token_model import TokenModel
from reelspark.warehouse.dimensions import time_dim
from reelspark.warehouse.links import build_display_cards
from tests.support import assert_rows, collect_shuffle_metric
from tests.test_task_sizes import max_task_size


@pytest.fixture(autouse=True)
def outgrown_session(spark, monkeypatch):
    """Small tables behave as ones that are far too large for the session's partitions."""
    monkeypatch.setattr(joins, "TASK_BYTES", 10_000)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "2",
    }
    with changed_settings(spark, settings):
        yield


@pytest.fixture
def plan_of(capsys):
    def explain(frame: DataFrame) -> str:
        frame.explain()
        return capsys.readouterr().out

    return explain


def stored(spark, n_rows: int, **columns: str) -> DataFrame:
    return stage(
        spark.range(n_rows, numPartitions=1)
        .selectExpr(*columns.values())
        .toDF(*columns)
    )


def test_journal_sorts_a_busy_user_in_several_tasks(spark, root):
    sums = stored(
        spark,
        30_000,
        user_id="if(id % 2 = 0, 0, id)",
        movie_id="id",
        total="3D",
        n="1L",
    )
    written = Journal(spark, root).write(incremental.RATING_SUMS, sums)
    sizes = written.groupBy(input_file_name()).count()
    assert sizes.agg(F.max("count")).first()[0] < 3000
    assert_rows(written, sums.collect())


def test_changed_profiles_are_found_without_sorting_all(spark, root, plan_of):
    def profiles(n_users: int, tag: str, weight: str) -> DataFrame:
        return stored(
            spark, n_users, user_id="id", tag=tag, weight=weight, n_movies="1L"
        )

    journal = Journal(spark, root)
    users = stored(spark, 3, user_id="id")
    journal.write(incremental.PROFILES, profiles(5000, "'war'", "1D"))
    journal.commit()
    journal.write(
        incremental.PROFILES, profiles(2, "if(id = 0, 'war', 'drama')", "2D"), users
    )
    changes = incremental.get_pending_changes(
        journal, incremental.PROFILES, users, "tag", "weight"
    )
    assert "SortMergeJoin" not in plan_of(changes)
    lost = [(1, "war", 1.0, None), (2, "war", 1.0, None)]
    assert_rows(changes, [(0, "war", 1.0, 2.0), (1, "drama", None, 2.0), *lost])


def test_many_changes_are_merged_in_small_tasks(spark, root):
    journal = Journal(spark, root)
    for weight in ("1D", "2D"):
        values = {"tag": "'war'", "weight": weight, "n_movies": "1L"}
        journal.write(
            incremental.PROFILES,
            stored(spark, 10_000, user_id="xxhash64(id)", **values),
        )
    current = journal.read(incremental.PROFILES)
    assert max_task_size(current) < 3000
    assert_rows(current.groupBy("weight").count(), [(2.0, 10_000)])


@pytest.mark.parametrize("limit", ["10485760b", "10MB", "256k", "65536"])
def test_a_small_lookup_table_is_still_broadcast(spark, plan_of, limit):
    rows = stored(spark, 10, key="id")
    table = stored(spark, 10_000, key="id")
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        assert "BroadcastHashJoin" in plan_of(
            joins.lookup_join(rows, table, "key", "left_semi")
        )


def build_large_catalogue_profiles(spark) -> DataFrame:
    ratings = stored(
        spark, 30_000, user_id="id div 2", movie_id="id", rating="1D + id % 2"
    )
    genres = stored(spark, 30_000, movie_id="id", tag="if(id % 2 = 0, 'war', 'drama')")
    return model.user_profile(model.rating_matrix(ratings), genres)


def test_quantiles_of_a_large_catalogue_need_no_sort(spark, plan_of):
    medians = taste_quantiles(build_large_catalogue_profiles(spark)).filter(
        "percent = 50"
    )
    assert "Sort" not in plan_of(medians)
    assert_rows(medians, [("war", 50, 15_000, 1.0), ("drama", 50, 15_000, 2.0)])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_a_copied_lookup_table_joins_like_a_plain_one(spark, how):
    key = "CASE WHEN id % 50 = 0 THEN null WHEN id % 50 = 1 THEN id ELSE 7 END"
    rows = stored(spark, 60_000, key=key, row_id="xxhash64(id)")
    table = stored(spark, 10_000, key="nullif(id div 2, 0)", value="id")
    found = joins.lookup_join(rows, table, "key", how)
    plain = rows.join(table, "key", how)
    in_order = [(name, "ascending") for name in plain.columns]
    assert found.toArrow().sort_by(in_order).equals(plain.toArrow().sort_by(in_order))
    assert max_task_size(found) < 0.6 * plain.count()


def test_prior_of_a_large_catalogue_needs_no_sort(spark, plan_of):
    prior = model.compute_genre_prior(build_large_catalogue_profiles(spark))
    assert "Sort" not in plan_of(prior)
    assert_rows(prior, [("war", 15_000, 1.0), ("drama", 15_000, 2.0)])


def test_prior_sends_a_much_rated_movie_from_many_small_tasks(spark, monkeypatch):
    monkeypatch.setattr(joins, "STREAMED_TASKS", 10, raising=False)
    movie = "if(id % 2 = 0, 0, id)"
    ratings = stored(
        spark, 20_000, user_id="id div 2", movie_id=movie, rating="1D + id % 2"
    )
    genres = stored(
        spark, 10_000, movie_id="if(id = 2, 0, id)", tag="if(id = 0, 'war', 'drama')"
    )
    matrix, senders = model.rating_matrix(ratings), []

    def by_size(frame: DataFrame, key: str) -> DataFrame:
        senders.append(max_task_size(frame))
        return joins.by_size(frame, key)

    monkeypatch.setattr(model, "by_size", by_size)
    prior = model.compute_genre_prior(model.user_profile(matrix, genres))
    assert len(senders) == 1 and senders[0] < 5000
    assert_rows(prior, [("war", 10_000, 1.0), ("drama", 10_000, 1.25)])


def test_taste_vectors_are_built_in_small_tasks(spark, monkeypatch):
    sizes = []

    def measured_stage(frame: DataFrame) -> DataFrame:
        if "point" in frame.columns:
            sizes.append(max_task_size(frame))
        return stage(frame)

    monkeypatch.setattr(segments, "stage", measured_stage)
    tastes = stored(
        spark, 10_000, user_id="xxhash64(id)", tag="'war'", weight="1D + id % 2"
    )
    clusters = segments.cluster_user_tastes(tastes, k=2)
    assert len(sizes) == 1 and sizes[0] < 3000
    counts = clusters.groupBy("cluster_id", "distance").count()
    assert_rows(counts, [(0, 0.0, 5000), (1, 0.0, 5000)])


def test_tokens_are_sorted_with_plain_numbers_and_one_text(spark, capsys):
    weights = spark.createDataFrame(
        [
            ("shape", "Xx", 0, "PERSON", 2),
            ("word", "The", 0, "NONE", 2),
            ("word", "in", -1, "PLACE", 3),
            ("word", "inc", 1, "NONE", -1),
        ],
        "feature string, feature_value string, token_offset int, label string, weight int",
    )
    texts = stored(spark, 1, text_id="id", text="'The  Ann Lee in Ayr of acme inc'")
    found = TokenModel(weights)(texts)
    found.explain("formatted")
    sorts = re.findall(r"\) Sort\nInput .*piece.*", capsys.readouterr().out)
    assert sorts and not any("token#" in sort or "votes#" in sort for sort in sorts)
    spans = [
        (5, 12, "Ann Lee", "PERSON"),
        (16, 19, "Ayr", "PLACE"),
        (23, 27, "acme", "ORG"),
    ]
    assert_rows(found.drop("text_id"), spans)


def test_instants_are_told_apart_in_small_tasks(spark):
    instant = (
        "timestampadd(SECOND, nullif(id div 2, 0) * 997, timestamp_ntz'2001-01-01')"
    )
    instants = time_dim(stored(spark, 40_000, rated_at=instant))
    assert max_task_size(instants) < 3000
    assert_rows(instants.groupBy("year").count(), [(2001, 19_999)])


def test_ratings_of_requesters_are_found_without_a_sort(spark, plan_of):
    ratings = stored(spark, 1000, user_id="id div 2", movie_id="id")
    found = serving.filter_to_requesters(
        ratings, stored(spark, 6, user_id="nullif(id % 3, 0)")
    )
    assert "Sort" not in plan_of(found)
    assert_rows(found, [(1, 2), (1, 3), (2, 4), (2, 5)])


def build_index_and_queries(
    spark,
) -> tuple[match_index.MatchIndex, DataFrame, DataFrame]:
    items = stored(spark, 5, item_id="id", features="array('war')")
    queries = stored(spark, 10_000, query_id="xxhash64(id)", weights="map('war', 2D)")
    excluded = stored(spark, 10_000, query_id="xxhash64(id)", item_id="id % 2")
    return match_index.MatchIndex(items), queries, excluded


def test_rated_movies_are_listed_in_small_tasks(spark, monkeypatch, plan_of):
    (index, queries, excluded), staged = build_index_and_queries(spark), []
    monkeypatch.setattr(
        match_index, "stage", lambda frame: staged.append(frame) or stage(frame)
    )
    best = index.best(queries, 1, excluded)
    (lists,) = staged
    assert "Sort" not in plan_of(lists) and max_task_size(lists) < 3000
    assert_rows(best.groupBy("item_id").count(), [(0, 5000), (1, 5000)])


def test_only_the_best_of_an_audience_are_shuffled(spark):
    movies = stored(spark, 10, movie_id="id", tags="array('war')")
    users = stored(spark, 10_000, user_id="id", terms="map('war', double(-id))")
    feed = stored(spark, 10, rank="int(id + 1)", movie_id="id")
    ratings = stored(spark, 4, user_id="0L", movie_id="id % 2")
    best = personal.select_feed_audience(
        model.ContentModel(movies, users, None), feed, 10, ratings, 1
    )
    assert sum(collect_shuffle_metric(best, "shuffleRecordsWritten")) < 15_000
    assert_rows(
        best.drop("rank", "score"), [(movie, int(movie < 2)) for movie in range(10)]
    )


def test_answers_get_their_titles_without_a_sort(spark, plan_of):
    movies = stored(
        spark, 3, movie_id="id", title="concat('Part ', id)", tags="array('war')"
    )
    recommender = serving.Recommender(model.ContentModel(movies, None, None), None)
    titled = recommender.with_titles(
        stored(spark, 1000, request_id="id", movie_id="id % 2")
    )
    assert "Sort" not in plan_of(titled)
    assert_rows(titled.groupBy("title").count(), [("Part 0", 500), ("Part 1", 500)])


def test_answers_become_cards_without_a_sort(spark, plan_of):
    answers = stored(
        spark, 1000, request_id="id", rank="1", movie_id="id % 2", title="'Up'"
    )
    catalogue = stored(spark, 1, movie_id="id", meta_id="id + 7")
    day = "timestamp_ntz'2001-01-01'"
    pages = stored(spark, 1, meta_id="7L", fetched_at=day, http_status="404", html="''")
    cards = build_display_cards(answers, catalogue, pages)
    assert "Sort" not in plan_of(cards)
    counts = cards.groupBy(col("movie_url").endswith("/7"), "has_poster").count()
    assert_rows(counts, [(False, False, 500), (True, False, 500)])


def test_lists_are_searched_in_small_tasks(spark):
    index, queries, excluded = build_index_and_queries(spark)
    assert max_task_size(index.best(queries, 1, excluded)) < 3000
