"""Streaming jobs that serve recommendation requests and track follow-up ratings."""

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import least, lit, when
from pyspark.sql.streaming import StreamingQuery

from reelspark.analytics.followups import count_ratings_within_24h
from reelspark.functions.times import add_hours, hour_start, instant
from reelspark.operators.joins import skew_join
from reelspark.recommender.serving import Recommender, route, filter_by_strategy
from reelspark.recommender.store import TABLES as MODEL_TABLES
from reelspark.session import run_concurrently
from reelspark.sources.journal import Journal, Table
from reelspark.sources.scratch import stage
from reelspark.sources.tables import read_input_stream
from reelspark.streaming.mentions import (
    HOURLY_FEEDS,
    get_feed_hour_range,
    get_feed_journal,
)
from reelspark.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    collect_epoch_days,
    start_journaled_stream,
)
from reelspark.trending.feed import rank_popular_movies, cross_join_top_k
from reelspark.warehouse.store import read_warehouse

ANSWERS = Table(
    "answers",
    "request_id bigint, rank int, strategy string, feed_hour timestamp_ntz, movie_id bigint",
)
USER_TERMS = Table("user_terms", MODEL_TABLES["scores/users"], hashed_by="user_id")
RATED_MOVIES = Table(
    "rated_movies", "user_id bigint, movie_id bigint", hashed_by="user_id"
)
SEEN_REQUESTS = Table(
    "requests",
    "request_id bigint, user_id bigint, requested_at timestamp_ntz",
    dated_by="requested_at",
)
SEEN_RATINGS = Table(
    "ratings",
    "user_id bigint, movie_id bigint, rated_at timestamp_ntz",
    dated_by="rated_at",
    days_per_part=28,
)
FOLLOWUPS = Table(
    "followups",
    "request_id bigint, user_id bigint, n_movies bigint, first_rated_at timestamp_ntz",
    key=("request_id",),
)


def get_serving_journal(spark: SparkSession, root: str) -> Journal:
    """Return the journal that ``serve_stream`` writes to."""
    return Journal(spark, f"{root}/serving")


def get_followup_journal(spark: SparkSession, root: str) -> Journal:
    """Return the journal that ``track_request_followups`` writes to."""
    return Journal(spark, f"{root}/request_followups")


def serve_stream(
    spark: SparkSession,
    requests_path: str,
    root: str,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append the recommendations for each incoming request to ``ANSWERS``.

    The model is loaded at startup, and the hourly feeds are reloaded for every batch. User terms
    and rated movies are hash-partitioned by user once per model, so each batch reads only the
    partitions that contain its users.
    """
    recommender = Recommender.load(spark, root)
    serving_journal = get_serving_journal(spark, root)
    users = recommender.content.users
    ratings = recommender.ratings
    fingerprint = sha256(
        str(sorted(users.inputFiles() + ratings.inputFiles())).encode()
    ).hexdigest()
    if serving_journal.notes.get("sources") != fingerprint:
        run_concurrently(
            spark,
            lambda: serving_journal.overwrite(USER_TERMS, users),
            lambda: serving_journal.overwrite(RATED_MOVIES, ratings),
        )
        serving_journal.notes["sources"] = fingerprint
        serving_journal.commit()

    def process_batch(journal: Journal, batch: DataFrame) -> None:
        user_terms, rated_movies = (
            journal.read_around(table, batch) for table in (USER_TERMS, RATED_MOVIES)
        )
        routed = stage(route(batch, user_terms))
        feed_answers = _serve_from_feeds(
            filter_by_strategy(routed, "trending"), root, recommender.k
        )
        model_answers = recommender.narrowed(
            user_terms, rated_movies
        ).answer_from_model(routed)
        journal.write(
            ANSWERS, model_answers.unionByName(feed_answers, allowMissingColumns=True)
        )

    requests = read_input_stream(spark, requests_path, "requests", trigger.max_files)
    return start_journaled_stream(requests, serving_journal, trigger, process_batch)


def _serve_from_feeds(requests: DataFrame, warehouse_root: str, k: int) -> DataFrame:
    """Serve the latest feed whose hour had ended at request time, falling back to popular movies.

    Feed hours are contiguous, so the join key can be computed directly, avoiding a range join.
    """
    feed_journal = get_feed_journal(requests.sparkSession, warehouse_root)
    feed_hour = lit(None).cast("timestamp_ntz")
    if get_feed_hour_range(feed_journal):
        first_hour, last_hour = map(instant, get_feed_hour_range(feed_journal))
        previous_hour = add_hours(hour_start("requested_at"), -1)
        feed_hour = when(previous_hour >= first_hour, least(previous_hour, last_hour))
    keyed_requests = requests.withColumn("feed_hour", feed_hour)

    feeds = feed_journal.read(
        HOURLY_FEEDS, collect_epoch_days(keyed_requests, "feed_hour")
    )
    feeds = feeds.selectExpr("hour_start AS feed_hour", "rank", "movie_id")
    popular = rank_popular_movies(
        read_warehouse(feed_journal.spark, warehouse_root, "movies")
    )
    fallback = cross_join_top_k(
        keyed_requests.filter("feed_hour IS NULL"),
        popular.select("rank", "movie_id"),
        k,
    )
    return skew_join(keyed_requests, feeds, "feed_hour").unionByName(fallback)


def track_request_followups(
    spark: SparkSession,
    requests_path: str,
    ratings_path: str,
    root: str,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain ``FOLLOWUPS``: the user's rating activity in the 24 hours after each request.

    Requests and ratings can arrive out of order and arbitrarily late, so both are stored. Each
    batch processes its new requests and recomputes earlier ones whose users have new ratings.
    """

    def process_batch(journal: Journal, batch: DataFrame) -> None:
        snapshot = journal.committed()
        new_requests, new_ratings = run_concurrently(
            journal.spark,
            lambda: journal.write(
                SEEN_REQUESTS, batch.filter("request_id IS NOT NULL")
            ),
            lambda: journal.write(SEEN_RATINGS, batch.filter("rated_at IS NOT NULL")),
        )
        rating_days = collect_epoch_days(new_ratings, "rated_at")
        candidate_requests = snapshot.read(
            SEEN_REQUESTS, rating_days | {day - 1 for day in rating_days}
        )
        raters = new_ratings.select("user_id").distinct()
        stale_requests = skew_join(candidate_requests, raters, "user_id", "left_semi")
        pending_requests = new_requests.unionByName(stale_requests)

        request_days = collect_epoch_days(pending_requests, "requested_at")
        ratings = journal.read(
            SEEN_RATINGS, request_days | {day + 1 for day in request_days}
        )
        journal.write(FOLLOWUPS, count_ratings_within_24h(pending_requests, ratings))

    requests = read_input_stream(spark, requests_path, "requests", trigger.max_files)
    ratings = read_input_stream(spark, ratings_path, "ratings", trigger.max_files)
    events = requests.unionByName(ratings, allowMissingColumns=True)
    events = events.drop("use_default", "genres", "rating")
    return start_journaled_stream(
        events, get_followup_journal(spark, root), trigger, process_batch
    )
