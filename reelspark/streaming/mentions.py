"""Streaming hourly mention counts, and the rankings and feeds derived from them."""

from datetime import datetime
from math import ceil

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    md5,
    size,
    timestamp_add,
    unhex,
)
from pyspark.sql.streaming import StreamingQuery

from reelspark.functions.text import single_line
from reelspark.functions.times import add_hours, hour_start
from reelspark.operators.joins import skew_join
from reelspark.session import run_concurrently
from reelspark.sources.journal import Journal, Table
from reelspark.sources.scratch import stage
from reelspark.sources.tables import read_input_stream
from reelspark.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    collect_epoch_days,
    start_journaled_stream,
)
from reelspark.trending import feed
from reelspark.trending.posts import names_in, filter_on_topic, rank_top_people

# Posts are deduplicated by id, timestamp and a hash of the text.
_DEDUP_KEY = ["post_id", "posted_at", "digest"]
_DEDUP_KEY_SCHEMA = "post_id bigint, posted_at timestamp_ntz, digest binary"
_COUNT_SCHEMA = "hour_start timestamp_ntz, person string, mentions bigint"
_HOUR_PERSON_KEY = ("hour_start", "person")

COUNTED_POSTS = Table("counted_posts", _DEDUP_KEY_SCHEMA, dated_by="posted_at")
HOURLY_MENTIONS = Table(
    "hourly_mentions", _COUNT_SCHEMA, _HOUR_PERSON_KEY, "hour_start"
)
CLOSED_HOURS = Table(
    "closed_hours",
    f"{_COUNT_SCHEMA}, late_mentions bigint",
    _HOUR_PERSON_KEY,
    "hour_start",
)
LATE_POSTS = Table(
    "late_posts",
    f"{_DEDUP_KEY_SCHEMA}, collected_at timestamp_ntz, post_text string",
    tuple(_DEDUP_KEY),
    "posted_at",
)
WINDOW_RANKINGS = Table(
    "window_rankings",
    "window_start timestamp_ntz, person string, rank int, mentions bigint",
    ("window_start",),
    "window_start",
)
HOURLY_FEEDS = Table(
    "hourly_feeds",
    f"hour_start timestamp_ntz, {feed.FEED_SCHEMA}",
    ("hour_start",),
    "hour_start",
)


def count_mentions(
    spark: SparkSession,
    posts_path: str,
    root: str,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a stream that incrementally updates ``HOURLY_MENTIONS``."""
    posts = read_input_stream(spark, posts_path, "posts", trigger.max_files)
    return start_journaled_stream(
        posts, get_count_journal(spark, root), trigger, _count_batch
    )


def close_hours(
    spark: SparkSession,
    posts_path: str,
    root: str,
    grace_minutes: int = 10,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain ``CLOSED_HOURS``, counting on-time and late mentions separately.

    Posts collected after their hour's grace period go to ``LATE_POSTS``. A post's arrival time is
    its earliest ``collected_at``, so a late post is reclassified if a later batch contains an
    on-time duplicate.
    """

    def process_batch(journal: Journal, batch: DataFrame) -> None:
        deadline = timestamp_add(
            "MINUTE", lit(60 + grace_minutes), hour_start("posted_at")
        )
        grouped_posts = _add_digest(batch).groupBy(*_DEDUP_KEY, "post_text")
        posts = grouped_posts.agg(F.min("collected_at").alias("collected_at"))
        days = collect_epoch_days(batch, "posted_at")
        stored_late = journal.read(LATE_POSTS, days).withColumnRenamed(
            "collected_at", "late_at"
        )
        updates = stage(
            posts.join(journal.read(COUNTED_POSTS, days), _DEDUP_KEY, "left_anti")
            .join(stored_late.drop("post_text"), _DEDUP_KEY, "left")
            .filter("late_at IS NULL OR collected_at < late_at")
            .withColumn("was_late", isnotnull("late_at").cast("int"))
            .withColumn("is_late", (col("collected_at") > deadline).cast("int"))
        )
        deltas = _group_mentions(_extract_names(updates)).agg(
            F.sum(1 - col("is_late")).alias("mentions"),
            F.sum(col("is_late") - col("was_late")).alias("late_mentions"),
        )
        currently_late = updates.filter("is_late = 1")
        previously_late = updates.filter("was_late = 1")
        run_concurrently(
            journal.spark,
            lambda: _increment_counts(journal, CLOSED_HOURS, deltas, days),
            lambda: journal.write(COUNTED_POSTS, updates.filter("is_late = 0")),
            lambda: journal.write(LATE_POSTS, currently_late, keys=previously_late),
        )

    posts = read_input_stream(spark, posts_path, "posts", trigger.max_files)
    return start_journaled_stream(
        posts, get_closed_hours_journal(spark, root), trigger, process_batch
    )


def rank_sliding_windows(
    spark: SparkSession,
    posts_path: str,
    root: str,
    window_hours: int = 6,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain ``WINDOW_RANKINGS``: the top names per sliding window, with a one-hour slide.

    Windows are aggregated from the hourly counts. Only those with a changed hour are re-ranked.
    """
    window_days = ceil(window_hours / 24)

    def explode_windows(hourly: DataFrame) -> DataFrame:
        window_starts = [
            add_hours("hour_start", -offset) for offset in range(window_hours)
        ]
        return hourly.withColumn("window_start", explode(array(*window_starts)))

    def process_batch(journal: Journal, batch: DataFrame) -> None:
        changed_hours, days = _count_batch(journal, batch)
        stale_windows = explode_windows(changed_hours).select("window_start").distinct()
        days_to_read = {
            day + offset
            for day in days
            for offset in range(-window_days, window_days + 1)
        }
        hourly = explode_windows(journal.read(HOURLY_MENTIONS, days_to_read))
        counts = (
            skew_join(hourly, stale_windows, "window_start", "left_semi")
            .groupBy("window_start", "person")
            .agg(F.sum("mentions").alias("mentions"))
        )
        journal.write(
            WINDOW_RANKINGS,
            rank_top_people(counts, ["window_start"]),
            keys=stale_windows,
        )

    posts = read_input_stream(spark, posts_path, "posts", trigger.max_files)
    return start_journaled_stream(
        posts, get_window_journal(spark, root), trigger, process_batch
    )


def refresh_feeds(
    spark: SparkSession,
    posts_path: str,
    warehouse_root: str,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain a feed for every hour from the first post to the last, under ``warehouse_root``.

    Each batch reloads the stored catalogue and replaces the hours whose mentions changed. Hours
    newly in range also get a feed, so hours without mentions fall back to popular movies.
    """

    def process_batch(journal: Journal, batch: DataFrame) -> None:
        (changed_hours, days), batch_range = run_concurrently(
            journal.spark,
            lambda: _count_batch(journal, batch),
            lambda: feed.get_hour_range(batch),
        )
        if not batch_range:
            return
        stored_range = get_feed_hour_range(journal)
        full_range = [min(stored_range + batch_range), max(stored_range + batch_range)]
        all_hours, stored_hours = (
            feed.generate_hours(journal.spark, bounds)
            for bounds in (full_range, stored_range)
        )
        counts = journal.read(HOURLY_MENTIONS, days)
        counts = skew_join(counts, changed_hours, "hour_start", "left_semi")
        stale_hours = changed_hours.union(all_hours.subtract(stored_hours)).distinct()
        catalogue = feed.FeedCatalogue.stored(journal.spark, warehouse_root)
        feeds = feed.build_feeds(
            stale_hours, rank_top_people(counts, ["hour_start"]), catalogue
        )
        journal.write(HOURLY_FEEDS, feeds)
        journal.notes["span"] = [hour.isoformat() for hour in full_range]

    posts = read_input_stream(spark, posts_path, "posts", trigger.max_files)
    return start_journaled_stream(
        posts, get_feed_journal(spark, warehouse_root), trigger, process_batch
    )


def get_count_journal(spark: SparkSession, root: str) -> Journal:
    """Return the journal that ``count_mentions`` writes to."""
    return Journal(spark, f"{root}/mention_counts")


def get_closed_hours_journal(spark: SparkSession, root: str) -> Journal:
    """Return the journal that ``close_hours`` writes to."""
    return Journal(spark, f"{root}/closed_mention_counts")


def get_window_journal(spark: SparkSession, root: str) -> Journal:
    """Return the journal that ``rank_sliding_windows`` writes to."""
    return Journal(spark, f"{root}/sliding_people")


def get_feed_journal(spark: SparkSession, warehouse_root: str) -> Journal:
    """Return the journal that ``refresh_feeds`` writes to under ``warehouse_root``."""
    return Journal(spark, f"{warehouse_root}/trending")


def get_feed_hour_range(journal: Journal) -> list[datetime]:
    """Return the first and last hour with a feed, or an empty list if no posts have arrived."""
    return [datetime.fromisoformat(hour) for hour in journal.notes.get("span", [])]


def read_current_feed(spark: SparkSession, warehouse_root: str) -> DataFrame:
    """Read the latest hour's feed, scanning only that day's partition."""
    journal = get_feed_journal(spark, warehouse_root)
    latest_hour = get_feed_hour_range(journal)[-1:]
    last_day_feeds = journal.read(
        HOURLY_FEEDS, [(hour - datetime(1970, 1, 1)).days for hour in latest_hour]
    )
    return last_day_feeds.join(
        feed.generate_hours(spark, latest_hour), "hour_start", "left_semi"
    )


def _add_digest(posts: DataFrame) -> DataFrame:
    return posts.withColumn("digest", unhex(coalesce(md5("post_text"), lit(""))))


def _extract_names(posts: DataFrame) -> DataFrame:
    return filter_on_topic(posts).withColumn(
        "names", names_in(single_line("post_text"))
    )


def _group_mentions(posts_with_names: DataFrame) -> GroupedData:
    """Explode ``names`` into mentions and group them by hour and person."""
    mentions = posts_with_names.withColumn("person", explode("names"))
    return mentions.groupBy(hour_start("posted_at").alias("hour_start"), "person")


def _count_batch(journal: Journal, batch: DataFrame) -> tuple[DataFrame, set[int]]:
    """Count mentions in unseen posts. Return the changed hours and the batch's epoch days."""
    days = collect_epoch_days(batch, "posted_at")
    posts_with_names = (
        _add_digest(_extract_names(batch)).select(*_DEDUP_KEY, "names").distinct()
    )
    new_posts = stage(
        posts_with_names.join(
            journal.read(COUNTED_POSTS, days), _DEDUP_KEY, "left_anti"
        )
    )
    deltas = _group_mentions(new_posts).agg(count("*").alias("mentions"))
    totals, _ = run_concurrently(
        journal.spark,
        lambda: _increment_counts(journal, HOURLY_MENTIONS, deltas, days),
        lambda: journal.write(COUNTED_POSTS, new_posts.filter(size("names") > 0)),
    )
    return totals.select("hour_start").distinct(), days


def _increment_counts(
    journal: Journal, table: Table, deltas: DataFrame, days: set[int]
) -> DataFrame:
    """Add ``deltas`` to the stored counts per hour and person, and return the upserted totals."""
    if not journal.has(table):
        return journal.write(table, deltas)
    stored = journal.read(table, days).join(deltas, list(table.key), "left_semi")
    sums = [F.sum(name).alias(name) for name in deltas.columns if name not in table.key]
    return journal.write(
        table, stored.unionByName(deltas).groupBy(*table.key).agg(*sums)
    )
