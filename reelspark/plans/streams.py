"""Streaming jobs that process all available input, then return the stored result.

Each job resumes from its checkpoint under ``root``, so a rerun processes only the files that
have arrived since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from reelspark.plans.dataset import Dataset
from reelspark.recommender.incremental import PROFILES
from reelspark.recommender.store import build_model
from reelspark.session import run_concurrently
from reelspark.sources.scratch import resolve_output_root
from reelspark.sources.tables import get_input_path
from reelspark.streaming import archive, mentions, requests, upserts
from reelspark.warehouse.refresh import METADATA, get_metadata_journal


def stream_post_archive(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Archive each post once in hourly partitions, and return an hourly summary."""
    root = resolve_output_root(spark, root)
    archive.archive_posts(
        spark, get_input_path(data_dir, "posts"), root
    ).awaitTermination()
    return archive.summarize_by_hour(archive.read_archive(spark, root))


def stream_hourly_mentions(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Count mentions per name and event-time hour, including late-arriving posts."""
    root = resolve_output_root(spark, root)
    mentions.count_mentions(
        spark, get_input_path(data_dir, "posts"), root
    ).awaitTermination()
    return mentions.get_count_journal(spark, root).read(mentions.HOURLY_MENTIONS)


def stream_closed_hour_mentions(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Count mentions per name and hour, reporting those over ten minutes late separately."""
    root = resolve_output_root(spark, root)
    mentions.close_hours(
        spark, get_input_path(data_dir, "posts"), root
    ).awaitTermination()
    return mentions.get_closed_hours_journal(spark, root).read(mentions.CLOSED_HOURS)


def stream_sliding_people(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rank the most mentioned names in six-hour windows that slide by one hour."""
    root = resolve_output_root(spark, root)
    mentions.rank_sliding_windows(
        spark, get_input_path(data_dir, "posts"), root
    ).awaitTermination()
    return mentions.get_window_journal(spark, root).read(mentions.WINDOW_RANKINGS)


def stream_trending_feed(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build the default feed for each hour using only that hour's posts."""
    data = Dataset(spark, data_dir)
    root = resolve_output_root(spark, root)
    data.store(root, "actors", "movies")
    mentions.refresh_feeds(spark, data.path("posts"), root).awaitTermination()
    return mentions.get_feed_journal(spark, root).read(mentions.HOURLY_FEEDS)


def stream_user_profile(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Update each user's genre profile incrementally as ratings arrive."""
    data = Dataset(spark, data_dir)
    root = resolve_output_root(spark, root)
    upserts.stream_profile_updates(
        data.movie_profile, data.path("ratings"), root
    ).awaitTermination()
    return upserts.get_profile_journal(spark, root).read(PROFILES)


def stream_metadata_upsert(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert all updates into the metadata table. The result is independent of arrival order."""
    data = Dataset(spark, data_dir)
    root = resolve_output_root(spark, root)
    updates_path = data.path("metadata_updates")
    upserts.stream_metadata_upserts(
        data["movie_metadata"], updates_path, root
    ).awaitTermination()
    return get_metadata_journal(spark, root).read(METADATA)


def stream_serve_requests(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Serve incoming requests, defaulting to the feed of the last completed hour."""
    data, root = Dataset(spark, data_dir), resolve_output_root(spark, root)
    data.store(root, "rating", "actors", "movies", "tags")
    run_concurrently(
        spark,
        lambda: build_model(spark, root),
        lambda: mentions.refresh_feeds(
            spark, data.path("posts"), root
        ).awaitTermination(),
    )
    requests.serve_stream(spark, data.path("requests"), root).awaitTermination()
    return requests.get_serving_journal(spark, root).read(requests.ANSWERS)


def stream_request_followups(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Match each request to the ratings its user submitted within the following day."""
    data = Dataset(spark, data_dir)
    root = resolve_output_root(spark, root)
    query = requests.track_request_followups(
        spark, data.path("requests"), data.path("ratings"), root
    )
    query.awaitTermination()
    return requests.get_followup_journal(spark, root).read(requests.FOLLOWUPS)
