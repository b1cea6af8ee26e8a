"""Streaming upserts for movie metadata and user genre profiles."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelspark.recommender.incremental import add_ratings
from reelspark.sources.journal import Journal
from reelspark.sources.scratch import stage
from reelspark.sources.tables import read_input_stream
from reelspark.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    start_journaled_stream,
)
from reelspark.warehouse.refresh import merge_metadata, open_metadata_journal


def stream_metadata_upserts(
    metadata: DataFrame,
    updates_path: str,
    root: str,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Bootstrap ``METADATA`` from a full snapshot if it is missing, then upsert incoming updates."""
    journal = open_metadata_journal(metadata, root)
    updates = read_input_stream(
        journal.spark, updates_path, "metadata_updates", trigger.max_files
    )
    return start_journaled_stream(updates, journal, trigger, merge_metadata)


def stream_profile_updates(
    movie_profile: DataFrame,
    ratings_path: str,
    root: str,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Incrementally update ``PROFILES`` to reflect all ratings received so far."""
    ratings = read_input_stream(
        movie_profile.sparkSession, ratings_path, "ratings", trigger.max_files
    )
    process_batch = partial(add_ratings, movie_profile=stage(movie_profile))
    return start_journaled_stream(
        ratings, get_profile_journal(ratings.sparkSession, root), trigger, process_batch
    )


def get_profile_journal(spark: SparkSession, root: str) -> Journal:
    """Return the journal that ``stream_profile_updates`` writes to."""
    return Journal(spark, f"{root}/streamed_profiles")
