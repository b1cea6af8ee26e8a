"""Tests that streams match batch results regardless of batching, arrival order and restarts."""

import os
import random
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from reelspark.plans import streams
from reelspark.plans.dataset import Dataset
from reelspark.sources.journal import Journal
from reelspark.streaming import archive, mentions
from reelspark.streaming.runner import TriggerConfig
from tests.support import assert_matches_sql, assert_rows, write_input, write_inputs

STREAMING_JOB_INPUTS = {
    "stream_post_archive": ["posts"],
    "stream_hourly_mentions": ["posts"],
    "stream_closed_hour_mentions": ["posts"],
    "stream_sliding_people": ["posts"],
    "stream_trending_feed": ["posts"],
    "stream_user_profile": ["ratings"],
    "stream_metadata_upsert": ["metadata_updates"],
    "stream_serve_requests": ["requests"],
    "stream_request_followups": ["requests", "ratings"],
}

BASE_TIME = datetime(2024, 3, 1, 10)


def make_post(post_id: int, offset_minutes: int, text: str, delay: int = 0) -> tuple:
    """Build a post created ``offset_minutes`` after ``BASE_TIME`` that arrives ``delay`` minutes later."""
    posted_at = BASE_TIME + timedelta(minutes=offset_minutes)
    return post_id, posted_at, posted_at + timedelta(minutes=delay), text


def write_stream_batch(folder: Path, table_name: str, rows: list[tuple]) -> str:
    source_dir = folder / f"{table_name}.parquet"
    write_input(
        source_dir / f"{len(list(source_dir.glob('*')))}.parquet", table_name, rows
    )
    return str(source_dir)


@pytest.mark.parametrize(
    "committed", [False, True], ids=["before_commit", "after_commit"]
)
def test_batch_is_counted_exactly_once_after_failure(
    spark, tmp_path, root, monkeypatch, committed
):
    write_stream_batch(tmp_path, "posts", [make_post(1, 5, "film by Ann Lee")])
    streams.stream_hourly_mentions(spark, str(tmp_path), root)
    write_stream_batch(
        tmp_path,
        "posts",
        [make_post(1, 5, "film by Ann Lee"), make_post(2, 55, "film by Ann Lee")],
    )
    original_commit = Journal.commit

    def fail_on_commit(journal):
        if committed:
            original_commit(journal)
        raise OSError("lost")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Journal, "commit", fail_on_commit)
        streams.stream_hourly_mentions(spark, str(tmp_path), root)
    committed_counts = mentions.get_count_journal(spark, root).read(
        mentions.HOURLY_MENTIONS
    )
    assert_rows(committed_counts, [(BASE_TIME, "Ann Lee", 2 if committed else 1)])
    assert_rows(
        streams.stream_hourly_mentions(spark, str(tmp_path), root),
        [(BASE_TIME, "Ann Lee", 2)],
    )
    assert mentions.get_count_journal(spark, root).version == 2


def test_file_with_old_modification_time_is_processed(spark, tmp_path, root):
    write_stream_batch(tmp_path, "posts", [make_post(1, 5, "film by Ann Lee")])
    streams.stream_hourly_mentions(spark, str(tmp_path), root)
    source_dir = write_stream_batch(
        tmp_path, "posts", [make_post(2, 5, "film by Ann Lee")]
    )
    os.utime(f"{source_dir}/1.parquet", (BASE_TIME.timestamp(), BASE_TIME.timestamp()))
    assert_rows(
        streams.stream_hourly_mentions(spark, str(tmp_path), root),
        [(BASE_TIME, "Ann Lee", 2)],
    )


def test_stream_rejects_existing_tables_without_checkpoint(spark, tmp_path, root):
    journal = mentions.get_count_journal(spark, root)
    journal.notes["batch"] = 4
    journal.commit()
    with pytest.raises(RuntimeError, match="no checkpoint"):
        mentions.count_mentions(spark, write_stream_batch(tmp_path, "posts", []), root)


def test_running_archive_partitions_posts_by_hour(spark, tmp_path, root):
    source_dir = write_stream_batch(
        tmp_path, "posts", [make_post(1, 5, None), make_post(2, 900, "rain")]
    )
    query = archive.archive_posts(
        spark, source_dir, root, TriggerConfig(every="100 milliseconds", max_files=1)
    )
    try:
        query.processAllAvailable()
        write_input(
            tmp_path / "draft",
            "posts",
            [make_post(1, 5, None, delay=5000), make_post(3, 6, "")],
        )
        (tmp_path / "draft").rename(Path(source_dir, "late.parquet"))
        query.processAllAvailable()
    finally:
        query.stop()
    partitions = {
        path.relative_to(root).as_posix() for path in Path(root).glob("posts/*/hour=*")
    }
    assert partitions == {
        "posts/date=2024-03-01/hour=10",
        "posts/date=2024-03-02/hour=1",
    }
    assert_rows(archive.read_archive(spark, root).select("post_id"), [(1,), (2,), (3,)])


def test_archive_excludes_task_output_from_aborted_write(spark, tmp_path, root):
    rows = [make_post(1, 5, "rain")]
    orphaned_file = (
        "posts/_temporary/0/task_1_0001_m_000007/date=2024-03-01/hour=10/part.parquet"
    )
    write_input(Path(root, orphaned_file), "posts", rows)
    archive.archive_posts(
        spark, write_stream_batch(tmp_path, "posts", rows), root
    ).awaitTermination()
    assert archive.read_archive(spark, root).count() == 1


def test_on_time_duplicate_removes_post_from_late_posts(spark, tmp_path, root):
    text = "film by Ann Lee"
    write_stream_batch(
        tmp_path,
        "posts",
        [make_post(1, 0, text, delay=71), make_post(2, 0, text, delay=500)],
    )
    streams.stream_closed_hour_mentions(spark, str(tmp_path), root)
    write_stream_batch(tmp_path, "posts", [make_post(2, 0, text, delay=70)])
    counts = streams.stream_closed_hour_mentions(spark, str(tmp_path), root)
    assert_rows(counts, [(BASE_TIME, "Ann Lee", 1, 1)])
    late_posts = mentions.get_closed_hours_journal(spark, root).read(
        mentions.LATE_POSTS
    )
    assert_rows(late_posts.select("post_id", "post_text"), [(1, text)])


def test_feed_refresh_reads_latest_catalogue(spark, tmp_path, root):
    def store_catalogue(title: str) -> None:
        movies = [(1, title, None)]
        metadata = [(1, title, None, "Ann Lee", None, 1, 5.0)]
        data_dir = write_inputs(
            tmp_path / title, movies=movies, movie_metadata=metadata
        )
        Dataset(spark, data_dir).store(root, "actors", "movies")

    for title, minutes in (("Old", 0), ("New", 120)):
        store_catalogue(title)
        source_dir = write_stream_batch(
            tmp_path, "posts", [make_post(minutes, minutes, "film by Ann Lee")]
        )
        mentions.refresh_feeds(spark, source_dir, root).awaitTermination()

    feeds = mentions.get_feed_journal(spark, root).read(mentions.HOURLY_FEEDS)
    hourly_feeds = feeds.selectExpr("hour(hour_start)", "title", "source")
    assert_rows(
        hourly_feeds,
        [(10, "Old", "trending"), (11, "New", "popular"), (12, "New", "trending")],
    )
    assert_rows(
        mentions.read_current_feed(spark, root).selectExpr("hour(hour_start)"), [(12,)]
    )


def test_profile_is_deleted_when_only_rated_movie_averages_zero(spark, tmp_path, root):
    write_stream_batch(tmp_path, "movies", [(1, "A", None)])
    write_stream_batch(tmp_path, "movie_metadata", [(1, "A", "tv movie", *[None] * 4)])
    write_stream_batch(tmp_path, "tag_names", [])
    expected_profiles = {
        1.0: [(7, "tv movie", 1.0, 1)],
        -1.0: [],
        6.0: [(7, "tv movie", 2.0, 1)],
    }
    for rating, expected in expected_profiles.items():
        write_stream_batch(tmp_path, "ratings", [(7, 1, rating, None)])
        assert_rows(streams.stream_user_profile(spark, str(tmp_path), root), expected)


@pytest.mark.parametrize("name", ["stream_sliding_people", "stream_request_followups"])
def test_streams_handle_min_and_max_dates(spark, tmp_path, root, name):
    earliest = datetime(1, 1, 1, 12)
    latest = datetime(9999, 12, 31, 12)
    data_dir = write_inputs(
        tmp_path,
        posts=[
            (1, earliest, BASE_TIME, "film Ann Lee"),
            (2, latest, BASE_TIME, "rain"),
            make_post(3, 0, "film Bo Ray"),
        ],
        requests=[
            (n, time, 7, True, None)
            for n, time in enumerate([earliest, BASE_TIME, latest])
        ],
        ratings=[
            (7, 1, 3.0, time + timedelta(hours=1))
            for time in (earliest, BASE_TIME, latest)
        ],
    )
    assert_matches_sql(getattr(streams, name)(spark, data_dir, root), data_dir, name)
