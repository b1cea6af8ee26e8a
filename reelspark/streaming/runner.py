"""Exactly-once processing of streaming micro-batches into a journal."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, unix_date
from pyspark.sql.streaming import StreamingQuery

from reelspark.sources import files
from reelspark.sources.journal import Journal
from reelspark.sources.scratch import short_lived_staging


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and micro-batch size limit for a stream.

    If ``every`` is set, e.g. to ``"1 hour"``, the job keeps running at that interval. Otherwise it
    processes the available files and stops. ``max_files`` caps the files per batch, which matters
    during a backfill.
    """

    every: str | None = None
    max_files: int | None = 10_000


AVAILABLE_NOW = TriggerConfig()


def _get_checkpoint_path(output_path: str) -> str:
    return f"{output_path}/_checkpoint"


def start(
    stream: DataFrame,
    output_path: str,
    trigger: TriggerConfig,
    on_batch: Callable[[DataFrame, int], None],
) -> StreamingQuery:
    """Start or resume a stream checkpointed under ``output_path``, which no other stream may use."""
    writer = stream.writeStream.foreachBatch(on_batch)
    trigger_options = (
        {"processingTime": trigger.every} if trigger.every else {"availableNow": True}
    )
    return writer.trigger(**trigger_options).start(
        checkpointLocation=_get_checkpoint_path(output_path)
    )


def start_journaled_stream(
    stream: DataFrame,
    journal: Journal,
    trigger: TriggerConfig,
    process_batch: Callable[[Journal, DataFrame], object],
) -> StreamingQuery:
    """Start a stream that commits the writes of ``process_batch`` atomically with the batch id.

    Spark replays a batch if it stopped before checkpointing it as complete. A batch already
    committed to the journal is skipped. Otherwise none of its writes were visible, so it is safe
    to reprocess.
    """
    if "batch" in journal.notes and not files.exists(
        journal.spark, _get_checkpoint_path(journal.folder)
    ):
        raise RuntimeError(
            f"{journal.folder} has streamed tables but no checkpoint to resume from"
        )

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        nonlocal journal
        journal = Journal(batch.sparkSession, journal.folder, since=journal.version)
        if batch_id > journal.notes.get("batch", -1):
            with short_lived_staging(journal.spark):
                process_batch(journal, batch)
            journal.notes["batch"] = batch_id
            journal.commit()

    return start(stream, journal.folder, trigger, commit_batch)


def collect_epoch_days(df: DataFrame, timestamp_col: str) -> set[int]:
    """Collect a column's distinct dates as epoch days. The date range bounds the result size."""
    days = df.select(unix_date(col(timestamp_col).cast("date"))).dropna().distinct()
    return {day for (day,) in days.collect()}
