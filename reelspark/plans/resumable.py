"""Resumable job that loads and validates the warehouse tables, then builds the model."""

import logging
import time
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelspark.recommender.store import build_model, read_model_table
from reelspark.session import run_concurrently
from reelspark.sources import files
from reelspark.sources.tables import create_literal_table
from reelspark.warehouse.quality import QualityError
from reelspark.warehouse.raw_sources import RawSources
from reelspark.warehouse.store import (
    LOAD_CHAINS,
    TABLES,
    WarehouseLoader,
    validate_tables,
)

_log = logging.getLogger(__name__)

TASKS = [f"{step}_{table}" for table in TABLES for step in ("load", "check")] + [
    "model"
]


class _TaskCheckpoint:
    """Persistent checkpoint of completed tasks. A task is recorded only after it succeeds."""

    def __init__(
        self,
        spark: SparkSession,
        checkpoint_dir: str,
        retries: int,
        pause_seconds: float,
    ):
        self._spark = spark
        self._folder = checkpoint_dir
        self._retries = retries
        self._pause_seconds = pause_seconds
        self._attempt = len(files.list_names(spark, f"{self._folder}/attempts")) + 1
        files.create_json_atomically(
            spark, f"{self._folder}/attempts/{self._attempt}", {"at": time.time()}
        )
        self.failed: set[str] = set()
        self.done = {
            task: files.read_json(spark, f"{self._folder}/done/{task}")
            for task in files.list_names(spark, f"{self._folder}/done")
        }

    def ensure(self, task: str, task_fn: Callable[[], int]) -> bool:
        """Run a task with retries unless already complete, and return whether it is now complete.

        ``task_fn`` must return a row count.
        """
        if task in self.done:
            return True
        for retry in range(self._retries + 1):
            time.sleep(self._pause_seconds if retry else 0)
            try:
                record = {"attempt": self._attempt, "n_rows": task_fn()}
            except Exception as error:
                _log.warning("Try %d of task %s failed: %s", retry + 1, task, error)
            else:
                files.create_json_atomically(
                    self._spark, f"{self._folder}/done/{task}", record
                )
                self.done[task] = record
                return True
        self.failed.add(task)
        return False

    def row(self, task: str) -> tuple:
        if task in self.done:
            return task, "done", self.done[task]["attempt"], self.done[task]["n_rows"]
        return task, "failed" if task in self.failed else "blocked", None, None


def build_all(
    spark: SparkSession,
    sources: str | DataFrame,
    root: str,
    retries: int = 3,
    pause_seconds: float = 0,
    *,
    quoted: bool = True,
    strict: bool = False,
    more_tags: DataFrame | None = None,
    run: str = "first",
) -> DataFrame:
    """Run the incomplete warehouse and model tasks, and return the state of every task.

    ``sources`` is a directory of CSV files or a DataFrame of their lines (see ``RawSources``).
    ``strict`` fails the movies load on an unknown genre. ``more_tags`` extends the tag dictionary.

    A load that exhausts its retries blocks its own check and the model, but not the other tables.
    Tasks completed under a ``run`` name are never rerun, so each new load needs a new run name.
    """
    checkpoint = _TaskCheckpoint(
        spark, f"{root}/_progress/{run}", retries, pause_seconds
    )
    raw_sources = RawSources(spark, sources, root, quoted)

    def read_source(name: str) -> DataFrame:
        has_extra_tags = name == "tag_names" and more_tags is not None
        return (
            raw_sources(name).unionByName(more_tags)
            if has_extra_tags
            else raw_sources(name)
        )

    loader = WarehouseLoader(spark, read_source, root, strict=strict)

    def load_table(table: str) -> int:
        if table == "movies":
            loader.set_unknown_genres_aside()
        return loader.load(table).count()

    def validate_table(table: str) -> int:
        report = validate_tables(spark, root, [table]).first()
        if not report.passed:
            raise QualityError(f"The table {table} is empty")
        return report.n_rows

    def run_load_chain(chain: tuple[str, ...]) -> None:
        for table in chain:
            if checkpoint.ensure(f"load_{table}", partial(load_table, table)):
                checkpoint.ensure(f"check_{table}", partial(validate_table, table))

    def publish_model() -> int:
        build_model(spark, root)
        return read_model_table(spark, root, "user_profile").count()

    run_concurrently(spark, *(partial(run_load_chain, chain) for chain in LOAD_CHAINS))
    if all(f"check_{table}" in checkpoint.done for table in TABLES):
        checkpoint.ensure("model", publish_model)
    schema = "task string, state string, attempt int, n_rows bigint"
    return create_literal_table(spark, map(checkpoint.row, TASKS), schema)
