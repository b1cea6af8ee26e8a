"""Intermediate results in the shared folder named by ``spark.checkpoint.dir``."""

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from reelspark.session import changed_settings
from reelspark.sources import files

_log = logging.getLogger(__name__)

_application_folders: dict[str, str] = {}
_scoped_folder: ContextVar[str | None] = ContextVar("short_lived_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It may be unset only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelspark-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def resolve_output_root(spark: SparkSession, root: str | None) -> str:
    """Return ``root`` if given, otherwise a unique output path under the shared folder."""
    root = root or f"{get_shared_folder(spark)}/reelspark-output-{uuid.uuid4().hex}"
    _log.info("Storing tables under %s", root)
    return root


def stage(
    df: DataFrame, compression: str | None = None, page_rows: int | None = None
) -> DataFrame:
    """Materialize a DataFrame as Parquet in the shared folder and read it back.

    This truncates the lineage and survives executor loss. Unlike a plain checkpoint, the copy is
    columnar and has a known size, so Spark can prune columns downstream and base broadcast
    decisions on the actual size. The copy is kept until the application exits.

    A small ``page_rows`` lets a filter on a sorted column skip most non-matching rows.
    """
    spark = df.sparkSession
    path = (
        f"{_scoped_folder.get() or _get_application_folder(spark)}/{uuid.uuid4().hex}"
    )
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    if page_rows:
        writer = writer.option("parquet.page.row.count.limit", page_rows)
    writer.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which each action's shuffle files are deleted as soon as it finishes."""
    settings = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    return changed_settings(spark, settings)


@contextmanager
def short_lived_staging(spark: SparkSession) -> Iterator[None]:
    """Delete data staged within this context on exit, so streams do not accumulate files."""
    with files.temporary_folder(spark, get_shared_folder(spark)) as folder:
        token = _scoped_folder.set(folder)
        try:
            yield
        finally:
            _scoped_folder.reset(token)


def _get_application_folder(spark: SparkSession) -> str:
    parent = get_shared_folder(spark)
    if parent not in _application_folders:
        _application_folders[parent] = files.create_temporary_folder(spark, parent)
    return _application_folders[parent]
