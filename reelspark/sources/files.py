"""Folder and small JSON file utilities for any Hadoop-compatible file system."""

import json
import posixpath
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI, with the scheme Spark would resolve for it."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def get_total_size(spark: SparkSession, uris: Iterable[str]) -> int:
    """Return the total file size in bytes for URIs in the format of ``DataFrame.inputFiles``."""
    resolved_paths = (_get_filesystem_and_path(spark, unquote(uri)) for uri in uris)
    return sum(
        fs.getFileStatus(hadoop_path).getLen() for fs, hadoop_path in resolved_paths
    )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or ``[]`` if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def read_json(spark: SparkSession, path: str) -> dict:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def create_json_atomically(spark: SparkSession, path: str, record: dict) -> None:
    """Create a new JSON file atomically, so that readers never see a partial write."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    _, temp_path = _get_filesystem_and_path(
        spark, f"{posixpath.dirname(path)}/_draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(record).encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was written by another job")


def create_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder that is deleted when the application exits."""
    folder = f"{parent}/reelspark-work-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named folder that is deleted when the context exits."""
    folder = create_temporary_folder(spark, parent)
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)
