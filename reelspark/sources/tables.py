"""Read and write named Parquet tables under a root folder."""

import posixpath
import re
from collections.abc import Iterable, Sequence
from random import randrange

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelspark.sources import files
from reelspark.sources.schemas import INPUT_SCHEMAS

# Writes with the same attempt ID share a folder for uncommitted files, so an append would also
# commit any files left there by a killed job.
_ATTEMPT_ID_KEY = "mapreduce.job.application.attempt.id"


def get_input_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw input with its explicit schema to avoid a schema inference job."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(
        get_input_path(data_dir, name)
    )


def read_input_stream(
    spark: SparkSession, path: str, name: str, max_files: int | None = None
) -> DataFrame:
    """Read a raw input as a stream from a folder of Parquet files or from a single file."""
    if files.is_file(spark, path):
        # The file source accepts only folders and globs, so match the single file with a glob.
        folder, file_name = posixpath.split(path)
        escaped_name = re.sub(r"([][{}*?,\\])", r"\\\1", file_name)
        path = f"{folder}/{{{escaped_name}}}"
    # By default, Spark ignores files more than a week older than the newest one it has seen.
    reader = spark.readStream.schema(INPUT_SCHEMAS[name]).option("maxFileAge", "36500d")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def read_table(
    spark: SparkSession, root: str, name: str, schema: StructType | str
) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{root}/{name}")


def write_table(df: DataFrame, root: str, name: str) -> DataFrame:
    """Overwrite the named table and read it back."""
    df.write.mode("overwrite").parquet(f"{root}/{name}")
    return read_table(df.sparkSession, root, name, df.schema)


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    """Return whether the named table has a ``_SUCCESS`` marker from a completed write."""
    return files.exists(spark, f"{root}/{name}/_SUCCESS")


def append(writer: DataFrameWriter, path: str) -> None:
    writer.option(_ATTEMPT_ID_KEY, randrange(1, 2**31)).parquet(path, mode="append")


def append_missing(
    df: DataFrame, root: str, name: str, key_columns: Sequence[str]
) -> DataFrame:
    """Append rows whose key is not yet in the table, and return the table with ``df``'s schema.

    Keys are checked against the table itself, so the append is idempotent, even if an earlier run
    failed partway or the table has since been overwritten.
    """
    spark, new_rows = df.sparkSession, df
    if files.exists(spark, f"{root}/{name}"):
        existing = read_table(spark, root, name, df.schema)
        new_rows = df.join(existing, list(key_columns), "left_anti").select(df.columns)
    append(new_rows.write, f"{root}/{name}")
    return read_table(spark, root, name, df.schema)


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame that is embedded in the query plan and needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
