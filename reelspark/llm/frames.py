"""Corpus table readers and DataFrame helpers shared by the operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    to_json,
)

from reelspark.operators.ranking import first_per_group
from reelspark.sources import scratch
from reelspark.sources.tables import get_input_path

# Broadcast threshold for lookup tables with small rows. Larger tables use a shuffle join.
BROADCAST_ROWS = 1_000_000


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(get_input_path(data_dir, name))


def stage(frame: DataFrame, page_rows: int | None = None) -> DataFrame:
    """Materialize a DataFrame in shared scratch storage and delete its upstream shuffle files.

    Spark would otherwise retain these corpus-sized files until a later garbage collection.
    """
    with scratch.eager_shuffle_cleanup(frame.sparkSession):
        return scratch.stage(frame, compression="zstd", page_rows=page_rows)


def broadcast_if_small(frame: DataFrame, n_rows: int) -> DataFrame:
    return broadcast(frame) if n_rows <= BROADCAST_ROWS else frame


def sanitize_utf8(column: str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(column), lit("")))


def deduplicate_by_id(
    frame: DataFrame, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Keep the row with the longest content for each key, breaking ties by ascending content.

    Rows with a null key are all kept. If there are no duplicates, only the keys are shuffled.
    """
    has_id = col(key).isNotNull()
    if frame.filter(has_id).groupBy(key).count().filter("count > 1").isEmpty():
        return frame
    keyed_df = frame.filter(has_id).select(key, content, F.struct("*").alias("row"))
    order_by = [octet_length(content).desc_nulls_last(), content, to_json("row")]
    return (
        first_per_group(keyed_df, [key], order_by)
        .select("row.*")
        .union(frame.filter(~has_id))
    )


def join_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join results (at most one row per ``doc_id``), replacing columns of the same name."""
    result_cols = [name for name in results.columns if name != "doc_id"]
    return docs.drop(*result_cols).join(results, "doc_id", "left")


def flatten_struct(frame: DataFrame, struct: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing columns of the same name."""
    field_names = frame.select(struct).schema[0].dataType.names
    return frame.withColumns({name: struct[name] for name in field_names})
