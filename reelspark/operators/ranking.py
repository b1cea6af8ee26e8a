"""Top-k ranking and consecutive row numbering without sorting a whole group in one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, shiftright

from reelspark.sources.scratch import stage
from reelspark.sources.tables import create_literal_table

SortOrder = Sequence[Column | str]

# ``monotonically_increasing_id`` stores the row index within a partition in this many low bits.
_ROW_BITS = 33


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1.

    For limits up to 1,000, Spark applies the limit in each input partition before the shuffle, so
    a hot key shuffles at most ``k`` rows per partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder
) -> DataFrame:
    return top_per_group(df, group_cols, order_by, 1, "_place").drop("_place")


def top_overall(
    df: DataFrame, order_by: SortOrder, k: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the top ``k`` rows, ranked from 1. Only those rows reach the unpartitioned window."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).withColumn(rank_col, row_number)


def add_row_numbers(
    df: DataFrame, order_by: SortOrder, output_col: str, start: int = 0
) -> DataFrame:
    """Add consecutive row numbers ordered by ``order_by``, which must have no ties.

    Rows are range-partitioned, sorted and numbered within each partition. One row count per
    partition is collected to the driver to compute the partition offsets.
    """
    position = monotonically_increasing_id()
    sorted_df = df.orderBy(*order_by).withColumn("_position", position)
    sorted_df = stage(sorted_df.withColumn("_part", shiftright("_position", _ROW_BITS)))
    partition_sizes = sorted(sorted_df.groupBy("_part").count().collect())
    partition_starts = accumulate((size for _, size in partition_sizes), initial=start)
    offsets = [
        (part, first - (part << _ROW_BITS))
        for (part, _), first in zip(partition_sizes, partition_starts)
    ]
    offsets = create_literal_table(
        df.sparkSession, offsets, "_part bigint, _shift bigint"
    )
    row_number = (col("_position") + col("_shift")).alias(output_col)
    return sorted_df.join(offsets, "_part").select(row_number, *df.columns)
