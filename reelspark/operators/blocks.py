"""Apply vectorised kernels to rows paired with a broadcast or cogrouped block of bounded size."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelspark.operators.joins import bucket, explode_buckets, skew_join
from reelspark.sources.scratch import stage

# Takes one whole block and a stream of row batches, and yields result batches.
Kernel = Callable[[pa.Table, Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]

# Rows with the same block key are distributed across tasks in slices of about this size.
SLICE_ROWS = 20_000


def apply_broadcast_block(
    rows: DataFrame, block: DataFrame, kernel: Kernel, schema: str
) -> DataFrame:
    """Broadcast ``block`` and apply ``kernel`` with no shuffle. Callers must check the block size."""
    broadcast_block = rows.sparkSession.sparkContext.broadcast(block.toArrow())

    def apply_kernel(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return kernel(broadcast_block.value, batches)

    return rows.mapInArrow(apply_kernel, schema)


def apply_cogrouped_blocks(
    rows: DataFrame, row_id: str, blocks: DataFrame, kernel: Kernel, schema: str
) -> DataFrame:
    """Cogroup ``rows`` and ``blocks`` on the ``block`` column and apply ``kernel`` to each group.

    Callers must bound the block size. Hot keys are salted into slices and their block is replicated
    to each slice, so task size stays bounded. ``rows`` is read twice and should be staged.
    """
    n_slices = ceil(count("*") / SLICE_ROWS).alias("n_slices")
    slice_counts = stage(rows.groupBy("block").agg(n_slices))
    salted_rows = skew_join(rows, slice_counts, "block").withColumn(
        "slice", bucket(col("n_slices"), row_id)
    )
    replicated_blocks = skew_join(blocks, slice_counts, "block").withColumn(
        "slice", explode_buckets(col("n_slices"))
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_kernel(row_slice: pa.Table, block: pa.Table) -> pa.Table:
        results = kernel(block, row_slice.to_batches())
        return pa.Table.from_batches(
            (result.cast(arrow_schema) for result in results), arrow_schema
        )

    # Both sides may derive from one DataFrame; ``toDF`` re-aliases the columns to avoid ambiguity.
    left, right = (
        df.toDF(*df.columns).groupBy("block", "slice")
        for df in (salted_rows, replicated_blocks)
    )
    return left.cogroup(right).applyInArrow(apply_kernel, schema)
