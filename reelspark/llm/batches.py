"""Helpers for running vectorised Python functions on texts in size-limited Arrow batches."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

# Size of the Arrow batches that Spark sends to Python, unless the session config overrides it.
BATCH_BYTES = 4 << 20

# Batches are processed in sub-batches of this size so temporary arrays roughly fit the CPU cache.
SUB_BATCH_BYTES = 1 << 19
SUB_BATCH_ROWS = 4096


def iter_sub_batches(
    texts: pa.Array, max_bytes: int = SUB_BATCH_BYTES
) -> Iterator[slice]:
    """Yield consecutive row slices of at most ``max_bytes``; a larger text gets its own slice."""
    end_offsets = np.cumsum(
        np.asarray(pc.binary_length(texts).fill_null(0)), dtype=np.int64
    )
    start = 0
    while start < len(texts):
        start_offset = end_offsets[start - 1] if start else 0
        max_stop = int(np.searchsorted(end_offsets, start_offset + max_bytes, "right"))
        stop = min(max(max_stop, start + 1), start + SUB_BATCH_ROWS)
        yield slice(start, stop)
        start = stop


def sub_batch_udf(
    func: Callable[..., pa.Array], result_type: str, max_bytes: int = SUB_BATCH_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on sub-batches sized by its first (text) argument."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def process_batch(*columns: pa.Array) -> pa.Array:
        chunks = (
            func(*(c[rows] for c in columns))
            for rows in iter_sub_batches(columns[0], max_bytes)
        )
        chunks = [chunk.cast(arrow_type) for chunk in chunks]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    limit_batch_bytes(SparkSession.active())
    return arrow_udf(process_batch, result_type)


def map_sub_batches(
    df: DataFrame,
    text_col: str,
    func: Callable[[pa.RecordBatch], Iterable[dict]],
    schema: str,
    max_bytes: int = SUB_BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to each sub-batch; it yields output rows as dicts of column name to values."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_sub_batches(batch[text_col], max_bytes):
                for columns in func(batch[rows]):
                    yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    limit_batch_bytes(df.sparkSession)
    return df.mapInArrow(process_batches, schema)


def limit_batch_bytes(spark: SparkSession) -> None:
    """Lower Spark's default Arrow batch size of 64 MB, as each task holds several batch copies."""
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, str(BATCH_BYTES))


def to_struct_array(**fields) -> pa.StructArray:
    return pa.RecordBatch.from_pydict(fields).to_struct_array()


def to_list_array(values, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)
