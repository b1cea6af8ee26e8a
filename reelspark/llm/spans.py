"""Utilities for removing byte spans from documents."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, struct, when

from reelspark.llm import texts
from reelspark.llm.batches import to_list_array, to_struct_array, sub_batch_udf
from reelspark.llm.frames import join_results
from reelspark.operators.arrays import flatten
from reelspark.operators.joins import collect_small_groups

_REMOVAL_SCHEMA = "kept binary, removed array<struct<start: int, end: int>>"


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove the (``doc_id``, ``start``, ``end``) byte spans, which may overlap, from the texts.

    Adds ``kept``, the remaining bytes, and ``removed``, the merged spans in sorted order. The
    number of spans collected per document is bounded by its text length.
    """
    doc_spans = collect_small_groups(
        spans, ["doc_id"], collect_list(struct("start", "end")).alias("removed")
    )
    result = sub_batch_udf(_remove_batch_spans, _REMOVAL_SCHEMA)(
        col("text").cast("binary"), "removed"
    )
    return join_results(docs, doc_spans).withColumns(
        {"kept": result["kept"], "removed": result["removed"]}
    )


def remove_text_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Run ``remove_spans`` on character-aligned spans. ``kept`` is a string, null for null text."""
    kept_text = when(col("text").isNotNull(), col("kept").cast("string"))
    return remove_spans(docs, spans).withColumn("kept", kept_text)


def merge_spans(
    row: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge adjacent or overlapping spans in each row, returning sorted (row, start, end) arrays."""
    row_base = row.astype(np.int64) << 32
    start = np.sort(row_base + start)
    end = np.sort(row_base + end)
    is_run_start = np.ones(len(start), bool)
    is_run_start[1:] = start[1:] > end[:-1]
    start = start[is_run_start]
    end = end[np.roll(is_run_start, -1)]
    return start >> 32, start & 0xFFFFFFFF, end & 0xFFFFFFFF


def _remove_batch_spans(contents: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    data, bounds = texts.unpack(contents)
    row, spans = flatten(spans)
    row, start, end = merge_spans(
        row, *(np.asarray(field) for field in spans.flatten())
    )
    span_bounds = np.searchsorted(row, np.arange(len(bounds)))
    kept_spans = np.append(0, bounds[row] + end), np.append(
        bounds[row] + start, len(data)
    )
    kept_bytes, _ = texts.unpack(texts.extract_spans(data, *kept_spans))
    return to_struct_array(
        kept=texts.pack(
            kept_bytes, bounds - texts.lengths_to_bounds(end - start)[span_bounds]
        ),
        removed=to_list_array(to_struct_array(start=start, end=end), span_bounds),
    )
