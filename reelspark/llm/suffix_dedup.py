"""Exact substring deduplication using a distributed sparse suffix array.

A *window* is a substring of the minimum duplicate length. Each window has a content-defined
*anchor* in its first half, so identical windows select the same offset and adjacent windows
usually share an anchor. Only suffixes starting at anchors are sorted (about one in thirty), each
with the few preceding bytes needed to cover its windows.

1. A suffix's *lead* is the fixed-length prefix, starting at the anchor, that all its windows
   contain. Suffixes with a unique lead cannot be part of a duplicate and are never shuffled.
2. The remaining suffixes are range-partitioned by lead using sampled boundaries. A lead that spans
   several ranges is split further by offset, window and position, so hot passages cause no skew.
3. Each bucket sorts its suffixes, and separately their preceding bytes, with multikey quicksort.
   Windows are equal if their longest common prefix (LCP) is long enough in both orders. The last
   window of the previous bucket is included to detect duplicates across the boundary.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, monotonically_increasing_id

from reelspark.llm import texts
from reelspark.llm.batches import BATCH_BYTES, to_list_array, map_sub_batches
from reelspark.llm.collisions import find_shared_keys
from reelspark.llm.frames import deduplicate_by_id, stage
from reelspark.llm.spans import remove_spans, merge_spans
from reelspark.llm.suffix_sort import build_suffix_array
from reelspark.operators.arrays import flatten, concat_ranges
from reelspark.operators.joins import bucket, collect_small_groups, spread

# Caps the number of range boundaries sent to each task. Past this limit, buckets grow instead.
MAX_BUCKETS = 1 << 20

# Number of suffixes sampled per range boundary.
OVERSAMPLING = 16

# Number of windows processed at a time during anchor selection.
_BLOCK_SIZE = 1 << 16

# Each row stores consecutive windows in ``context``. ``behind`` is their anchor's byte offset in it.
_SUFFIXES_SCHEMA = "doc_id bigint, start int, end int, behind int, context binary"
_SPANS_SCHEMA = "doc_id bigint, start int, end int"


def dedup_substrings(
    docs: DataFrame, min_bytes: int = 100, bucket_rows: int = 16_384
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also occurs earlier.

    Occurrences are ordered by document id, then start offset. They may overlap but never span
    documents. Duplicates are found by exact byte comparison on the original input.
    ``bucket_rows`` is the number of suffixes sorted at a time and does not affect the result.

    Adds ``kept``, the remaining bytes, and ``removed``, the merged removed spans. ``kept`` is binary
    because a span may split a multi-byte character. Null text is treated as empty. Rows are
    deduplicated by id, keeping the longest text, and rows with a null id pass through unchanged.
    Input columns are preserved unless they are named ``kept`` or ``removed``.
    """
    if not 12 <= min_bytes <= 10_000:
        raise ValueError("min_bytes must be between 12 and 10,000")
    windows = _Windows(min_bytes)
    docs = deduplicate_by_id(docs)
    binary_docs = docs.where("doc_id IS NOT NULL").select(
        "doc_id", col("text").cast("binary")
    )

    lead_hashes = stage(
        map_sub_batches(
            binary_docs, "text", windows.leads, "node bigint, keys array<bigint>"
        )
    )
    shared_leads = find_shared_keys(lead_hashes).withColumnRenamed("node", "doc_id")
    slots = stage(
        collect_small_groups(
            shared_leads, ["doc_id"], collect_list("slot").alias("slots")
        )
    )
    candidate_docs = binary_docs.join(slots, "doc_id")
    extracted = stage(
        map_sub_batches(
            candidate_docs, "text", windows.suffixes, _SUFFIXES_SCHEMA, BATCH_BYTES // 4
        )
    )
    suffixes = extracted.where("behind IS NOT NULL")
    local_duplicates = extracted.where("behind IS NULL")

    boundaries = _compute_bucket_boundaries(suffixes, windows, bucket_rows)
    route = partial(windows.route, boundaries)
    routed = map_sub_batches(
        suffixes, "context", route, f"bucket int, {_SUFFIXES_SCHEMA}", BATCH_BYTES // 32
    )
    buckets = spread(routed, "bucket").groupBy("bucket")
    duplicates = stage(
        buckets.applyInArrow(
            lambda rows: windows.repeats(boundaries, rows), _SPANS_SCHEMA
        )
    )
    return remove_spans(
        docs, duplicates.union(local_duplicates.select(duplicates.columns))
    )


def _compute_bucket_boundaries(
    suffixes: DataFrame, windows: "_Windows", bucket_rows: int
) -> np.ndarray:
    """Sample the suffixes and return the sort keys that form the buckets' upper bounds."""
    n_suffixes = suffixes.count()
    n_partitions = int(suffixes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = min(
        max(math.ceil(n_suffixes / bucket_rows), 4 * n_partitions), MAX_BUCKETS
    )
    stride = max(math.ceil(n_suffixes / (n_buckets * OVERSAMPLING)), 1)
    sample = suffixes.where(bucket(stride, "doc_id", "start") == 0)
    keys = stage(
        map_sub_batches(sample, "context", windows.sample_keys, "key binary")
    ).orderBy("key")
    keys = keys.withColumn("place", monotonically_increasing_id())
    boundaries = (
        keys.where(col("place") % OVERSAMPLING == OVERSAMPLING - 1)
        .select("key")
        .toArrow()
    )
    return np.sort(
        texts.unpack(boundaries["key"])[0].view(f"S{windows.key_type.itemsize}")
    )


@dataclass(frozen=True)
class _Windows:
    """Executor-side deduplication steps for windows of ``length`` bytes."""

    length: int

    @property
    def reach(self) -> int:
        """Exclusive upper bound on an anchor's byte offset within its window."""
        return (self.length - 7) // 2

    @property
    def lead(self) -> int:
        return self.length - self.reach + 1

    @property
    def key_type(self) -> np.dtype:
        """Dtype of a window's sort key, laid out so that bytewise order matches field order."""
        content_fields = [
            ("lead", "u1", self.lead),
            ("behind", ">u2"),
            ("window", "u1", self.length),
        ]
        return np.dtype(
            [*content_fields, ("positive", "?"), ("doc_id", ">i8"), ("start", ">i4")]
        )

    def leads(self, batch: pa.RecordBatch) -> Iterator[dict]:
        """Yield the lead hashes of each document's suffixes."""
        data, bounds = texts.unpack(batch["text"])
        start, _, anchor = self._anchors(data, bounds)
        keys = texts.hash_spans(data, anchor, anchor + self.lead).view(np.int64)
        yield {
            "node": batch["doc_id"],
            "keys": to_list_array(keys, np.searchsorted(start, bounds)),
        }

    def suffixes(self, batch: pa.RecordBatch) -> Iterator[dict]:
        """Yield the suffixes at the given slots, emitting only spans for in-batch duplicates."""
        batch = batch.sort_by("doc_id")
        data, bounds = texts.unpack(batch["text"])
        start, end, anchor = self._anchors(data, bounds)
        row, slots = flatten(batch["slots"])
        suffix_idx = np.sort(np.searchsorted(start, bounds)[row] + np.asarray(slots))
        start, end, anchor_offset = (
            start[suffix_idx],
            end[suffix_idx],
            (anchor - start)[suffix_idx],
        )
        context = texts.extract_spans(data, start, end)
        start = start - bounds[row]
        end = end - bounds[row]
        is_duplicate = pd.Index(
            np.asarray(context.dictionary_encode().indices)
        ).duplicated()
        yield {
            "doc_id": batch["doc_id"].take(row[~is_duplicate]),
            "start": start[~is_duplicate],
            "end": end[~is_duplicate],
            "behind": anchor_offset[~is_duplicate],
            "context": context.filter(~is_duplicate),
        }
        row, start, end = merge_spans(
            row[is_duplicate], start[is_duplicate], end[is_duplicate]
        )
        spans = {"doc_id": batch["doc_id"].take(row), "start": start, "end": end}
        yield spans | {"behind": pa.nulls(len(row)), "context": pa.nulls(len(row))}

    def sample_keys(self, batch: pa.RecordBatch) -> Iterator[dict]:
        """Yield the sort key of one sampled window per row."""
        n_windows = (
            np.asarray(batch["end"]) - np.asarray(batch["start"]) - self.length + 1
        )
        window_offset = (
            np.asarray(batch["doc_id"]) ^ np.asarray(batch["start"])
        ) % n_windows
        keys = self._keys(batch, np.arange(len(batch)), window_offset)
        yield {
            "key": texts.pack(
                keys.view(np.uint8), keys.itemsize * np.arange(len(keys) + 1)
            )
        }

    def route(self, boundaries: np.ndarray, batch: pa.RecordBatch) -> Iterator[dict]:
        """Assign each row to a bucket, splitting the few rows whose windows straddle a boundary."""
        data, bounds = texts.unpack(batch["context"])
        rows = np.arange(len(batch))
        n_windows = np.diff(bounds) - self.length + 1
        first_bucket = np.searchsorted(boundaries, self._keys(batch, rows, 0))
        needs_split = first_bucket != np.searchsorted(
            boundaries, self._keys(batch, rows, n_windows - 1)
        )
        n_parts = np.where(needs_split, n_windows, 1)
        row = np.repeat(rows, n_parts)
        window_offset = concat_ranges(np.zeros_like(n_parts), n_parts)
        bucket_id = first_bucket[row]
        is_split = needs_split[row]
        bucket_id[is_split] = np.searchsorted(
            boundaries, self._keys(batch, row[is_split], window_offset[is_split])
        )

        is_run_start = (window_offset == 0) | (bucket_id != np.roll(bucket_id, 1))
        row = row[is_run_start]
        window_offset = window_offset[is_run_start]
        bucket_id = bucket_id[is_run_start]
        next_offset = np.roll(window_offset, -1)
        end_offset = (
            np.where(next_offset > 0, next_offset, n_windows[row]) + self.length - 1
        )
        start = np.asarray(batch["start"])[row]
        yield {
            "bucket": bucket_id,
            "doc_id": batch["doc_id"].take(row),
            "start": start + window_offset,
            "end": start + end_offset,
            "behind": np.asarray(batch["behind"])[row] - window_offset,
            "context": texts.extract_spans(
                data, bounds[row] + window_offset, bounds[row] + end_offset
            ),
        }

    def repeats(self, boundaries: np.ndarray, rows: pa.Table) -> pa.Table:
        """Return, for each row in a bucket, the span of its windows that also occur earlier."""
        if bucket_id := rows["bucket"][0].as_py():
            boundary_row = self._as_row(boundaries[bucket_id - 1 : bucket_id])
            rows = pa.concat_tables(
                [pa.Table.from_pylist([boundary_row], rows.schema), rows]
            )
        doc_id, start, anchor_offset = (
            np.asarray(rows[name]) for name in ("doc_id", "start", "behind")
        )
        order = np.lexsort((start + anchor_offset, doc_id))
        doc_id = doc_id[order]
        anchor = (start + anchor_offset)[order]
        anchor_offset = anchor_offset[order]
        data, bounds = texts.unpack(rows["context"].take(order))
        min_offset = anchor_offset - (np.diff(bounds) - self.length)

        # Bytes beyond a row's own context fall outside its windows and do not affect the result.
        context = sliding_window_view(
            np.pad(data, self.reach), self.reach + self.length
        )
        context = context[bounds[:-1] + anchor_offset]
        right_rank, right_lcp = build_suffix_array(context[:, self.reach :])
        left_rank, left_lcp = build_suffix_array(context[:, self.reach - 1 :: -1])

        first_start, last_start = np.full((2, len(order)), -1, np.int32)
        for offset in range(min_offset.min(), anchor_offset.max() + 1):
            active_idx = np.flatnonzero(
                (min_offset <= offset) & (offset <= anchor_offset)
            )
            right_group = np.cumsum(right_lcp < self.length - offset)[
                right_rank[active_idx]
            ]
            left_group = np.cumsum(left_lcp < offset)[left_rank[active_idx]]
            duplicate_idx = active_idx[
                pd.Index(right_group << 32 | left_group).duplicated()
            ]
            first_start[duplicate_idx] = anchor[duplicate_idx] - offset
            last_start[duplicate_idx] = np.maximum(
                last_start[duplicate_idx], first_start[duplicate_idx]
            )
        has_duplicate = first_start >= 0
        end = last_start[has_duplicate] + self.length
        return pa.table(
            {
                "doc_id": doc_id[has_duplicate],
                "start": first_start[has_duplicate],
                "end": end,
            }
        )

    def _anchors(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the start, end and anchor of each run of windows that share an anchor."""
        offset = np.zeros(len(data), np.int16)
        for pos in range(0, len(data) - self.length + 1, _BLOCK_SIZE):
            hashes = texts.mix64(
                texts.sliding_uint64(data[pos : pos + _BLOCK_SIZE + self.length])
            )
            block_offsets = texts.anchor_offsets(hashes, 2 * self.reach, self.reach)[
                :_BLOCK_SIZE
            ]
            offset[pos : pos + len(block_offsets)] = block_offsets
        start_limit = np.maximum(bounds[1:] - self.length + 1, bounds[:-1])
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = offset[1:] != offset[:-1] - 1
        is_boundary[bounds] = is_boundary[start_limit] = True
        run_bounds = np.flatnonzero(is_boundary)
        is_valid = (
            run_bounds[:-1]
            < start_limit[np.searchsorted(bounds, run_bounds[:-1], "right") - 1]
        )
        start = run_bounds[:-1][is_valid]
        stop = run_bounds[1:][is_valid]
        return start, stop + self.length - 1, start + offset[start]

    def _keys(
        self, batch: pa.RecordBatch, row: np.ndarray, window_offset: np.ndarray | int
    ) -> np.ndarray:
        """Build sort keys for the windows starting ``window_offset`` bytes into the given rows."""
        data, bounds = texts.unpack(batch["context"])
        anchor_offset = np.asarray(batch["behind"])[row]
        keys = np.empty(len(row), self.key_type)
        keys["lead"] = sliding_window_view(data, self.lead)[bounds[row] + anchor_offset]
        keys["behind"] = anchor_offset - window_offset
        keys["window"] = sliding_window_view(data, self.length)[
            bounds[row] + window_offset
        ]
        keys["doc_id"] = np.asarray(batch["doc_id"])[row]
        keys["positive"] = keys["doc_id"] >= 0
        keys["start"] = np.asarray(batch["start"])[row] + window_offset
        return keys.view(f"S{keys.itemsize}")

    def _as_row(self, key: np.ndarray) -> dict:
        (fields,) = key.view(self.key_type)
        location = {name: int(fields[name]) for name in ("doc_id", "start", "behind")}
        return location | {"context": fields["window"].tobytes()}
