"""Exact and near-duplicate detection for sub-document units, such as lines."""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    first,
    isnull,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from reelspark.llm import texts
from reelspark.llm.batches import map_sub_batches, iter_sub_batches
from reelspark.llm.collisions import Verifier, cluster_verified_pairs, find_shared_keys
from reelspark.llm.frames import stage
from reelspark.operators.arrays import flatten
from reelspark.operators.joins import collect_small_groups, skew_join

# A unit is a byte span. Exact duplicates share a digest, and near-duplicates are likely to share
# a key (see ``pack_keys``). A unit with null keys only matches exact duplicates.
UNITS_SCHEMA = "doc_id bigint, start int, end int, digest binary, keys binary"

# Maps a batch of ``node`` and ``payload`` to output rows, as dicts of columns keyed by name.
DescribeFn = Callable[[pa.RecordBatch], Iterator[dict]]

# Maps all distinct units to rows of the given schema, in the Python worker that extracts them. A
# separate step would need a second worker per task, and idle workers do not release their memory.
FetchFn = Callable[[DescribeFn, str], DataFrame]


def compute_span_digests(
    data: np.ndarray, start: np.ndarray, end: np.ndarray
) -> pa.Array:
    """Compute a 128-bit digest per span, enough to avoid collisions across trillions of units."""
    spans = map(data.tobytes().__getitem__, map(slice, start.tolist(), end.tolist()))
    return pa.array(list(map(xxhash.xxh3_128_digest, spans)), pa.binary())


def find_duplicate_spans(
    docs: DataFrame,
    split: Callable[[pa.RecordBatch], Iterator[dict]],
    normalise: Callable[[pa.Array], pa.Array],
    verifier: Verifier,
    find_candidates: Callable[[FetchFn], tuple[DataFrame, DataFrame]] | None = None,
    in_bulk: bool = False,
) -> DataFrame:
    """Return all spans in each duplicate cluster except the first by ``doc_id`` and position.

    ``split`` maps documents to ``UNITS_SCHEMA`` rows. Any number of exact duplicates is first
    collapsed into one node. Text is fetched only for nodes whose keys collide, and is passed
    through ``normalise`` before verification. In the result, ``keeper`` is the span retained for
    the cluster, and ``keyless`` marks units that only match exact duplicates.

    Units with too many keys to store leave them empty. ``find_candidates`` then receives a
    ``FetchFn`` over all nodes with non-null keys, and returns the members and payloads for
    ``cluster_verified_pairs``. See that function for ``in_bulk``.
    """
    docs = docs.filter("doc_id IS NOT NULL").select(
        "doc_id", col("text").cast("binary")
    )
    units = stage(map_sub_batches(docs, "text", split, UNITS_SCHEMA))
    span = struct("doc_id", "start", "end")
    nodes = units.groupBy("digest").agg(
        F.min(span).alias("first"),
        count("*").alias("copies"),
        first("keys", ignorenulls=True).alias("keys"),
    )
    nodes = nodes.filter("copies > 1 OR keys IS NOT NULL")
    nodes = stage(nodes.withColumn("node", monotonically_increasing_id()))

    if find_candidates:
        candidate_spans = nodes.filter("keys IS NOT NULL").select("node", "first.*")
        members, payloads = find_candidates(
            partial(_fetch_units, docs, candidate_spans, normalise)
        )
    else:
        members = stage(find_shared_keys(nodes))
        candidate_spans = nodes.join(members.select("node").distinct(), "node").select(
            "node", "first.*"
        )
        payloads = stage(_fetch_units(docs, candidate_spans, normalise))
    roots = cluster_verified_pairs(members, payloads, verifier, in_bulk)

    clustered = nodes.join(roots, "node", "left").filter(
        "copies > 1 OR root IS NOT NULL"
    )
    clustered = stage(
        clustered.select("digest", "first", coalesce("root", "node").alias("root"))
    )
    canonical_spans = clustered.groupBy("root").agg(F.min("first").alias("keeper"))
    canonical_spans = skew_join(clustered, canonical_spans, "root").select(
        "digest", "keeper"
    )
    units = units.withColumn("keyless", isnull("keys")).drop("keys")
    return (
        skew_join(units, canonical_spans, "digest")
        .filter(span != col("keeper"))
        .drop("digest")
    )


def _fetch_units(
    docs: DataFrame,
    wanted: DataFrame,
    normalise: Callable,
    describe: DescribeFn | None = None,
    schema: str = "node bigint, payload binary",
) -> DataFrame:
    def extract_units(batch: pa.RecordBatch) -> Iterator[dict]:
        data, bounds = texts.unpack(batch["text"])
        row_ids, spans = flatten(batch["spans"])
        start, end, node_ids = (np.asarray(field) for field in spans.flatten())
        span_texts = texts.extract_spans(
            data, bounds[row_ids] + start, bounds[row_ids] + end
        )
        columns = {"node": node_ids, "payload": normalise(span_texts)}
        if describe:
            units = pa.record_batch(columns)
            for rows in iter_sub_batches(units["payload"]):
                yield from describe(units[rows])
        else:
            yield columns

    # Sort the spans so that they can be extracted as whole slices instead of byte by byte.
    spans = sort_array(collect_list(struct("start", "end", "node"))).alias("spans")
    docs_with_spans = docs.join(
        collect_small_groups(wanted, ["doc_id"], spans), "doc_id"
    )
    return map_sub_batches(docs_with_spans, "text", extract_units, schema)
