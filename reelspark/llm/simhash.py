"""Near-duplicate detection using SimHash with pigeonring filtering (Qin and Xiao, 2018).

A fingerprint is treated as a ring of eight one-byte segments. If two fingerprints are within
Hamming distance ``d``, there is a start segment from which every chain of ``n`` segments differs in
at most ``n * d / 8`` bits. These bit budgets force most of the leading segments to match exactly,
so they serve as join keys. The budgets for the full chain then prune candidate pairs before all
64 bits are compared.
"""

from collections.abc import Callable
from functools import partial
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, when, xxhash64

from reelspark.llm import texts
from reelspark.llm.batches import sub_batch_udf
from reelspark.llm.collisions import cluster_verified_pairs, find_shared_keys
from reelspark.llm.frames import deduplicate_by_id, stage
from reelspark.llm.xxh64 import xxh64_of_spans
from reelspark.operators.arrays import concat_ranges
from reelspark.operators.joins import skew_join

SEGMENTS = 8

# Number of leading chain segments covered by the join keys and by the chain filter, respectively.
KEY_SEGMENTS = 5
CHAIN_SEGMENTS = 6


def simhash_groups(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """Return ``doc_id``, the 64-bit ``fingerprint`` and the ``component_id`` of each document.

    Words are split on ASCII whitespace and A-Z is lowercased. A fingerprint bit is set if it is set
    in more than half of the shingles' XXH64 hashes. Text shorter than a shingle counts as a single
    shingle. Null or blank text has fingerprint 0 and is matched like any other. Documents within
    Hamming distance ``max_bits`` are connected, and each connected component is identified by its
    smallest ``doc_id``.

    Rows are deduplicated by id, keeping the longest text. Rows with a null id get a fingerprint but
    no component. Other columns are ignored, and empty input produces empty output.
    """
    if not 0 <= max_bits < SEGMENTS:
        raise ValueError(f"max_bits must be between 0 and {SEGMENTS - 1}")
    fingerprint = sub_batch_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "bigint"
    )
    fingerprint = fingerprint(col("text").cast("binary")).alias("node")
    hashed_docs = stage(
        deduplicate_by_id(docs.select("doc_id", "text")).select("doc_id", fingerprint)
    )
    nodes = (
        hashed_docs.filter("doc_id IS NOT NULL")
        .groupBy("node")
        .agg(F.min("doc_id").alias("first"))
    )
    nodes = stage(nodes)

    starts, masks = zip(*build_chain_keys(max_bits))
    join_keys = [
        xxhash64(lit(i), col("node").bitwiseAND(mask)) for i, mask in enumerate(masks)
    ]
    members = stage(
        find_shared_keys(nodes.select("node", array(*join_keys).alias("keys")))
    )
    # The node id is the fingerprint, so the verifier needs no payload.
    payloads = nodes.select("node", lit(b"").alias("payload"))
    roots = cluster_verified_pairs(
        members, payloads, partial(_make_ring_verifier, np.array(starts), max_bits)
    )

    node_roots = nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    component_ids = node_roots.groupBy("root").agg(F.min("first").alias("component_id"))
    doc_components = skew_join(
        hashed_docs, skew_join(node_roots, component_ids, "root"), "node", "left"
    )
    return doc_components.select(
        "doc_id",
        col("node").alias("fingerprint"),
        when(col("doc_id").isNotNull(), col("component_id")).alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """Keep the lowest-id document in each ``simhash_groups`` component, with all its columns."""
    docs = deduplicate_by_id(docs)
    duplicates = simhash_groups(docs, shingle_words, max_bits).filter(
        "doc_id <> component_id"
    )
    duplicates = stage(duplicates.select("doc_id"))
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti")


def build_chain_keys(max_bits: int) -> list[tuple[int, int]]:
    """Return (start segment, bit mask) pairs. Near-duplicates match under at least one mask."""
    budgets = _chain_bit_budgets(max_bits)[:KEY_SEGMENTS]
    patterns = [
        mismatches
        for mismatches in product((0, 1), repeat=KEY_SEGMENTS)
        if sum(mismatches) == budgets[-1]
        and all(
            count <= budget for count, budget in zip(accumulate(mismatches), budgets)
        )
    ]
    keys = []
    for start, mismatches in product(range(SEGMENTS), patterns):
        equal_segments = {
            (start + step) % SEGMENTS
            for step in range(KEY_SEGMENTS)
            if not mismatches[step]
        }
        mask = bytes(0xFF * (segment in equal_segments) for segment in range(SEGMENTS))
        keys.append((start, int.from_bytes(mask, "little", signed=True)))
    return keys


def is_chain_viable(
    diff_bits: np.ndarray, start: np.ndarray, max_bits: int
) -> np.ndarray:
    """Check that the cumulative Hamming distance from segment ``start`` stays within budget."""
    segment_dist = np.bitwise_count(diff_bits.astype("<u8").view(np.uint8)).reshape(
        -1, SEGMENTS
    )
    chain = (start[:, None] + np.arange(CHAIN_SEGMENTS)) % SEGMENTS
    cumulative_dist = np.take_along_axis(segment_dist, chain, axis=1).cumsum(
        axis=1, dtype=np.uint8
    )
    return (cumulative_dist <= _chain_bit_budgets(max_bits)).all(axis=1)


def _chain_bit_budgets(max_bits: int) -> list[int]:
    return [length * max_bits // SEGMENTS for length in range(1, CHAIN_SEGMENTS + 1)]


def _make_ring_verifier(
    starts: np.ndarray, max_bits: int, rows: pa.Table, _: np.ndarray
) -> Callable:
    fingerprint = np.asarray(rows["node"]).view(np.uint64)
    start = starts[np.asarray(rows["slot"])]

    def verify_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        diff_bits = fingerprint[left] ^ fingerprint[right]
        is_match = is_chain_viable(diff_bits, start[left], max_bits)
        is_match[is_match] = np.bitwise_count(diff_bits[is_match]) <= max_bits
        return is_match

    return verify_pairs


def _compute_fingerprints(contents: pa.Array, shingle_words: int) -> pa.Array:
    data, bounds = texts.unpack(contents)
    normalized, words = texts.normalize_whitespace(
        texts.ascii_lower(data), texts.split_words(data, bounds)
    )
    n_words = np.diff(words.bounds)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    first_word = concat_ranges(words.bounds[:-1], n_shingles)
    last_word = first_word + np.repeat(
        np.minimum(n_words, shingle_words) - 1, n_shingles
    )
    hashes = xxh64_of_spans(
        normalized, words.start[first_word], words.end[last_word], seed=42
    )
    return pa.array(
        texts.majority_bits(hashes, texts.lengths_to_bounds(n_shingles)).view(np.int64)
    )
