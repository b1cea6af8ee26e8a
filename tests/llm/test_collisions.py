"""Test key collision detection and clustering against brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa

from reelspark.llm import collisions
from reelspark.llm.frames import stage
from reelspark.sources.tables import create_literal_table
from tests.llm.brute_force import connected_components
from tests.support import assert_rows


def test_finds_shared_keys(spark, monkeypatch):
    monkeypatch.setattr(collisions, "SHARD_KEYS", 50)
    rng = random.Random(0)
    rows = [
        (node, [rng.randrange(-600, 600) for _ in range(node % 5)])
        for node in range(300)
    ]
    rows += [(-node, [7]) for node in range(1, 150)] + [
        (999, None),
        (1000, [2**62, 2**62]),
    ]
    counts = Counter(key for _, keys in rows for key in keys or ())
    entries = [
        (node, key, slot) for node, keys in rows for slot, key in enumerate(keys or ())
    ]
    keys_df = create_literal_table(spark, rows, "node bigint, keys array<bigint>")
    assert_rows(
        collisions.find_shared_keys(keys_df),
        [row for row in entries if counts[row[1]] > 1],
    )


def test_packed_keys_give_the_same_entries_as_arrays():
    packed = collisions.pack_keys(np.array([5, -1, 2**62, 5]), np.array([0, 1, 1, 4]))
    batches = (
        pa.record_batch({"node": [7, 8, 9], "keys": keys})
        for keys in (packed, [[5], [], [-1, 2**62, 5]])
    )
    packed_entries, array_entries = (
        collisions._entries(batch).tolist() for batch in batches
    )
    assert packed_entries == array_entries and len(packed_entries) == 4


def test_hot_key_is_distributed_across_all_shards():
    entries = np.zeros(10_000, collisions._ENTRY_DTYPE)
    entries["node"] = np.arange(len(entries))
    sizes = [
        len(shard)
        for shard in collisions._pack_shards(entries, 20)["entries"].to_pylist()
    ]
    assert len(sizes) == 20 and max(sizes) < 1.5 * min(sizes)


def test_merge_forests_removes_redundant_edges():
    edges = [*combinations([9, -4, 2**40, 7], 2), (1, 3)] * 5
    edge_table = pa.table(list(zip(*edges)), ["a", "b"])
    actual = list(zip(*collisions._merge_forests(edge_table).to_pydict().values()))
    nodes = {node for edge in edges for node in edge}
    assert len(actual) == 4 and connected_components(
        nodes, actual
    ) == connected_components(nodes, edges)
    assert collisions._merge_forests(edge_table[:0]) == edge_table[:0]


def test_oversized_buckets_preserve_connected_components(spark, monkeypatch):
    monkeypatch.setattr(collisions, "SLICE_ROWS", 16)
    nodes = [*range(60), *random.Random(1).sample(range(60, 700), 140)]
    members = [
        (node, key, 0) for node in nodes for key in (node // 500, 10 + node % 40)
    ]

    def make_pair_verifier(rows, _):
        node_ids = np.asarray(rows["node"])
        return lambda left, right: abs(node_ids[left] - node_ids[right]) <= 3

    actual = collisions.cluster_verified_pairs(
        stage(
            create_literal_table(spark, members, "node bigint, key bigint, slot int")
        ),
        stage(
            create_literal_table(
                spark, [(node, b"") for node in nodes], "node bigint, payload binary"
            )
        ),
        make_pair_verifier,
    )
    pairs = combinations(members, 2)
    edges = [
        (a, b)
        for (a, key_a, _), (b, key_b, _) in pairs
        if key_a == key_b and abs(a - b) <= 3
    ]
    assert connected_components(nodes, actual.collect()) == connected_components(
        nodes, edges
    )
