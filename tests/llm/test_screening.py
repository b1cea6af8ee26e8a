"""Test the shuffle output and memory usage of screening with synthetic keys."""

import tracemalloc

import numpy as np
import pyarrow as pa

from reelspark.llm import screening, texts


def make_shard_batches(
    keys: np.ndarray, positions: np.ndarray, n_shards: int
) -> list[pa.RecordBatch]:
    """Build shuffle batches. Input row ``n`` has node ``n``, 100 keys and a sketch filled with ``n``."""
    nodes = range(len(keys) // 100)
    buffer = screening._ShuffleBuffer(range(3, 3 + n_shards))
    batch = pa.record_batch(
        {"node": nodes, "sketch": [np.full(10, n).tobytes() for n in nodes]}
    )
    buffer.add(batch, [(np.arange(len(keys)) // 100, keys, positions)])
    return list(buffer.parcels())


def unpack_column(batches: list[pa.RecordBatch], name: str, dtype) -> np.ndarray:
    return texts.unpack(pa.Table.from_batches(batches)[name])[0].view(dtype)


def test_shuffle_buffer_emits_small_batches_for_many_shards():
    keys = texts.mix64(np.arange(300_000, dtype=np.uint64))
    keys[::100] = keys[0]
    batches = make_shard_batches(keys, np.arange(len(keys)) % 100, 500)
    assert max(batch.nbytes for batch in batches) < 4 << 20
    assert pa.Table.from_batches(batches)["shard"].to_pylist() == list(range(3, 503))

    nodes = unpack_column(batches, "nodes", "i8")
    entries = unpack_column(batches, "entries", screening._ENTRY_DTYPE)
    assert (unpack_column(batches, "sketches", "i8") == np.repeat(nodes, 10)).all()
    entry_nodes = np.repeat(nodes, unpack_column(batches, "counts", "i4"))
    has_position = entries["place"] != screening._WITNESS
    key_indices = 100 * entry_nodes[has_position] + entries["place"][has_position]
    assert sorted(key_indices) == [n for n in range(len(keys)) if n % 100]
    assert (entries["key"][has_position] == keys[key_indices].astype(np.uint32)).all()
    assert unpack_column(batches, "crowds", screening._MEMBER_DTYPE)[
        "node"
    ].tolist() == list(range(3000))


def test_entries_use_six_bytes_and_encode_overflowing_positions_as_wildcards():
    keys = texts.mix64(np.arange(100, dtype=np.uint64))
    batches = make_shard_batches(keys, np.tile([-1, 0, 32_767, 32_768, 70_000], 20), 1)
    entries = unpack_column(batches, "entries", screening._ENTRY_DTYPE)
    assert (
        entries.nbytes == 600
        and entries["place"].tolist() == [-1, 0, 32_767, -1, -1] * 20
    )


def test_finds_duplicate_keys_with_peak_memory_below_twice_input_size():
    keys = np.random.default_rng(0).integers(0, 1 << 26, 4_000_000, np.uint32)
    is_duplicate = np.zeros(len(keys), bool)
    tracemalloc.start()
    try:
        for shared_keys, indices in screening._iter_shared_keys(keys):
            is_duplicate[indices] = keys[indices] == shared_keys
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    distinct = np.unique_all(keys)
    assert (is_duplicate == (distinct.counts > 1)[distinct.inverse_indices]).all()
    assert peak_bytes < 2 * keys.nbytes
