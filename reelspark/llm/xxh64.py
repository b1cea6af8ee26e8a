"""Vectorised XXH64 for short spans, several times faster than one library call per span."""

import numpy as np
import xxhash

from reelspark.llm import texts

# The five primes of the XXH64 specification.
_P1, _P2, _P3, _P4, _P5 = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ],
    np.uint64,
)

# Spans of at least this length need XXH64's stripe processing, so they fall back to ``xxhash``.
_STRIPE_BYTES = 32


def xxh64_of_spans(
    data: np.ndarray, start: np.ndarray, end: np.ndarray, seed: int
) -> np.ndarray:
    """Compute each span's XXH64, vectorising by length since equal lengths take the same steps."""
    lengths = np.minimum(end - start, _STRIPE_BYTES).astype(np.uint8)
    values = texts.sliding_uint64(data)
    hashes = np.empty(len(start), np.uint64)
    for length in range(_STRIPE_BYTES):
        spans = np.flatnonzero(lengths == length)
        hashes[spans] = _hash_fixed_length(values, start[spans], length, seed)
    is_long = lengths == _STRIPE_BYTES
    raw_bytes = data.tobytes()
    spans = zip(start[is_long].tolist(), end[is_long].tolist())
    hashes[is_long] = [
        xxhash.xxh64_intdigest(raw_bytes[lo:hi], seed) for lo, hi in spans
    ]
    return hashes


def _hash_fixed_length(
    values: np.ndarray, start: np.ndarray, length: int, seed: int
) -> np.ndarray:
    state = np.full(len(start), seed + length, np.uint64) + _P5
    for offset in range(0, length - 7, 8):
        state = (
            _rotate_left(
                state ^ _rotate_left(values[start + offset] * _P2, 31) * _P1, 27
            )
            * _P1
            + _P4
        )
    if length & 4:
        state = (
            _rotate_left(state ^ (values[start + (length & ~7)] & 0xFFFFFFFF) * _P1, 23)
            * _P2
            + _P3
        )
    for offset in range(length & ~3, length):
        state = _rotate_left(state ^ (values[start + offset] & 0xFF) * _P5, 11) * _P1
    state = (state ^ state >> 33) * _P2
    state = (state ^ state >> 29) * _P3
    return state ^ state >> 32


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> (64 - bits)
