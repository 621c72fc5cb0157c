"""Vectorized XXH64 over many short spans of a buffer, without a Python object per span.

Below 32 bytes, the sequence of multiplications and rotations depends only on the input length, so
spans of equal length are hashed together. Longer spans fall back to the xxhash library.
"""

import numpy as np
import xxhash

# The five primes of the XXH64 specification.
_PRIME_1 = 0x9E3779B185EBCA87
_PRIME_2 = 0xC2B2AE3D27D4EB4F
_PRIME_3 = 0x165667B19E3779F9
_PRIME_4 = 0x85EBCA77C2B2AE63
_PRIME_5 = 0x27D4EB2F165667C5
_STRIPE_BYTES = 32


def xxh64_spans(
    data: bytes, starts: np.ndarray, ends: np.ndarray, seed: int
) -> np.ndarray:
    """Return the unsigned XXH64 hash of each ``data[start:end]``."""
    sizes = np.minimum(ends - starts, _STRIPE_BYTES).astype(np.uint8)
    split_points = np.cumsum(np.bincount(sizes, minlength=_STRIPE_BYTES + 1))[:-1]
    *spans_by_size, long_spans = np.split(
        np.argsort(sizes, kind="stable"), split_points
    )
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))

    hashes = np.empty(len(starts), "<u8")
    for size, spans in enumerate(spans_by_size):
        if len(spans):
            hashes[spans] = _hash_short(
                uint64_view, starts[spans].astype(np.intp), size, seed
            )
    bounds = zip(starts[long_spans].tolist(), ends[long_spans].tolist())
    hashes[long_spans] = np.array(
        [xxhash.xxh64_intdigest(data[a:b], seed) for a, b in bounds], "<u8"
    )
    return hashes


def _hash_short(
    uint64_view: np.ndarray, starts: np.ndarray, size: int, seed: int
) -> np.ndarray:
    state = np.full(len(starts), (seed + _PRIME_5 + size) % 2**64, np.uint64)
    n_lanes, n_tail_bytes = divmod(size, 8)
    for lane in range(n_lanes):
        state ^= _rotate_left(uint64_view[8 * lane :][starts] * _PRIME_2, 31) * _PRIME_1
        state = _rotate_left(state, 27) * _PRIME_1 + _PRIME_4
    tail = uint64_view[8 * n_lanes :][starts]
    if n_tail_bytes >= 4:
        state ^= (tail & 0xFFFFFFFF) * _PRIME_1
        state = _rotate_left(state, 23) * _PRIME_2 + _PRIME_3
        tail >>= 32
    for _ in range(n_tail_bytes % 4):
        state ^= (tail & 0xFF) * _PRIME_5
        state = _rotate_left(state, 11) * _PRIME_1
        tail >>= 8
    state = (state ^ state >> 33) * _PRIME_2
    state = (state ^ state >> 29) * _PRIME_3
    return state ^ state >> 32


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> (64 - bits)
