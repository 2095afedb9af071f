"""A keyed permutation of 0 .. size - 1 that tasks can evaluate independently for any index."""

from __future__ import annotations

import hashlib

import numpy as np

from tallyhouse.llm.hashing import mix64


def permute(indices: np.ndarray, size: int, key: str) -> np.ndarray:
    """Map `indices` to their positions in the permutation.

    An eight-round Feistel network permutes the smallest domain with an even bit width that covers
    `size`. Out-of-range results are encrypted again (cycle walking), fewer than four times on
    average (Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002).
    """
    if len(indices) and not 0 <= indices.min() <= indices.max() < size:
        raise ValueError(f"only numbers from 0 to {size - 1} have a place")
    half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
    subkeys = np.frombuffer(hashlib.sha512(key.encode()).digest(), "<u8")
    positions = indices.astype(np.uint64)
    pending = np.arange(len(positions))
    while len(pending):
        positions[pending] = _encrypt_blocks(positions[pending], half_bits, subkeys)
        pending = pending[positions[pending] >= size]
    return positions.astype(np.int64)


def _encrypt_blocks(
    blocks: np.ndarray, half_bits: int, subkeys: np.ndarray
) -> np.ndarray:
    shift = np.uint64(half_bits)
    mask = np.uint64((1 << half_bits) - 1)
    left, right = blocks >> shift, blocks & mask
    for subkey in subkeys:
        left, right = right, left ^ (mix64(right ^ subkey) & mask)
    return left << shift | right
