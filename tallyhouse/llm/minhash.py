"""Shingling, one-permutation MinHash and exact set intersection in NumPy."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tallyhouse.llm.hashing import hash_words, mix64

# 2^64 divided by the golden ratio: an odd multiplier with well-distributed bits.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's sorted, distinct 64-bit shingle hashes. A short text forms one shingle."""
    vocab_hashes, codes, offsets = hash_words(texts)
    token_hashes = vocab_hashes[codes]
    for text_start, text_end in pairwise(offsets):
        effective_width = max(min(width, text_end - text_start), 1)
        n_shingles = text_end - text_start - effective_width + 1
        shingles = token_hashes[text_start : text_start + n_shingles]
        for start in range(text_start + 1, text_start + effective_width):
            shingles = shingles * _MULTIPLIER + token_hashes[start : start + n_shingles]
        shingles = np.sort(shingles)
        yield np.concatenate(
            [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
        )


def compute_signature(shingles: np.ndarray, n_bins: int) -> np.ndarray:
    """Return the minimum hash in each of `n_bins` equal-width bins, or zeros for an empty set.

    Each empty bin copies the first non-empty bin in its own random probe order, which is the
    same for all sets (Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing",
    2017). Two sets then collide in a given bin with probability equal to their Jaccard similarity.
    """
    if not len(shingles):
        return np.zeros(n_bins, np.uint64)
    lower_bounds, probe_order = _build_bin_tables(n_bins)
    min_indices = np.searchsorted(shingles, lower_bounds)
    is_filled = min_indices < np.append(min_indices[1:], len(shingles))
    if not is_filled.all():
        source_bins = probe_order[~is_filled][:, is_filled].argmin(axis=1)
        min_indices[~is_filled] = min_indices[is_filled][source_bins]
    return shingles[min_indices]


@cache
def _build_bin_tables(n_bins: int) -> tuple[np.ndarray, np.ndarray]:
    lower_bounds = np.array([(i << 64) // n_bins for i in range(n_bins)], np.uint64)
    return lower_bounds, mix64(np.arange(n_bins**2, dtype=np.uint64)).reshape(
        n_bins, n_bins
    )


def band_hashes(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Return a signed hash per signature and LSH band, salted by position to distinguish bands."""
    salted = mix64(signatures + np.arange(signatures.shape[1], dtype=np.uint64))
    return salted.reshape(len(signatures), n_bands, -1).sum(axis=2).view(np.int64)


class OverlapIndex:
    """An index of non-empty sets for vectorized intersection with a query set."""

    def __init__(self, sets: Sequence[np.ndarray]):
        self.sizes = np.array([len(shingles) for shingles in sets])
        self._starts = np.cumsum(self.sizes) - self.sizes
        self._known, self._codes = np.unique(np.concatenate(sets), return_inverse=True)

    def intersection_sizes(self, query: np.ndarray) -> np.ndarray:
        positions = np.searchsorted(self._known, query).clip(max=len(self._known) - 1)
        is_shared = np.zeros(len(self._known), bool)
        is_shared[positions[self._known[positions] == query]] = True
        return np.add.reduceat(is_shared[self._codes], self._starts, dtype=np.int64)
