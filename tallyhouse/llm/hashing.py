"""64-bit hash functions in NumPy that are deterministic across processes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.batches import lengths_to_offsets


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct word hashes, each token's index into them, and per-text token offsets.

    Texts are split on ASCII whitespace, and only ASCII letters are lowercased.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.not_equal(tokens.values, "")
    encoded = tokens.values.filter(is_word).dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64)
    offsets = lengths_to_offsets(is_word.to_numpy(zero_copy_only=False))[
        tokens.offsets.to_numpy()
    ]
    return hashes, encoded.indices.to_numpy(), offsets
