"""Exact token counts for a byte-level BPE tokenizer, without encoding most of the text.

Most pre-tokens encode to a single token. Vocabulary membership does not guarantee this, since the
merges may reach an entry by a different path or not at all. Each vocabulary entry is therefore
encoded on its own, once, before the job starts. Pre-tokens that match a verified entry count as one
token, and only the rest go through BPE merging.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tallyhouse.llm.batches import Columns, map_batches, sum_segments
from tallyhouse.llm.corpus import doc_id, sanitized_text
from tallyhouse.llm.pretokens import split_pretokens

# Byte-level vocabularies map these bytes to the same code points, and the rest to U+0100 onwards.
_VISIBLE_BYTES = frozenset(
    [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
)
_BYTE_TO_UNICODE = {
    byte: 0x100 + n for n, byte in enumerate(sorted(set(range(256)) - _VISIBLE_BYTES))
}
_UNICODE_TO_BYTE = {code_point: byte for byte, code_point in _BYTE_TO_UNICODE.items()}

_PRETOKEN_CACHE_SIZE = 1 << 19


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return `doc_id`, `n_bytes`, `n_tokens` and `n_whole_tokens` (tokens counted without merging).

    `tokenizer_file` is a byte-level BPE tokenizer in the JSON format of the `tokenizers` library.
    Counts match that library's with `add_special_tokens=False`. A special token that appears in
    the text counts as one token.

    Each input row produces one output row, including duplicates and rows with a null id. Null or
    empty texts have no tokens, long texts are not truncated, and other columns are ignored.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    special_token_pattern = _build_special_token_pattern(json.loads(definition))
    whole_tokens = pa.array(find_whole_tokens(definition), pa.large_binary())

    def count_batch(batch: pa.RecordBatch) -> Columns:
        segments = pc.split_pattern_regex(batch["text"], special_token_pattern)
        pretokens, offsets = split_pretokens(segments.values)
        offsets = offsets[segments.offsets.to_numpy()]
        is_whole = pc.is_in(pretokens, whole_tokens).to_numpy(zero_copy_only=False)
        unmatched = pretokens.filter(~is_whole).dictionary_encode()
        bpe_counts = np.fromiter(
            map(_make_token_counter(definition), unmatched.dictionary.to_pylist()),
            np.int64,
        )
        counts = np.ones(len(pretokens), np.int64)
        counts[~is_whole] = bpe_counts[unmatched.indices.to_numpy()]
        return {
            "doc_id": batch["doc_id"],
            "n_bytes": pc.binary_length(batch["text"]),
            "n_tokens": sum_segments(counts, offsets)
            + segments.value_lengths().to_numpy()
            - 1,
            "n_whole_tokens": sum_segments(is_whole, offsets),
        }

    schema = "doc_id long, n_bytes long, n_tokens long, n_whole_tokens long"
    return map_batches(docs.select(doc_id(), sanitized_text()), count_batch, schema)


def find_whole_tokens(definition: str) -> list[bytes]:
    """Return the vocabulary entries that encode to exactly one token on their own."""
    tokenizer = Tokenizer.from_str(definition)
    model = tokenizer.model
    added_tokens = {
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    }
    return [
        entry.translate(_UNICODE_TO_BYTE).encode("latin-1")
        for entry in sorted(tokenizer.get_vocab().keys() - added_tokens)
        if len(model.tokenize(entry)) == 1
    ]


@lru_cache(maxsize=1)
def _make_token_counter(definition: str) -> Callable[[bytes], int]:
    model = Tokenizer.from_str(definition).model

    @lru_cache(_PRETOKEN_CACHE_SIZE)
    def count_bpe_tokens(pretoken: bytes) -> int:
        return len(
            model.tokenize(pretoken.decode("latin-1").translate(_BYTE_TO_UNICODE))
        )

    return count_bpe_tokens


def _build_special_token_pattern(config: dict) -> str:
    """Build a regex for the added tokens. Raise ValueError for unsupported tokenizer settings."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    if (
        config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or config["model"].get("dropout")
        or any(
            token["single_word"] or token["lstrip"] or token["rstrip"]
            for token in added_tokens
        )
    ):
        raise ValueError(
            "expected a byte-level BPE with the usual split pattern and no normalizer"
        )
    longest_first = sorted(
        (token["content"] for token in added_tokens), key=len, reverse=True
    )
    return "|".join(map(re.escape, longest_first)) or r"[^\s\S]"
