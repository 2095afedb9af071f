"""Byte-level BPE tokenizer with transducer-based encoding and streaming decoding."""

from __future__ import annotations

from base64 import b64decode
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyhouse.llm.batches import (
    Columns,
    pack_binaries,
    flatten_bytes,
    unpack_binaries,
    map_batches,
)
from tallyhouse.llm.corpus import doc_id, sanitized_text
from tallyhouse.llm.pretokens import split_pretokens
from tallyhouse.llm.transducer import MergeTransducer, decode_utf8

_IDS_PER_CHUNK = 4_096


class Codec:
    """BPE encoder and decoder built from a rank file with one base64 token and its id per line."""

    def __init__(self, rank_file: bytes):
        entries = (line.split() for line in rank_file.splitlines() if line)
        self.ranks = {b64decode(token): int(rank) for token, rank in entries}
        self.size = max(self.ranks.values()) + 1
        self.transducer = MergeTransducer(self.ranks)
        tokens_by_id = {rank: token for token, rank in self.ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_id.get, range(self.size + 1)), pa.large_binary()
        )
        self._spellings = self._tokens.fill_null("\N{REPLACEMENT CHARACTER}".encode())
        self._own_ids = pack_binaries(
            np.arange(self.size, dtype=np.intc), np.arange(self.size + 1)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts into a flat array of token ids and per-text offsets.

        A pre-token found in the rank file maps directly to its id, regardless of the merge rules.
        """
        pretokens, text_offsets = split_pretokens(texts)
        dict_encoded = pretokens.dictionary_encode()
        vocab_ids = (
            pc.index_in(dict_encoded.dictionary, self._tokens).fill_null(-1).to_numpy()
        )
        merged = self.transducer.encode(dict_encoded.dictionary.filter(vocab_ids < 0))
        lookup_indices = np.where(
            vocab_ids < 0, self.size - 1 + np.cumsum(vocab_ids < 0), vocab_ids
        )
        packed = pa.concat_arrays([self._own_ids, merged]).take(
            lookup_indices[dict_encoded.indices.to_numpy()]
        )
        ids, pretoken_offsets = unpack_binaries(packed, np.intc)
        return ids, pretoken_offsets[text_offsets]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode each segment of `ids`, delimited by `offsets`, into a string."""
        data, byte_offsets = self._bytes_of(ids)

        def iter_chunks(first: int, end: int) -> Iterator[bytes]:
            for start in range(first, end, _IDS_PER_CHUNK):
                yield data[
                    byte_offsets[start] : byte_offsets[min(start + _IDS_PER_CHUNK, end)]
                ].tobytes()

        return [
            "".join(decode_utf8(iter_chunks(*segment)))
            for segment in zip(offsets[:-1], offsets[1:])
        ]

    def decode_stream(self, chunks: Iterable[Sequence[int]]) -> Iterator[str]:
        """Decode ids incrementally, buffering characters split across chunks until complete."""
        return decode_utf8(
            self._bytes_of(np.asarray(ids, np.int64))[0].tobytes() for ids in chunks
        )

    def _bytes_of(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        is_known = (ids >= 0) & (ids < self.size)
        return flatten_bytes(self._spellings.take(np.where(is_known, ids, self.size)))


@lru_cache(maxsize=1)
def codec_of(rank_file: bytes) -> Codec:
    """Return a codec cached per process, so tasks reuse previously built transducer arcs."""
    return Codec(rank_file)


def encode(docs: DataFrame, rank_path: str, *, round_trip: bool = False) -> DataFrame:
    """Tokenize documents into `doc_id` and `token_ids`, matching tiktoken for ordinary text.

    With `round_trip`, also decode the ids into a `decoded` column in the same pass.

    Returns one row per input row, including duplicates and rows with a null id. Null or empty text
    yields no ids. Long text is encoded in linear time without truncation. Other columns are ignored.
    """
    rank_file = Path(rank_path).read_bytes()

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        codec = codec_of(rank_file)
        ids, offsets = codec.encode(batch["text"])
        columns = {
            "doc_id": batch["doc_id"],
            "token_ids": pa.ListArray.from_arrays(offsets, ids),
        }
        return (
            {**columns, "decoded": codec.decode(ids, offsets)}
            if round_trip
            else columns
        )

    schema = "doc_id long, token_ids array<int>" + (
        ", decoded string" if round_trip else ""
    )
    return map_batches(docs.select(doc_id(), sanitized_text()), encode_batch, schema)


def decode(encoded: DataFrame, rank_path: str) -> DataFrame:
    """Decode each row of `doc_id` and `token_ids` into `doc_id` and `text`.

    Null lists are treated as empty. Null or unknown token ids and invalid UTF-8 become U+FFFD.
    """
    rank_file = Path(rank_path).read_bytes()

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        id_lists = batch["token_ids"]
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        offsets = id_lists.offsets.to_numpy()
        texts = codec_of(rank_file).decode(ids, offsets - offsets[0])
        return {"doc_id": batch["doc_id"], "text": texts}

    return map_batches(
        encoded.select(doc_id(), "token_ids"), decode_batch, "doc_id long, text string"
    )
