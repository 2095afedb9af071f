"""Tests for pre-tokenization, token counting, encoding and decoding against reference libraries."""

from __future__ import annotations

import codecs
import hashlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tallyhouse.llm import bpe, queries
from tallyhouse.llm.pretokens import SPLIT_PATTERN, split_pretokens
from tallyhouse.llm.token_counts import count_tokens, find_whole_tokens
from tallyhouse.llm.transducer import MergeTransducer, decode_utf8
from tallyhouse.llm.vocabularies import (
    COUNTING_VOCABULARY,
    ENCODING_VOCABULARY,
    vocabulary_path,
)
from tallyhouse.sources.workspace import create_small_dataframe
from tests.llm.corpora import EDGE_CASE_ROWS, corpus, write_corpus_dir
from tests.support import assert_rows

EDGE_CASE_TEXTS = [
    "it's we'll 'd I'VE ''s 's\n's x'sre'",
    "a  b   \n c\t\td 　e  ",
    "<|endoftext|>",
    "one <|endoftext|><|endoftext|> two<|endoftext",
    "1234567 ١٢٣ ½ 3.14",
    "a" * 5_000 + " " + "-" * 777 + " " * 300,
    "漢字かな交じり文" * 200,
    "\U00016ea0\U000323b0x",
]
FRAGMENTS = st.sampled_from([*"'strevmld  \n\t \x1c1.é漢🙂", "'re", "'ll", "  "])
UTF8_BOUNDARY_BYTES = st.sampled_from(b"a\x80\x9f\xa0\xbf\xc2\xe0\xe2\xed\xf0\xf4\xff")
HYPOTHESIS_SETTINGS = settings(max_examples=300, deadline=None, database=None)


@pytest.fixture(scope="module")
def rank_path() -> str:
    return vocabulary_path(ENCODING_VOCABULARY)


@pytest.fixture(scope="module")
def codec(rank_path) -> bpe.Codec:
    return bpe.codec_of(Path(rank_path).read_bytes())


def make_tiktoken_encoding(
    ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def rows(shop_dirs) -> list[tuple]:
    texts = pq.read_table(shop_dirs / "sf0.001/documents.parquet")["text"].to_pylist()
    return [
        *enumerate([*EDGE_CASE_TEXTS, *texts]),
        *(row[:2] for row in EDGE_CASE_ROWS),
    ]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory, rows) -> str:
    return write_corpus_dir(spark, tmp_path_factory.mktemp("tokens"), rows)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@HYPOTHESIS_SETTINGS
@given(st.lists(st.lists(FRAGMENTS).map("".join), min_size=1))
def test_pretokens_match_reference_regex(texts):
    pretokens, offsets = split_pretokens(pa.array(["not this one", *texts])[1:])
    actual = [
        pretokens[start:end].to_pylist() for start, end in zip(offsets, offsets[1:])
    ]
    assert actual == [
        [m.encode() for m in regex.findall(SPLIT_PATTERN, text)] for text in texts
    ]


def test_token_counts_match_tokenizers_library(spark, data_dir, rows):
    tokenizer = Tokenizer.from_file(vocabulary_path(COUNTING_VOCABULARY))
    counts = [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for _, text in rows
    ]
    expected = [
        (doc_id, len((t or "").encode()), n, n > 512)
        for (doc_id, t), n in zip(rows, counts)
    ]
    assert_rows(queries.token_counts(spark, data_dir).drop("n_whole_tokens"), expected)


def test_vocabulary_entry_unreachable_by_merges_is_not_a_single_token(spark, tmp_path):
    vocabulary = {
        token: n for n, token in enumerate(["a", "b", "c", "bc", "ab", "abc"])
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")]))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.save(path := str(tmp_path / "tokenizer.json"))
    assert find_whole_tokens(tokenizer.to_str()) == [b"a", b"ab", b"b", b"bc", b"c"]
    counts = count_tokens(corpus(spark, [(1, "abc"), (2, "ab")]), path)
    assert_rows(counts, [(1, 3, 2, 0), (2, 2, 1, 1)])


def test_rejects_unsupported_pre_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(corpus(spark, []), vocabulary_path("word_bpe_49k.json"))


def test_token_ids_match_tiktoken_and_decode_to_original_text(
    spark, data_dir, rows, codec
):
    encode = make_tiktoken_encoding(codec.ranks).encode_ordinary
    encoded = ((doc_id, text or "", encode(text or "")) for doc_id, text in rows)
    expected = [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for doc_id, text, ids in encoded
    ]
    assert_rows(queries.token_round_trips(spark, data_dir), expected)


def test_encode_decode_round_trip(spark, rank_path):
    decoded = bpe.decode(
        bpe.encode(corpus(spark, EDGE_CASE_ROWS), rank_path), rank_path
    )
    assert_rows(decoded, [(row[0], row[1] or "") for row in EDGE_CASE_ROWS])


def test_invalid_ids_and_partial_utf8_decode_to_replacement_characters(
    spark, rank_path, codec
):
    a_id = codec.ranks[b"a"]
    lead_byte_id = codec.ranks[b"\xc3"]
    token_rows = [
        (1, None),
        (2, []),
        (3, [a_id, None, -5, 10**6, a_id]),
        (4, [lead_byte_id, a_id, lead_byte_id]),
    ]
    decoded = bpe.decode(
        create_small_dataframe(spark, token_rows, "doc_id long, token_ids array<int>"),
        rank_path,
    )
    assert_rows(decoded, [(1, ""), (2, ""), (3, "a���a"), (4, "�a�")])


def test_empty_input_returns_no_rows(spark, tmp_path):
    empty_corpus_dir = write_corpus_dir(spark, tmp_path, [])
    assert_rows(queries.token_counts(spark, empty_corpus_dir), [])
    assert_rows(queries.token_round_trips(spark, empty_corpus_dir), [])


@HYPOTHESIS_SETTINGS
@given(
    st.lists(st.text("abc", min_size=2, max_size=4), unique=True),
    st.text("abc", min_size=5),
)
def test_transducer_matches_tiktoken_for_arbitrary_ranks(tokens, text):
    vocabulary = [*(bytes([byte]) for byte in range(256)), *map(str.encode, tokens)]
    ranks = {token: rank for rank, token in enumerate(vocabulary)}
    expected = make_tiktoken_encoding(ranks, ".+").encode_ordinary(text)
    [packed] = MergeTransducer(ranks).encode(pa.array([text])).to_pylist()
    assert list(np.frombuffer(packed, np.intc)) == expected


@pytest.mark.parametrize("unit", ["a", "-", " ", "ab", "inter", "漢字", "0123456789"])
def test_transducer_lookahead_is_bounded(codec, unit):
    state = b""
    for byte in (unit * 2_000).encode():
        _, state = codec.transducer.determinise(state, byte)
        assert len(state) <= 100


@HYPOTHESIS_SETTINGS
@given(st.lists(st.lists(UTF8_BOUNDARY_BYTES).map(bytes)))
def test_utf8_decoding_is_independent_of_chunk_boundaries(chunks):
    assert "".join(decode_utf8(chunks)) == codecs.decode(
        b"".join(chunks), errors="replace"
    )


def test_stream_decoder_emits_character_on_its_last_token(codec):
    ids = [[codec.ranks[bytes([byte])]] for byte in "a🙂é".encode()]
    assert list(codec.decode_stream(ids)) == ["a", "", "", "", "🙂", "", "é"]
    assert codec.decode(np.ravel(ids * 1_000), np.array([0, 7_000])) == ["a🙂é" * 1_000]
