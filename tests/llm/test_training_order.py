"""Tests that shards contain each token exactly once, ordered only by the documents and key."""

from __future__ import annotations

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.bpe import codec_of
from tallyhouse.llm.feistel import permute
from tallyhouse.llm.training_order import read_sequences, write_training_order
from tallyhouse.llm.vocabularies import ENCODING_VOCABULARY, vocabulary_path
from tests.llm.corpora import EDGE_CASE_ROWS, corpus, write_corpus_dir, generate_text

ROWS = [*((n, generate_text(n, 5 * n)) for n in range(30)), *EDGE_CASE_ROWS]
SMALL_SHARD_OPTIONS = {"sequence_length": 128, "sequences_per_shard": 200}


@pytest.fixture(scope="module")
def rank_path() -> str:
    return vocabulary_path(ENCODING_VOCABULARY)


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory, rank_path) -> tuple[Path, pa.Table]:
    shard_dir = tmp_path_factory.mktemp("shards")
    index_df = write_training_order(
        corpus(spark, ROWS), rank_path, str(shard_dir), **SMALL_SHARD_OPTIONS
    )
    return shard_dir, index_df.toArrow().sort_by("slot")


def read_shard_bytes(shard_dir: Path) -> dict[str, bytes]:
    return {path.name: path.read_bytes() for path in shard_dir.glob("*.bin")}


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 17, 256, 257, 10_000])
def test_permutation_is_bijective(size):
    assert sorted(permute(np.arange(size), size, "key")) == list(range(size))


def test_permutation_is_pseudorandom_and_key_dependent():
    indices = np.arange(10_000)
    perm_a = permute(indices, 10_000, "one")
    perm_b = permute(indices, 10_000, "other")
    assert (
        np.abs(
            np.corrcoef([indices, perm_a, perm_b, np.roll(perm_a, 1)]) - np.eye(4)
        ).max()
        < 0.05
    )
    assert permute(indices[77:78], 10_000, "one") == perm_a[77]
    assert 0 <= permute(np.array([2**62]), 2**62 + 1, "one")[0] <= 2**62


def test_sequences_in_stream_order_decode_to_input_documents(written, rank_path):
    shard_dir, index = written
    codec = codec_of(Path(rank_path).read_bytes())
    sequences = list(read_sequences(shard_dir.as_uri()))
    order = np.argsort(index["sequence"])
    lengths = index["n_tokens"].to_numpy()
    assert list(order) != sorted(order)
    stream = np.concatenate([sequences[slot][: lengths[slot]] for slot in order])
    *documents, remainder = np.split(stream, np.flatnonzero(stream == codec.size) + 1)
    texts = ["".join(codec.decode_stream([tokens[:-1]])) for tokens in documents]
    doc_ids = sorted(
        (row[0] for row in ROWS), key=lambda doc_id: (doc_id is None, doc_id)
    )
    assert not len(remainder)
    assert sorted(zip(map(str, doc_ids), texts)) == sorted(
        (str(r[0]), r[1] or "") for r in ROWS
    )
    assert set(sequences[order[-1]][lengths[order[-1]] - 1 :]) == {codec.size}

    token_to_doc = np.repeat(
        np.arange(len(doc_ids)), [len(tokens) for tokens in documents]
    )
    expected = [
        [doc_ids[n] for n in np.unique(token_to_doc[offset:][:128])]
        for offset in range(0, len(token_to_doc), 128)
    ]
    assert index["doc_ids"].take(order).to_pylist() == expected


def test_index_offsets_and_checksums_match_shards(written):
    shard_dir, index = written
    shards = read_shard_bytes(shard_dir)
    assert index["slot"].to_pylist() == list(range(len(index))) and len(shards) > 3
    for row in index.to_pylist():
        assert (
            zlib.crc32(shards[row["shard"]][row["byte_offset"] :][:256]) == row["crc32"]
        )


@pytest.mark.parametrize("slot", [1, 199, 200, 431, 10**6])
def test_reading_resumes_at_any_slot(written, slot):
    all_sequences, resumed = (
        list(read_sequences(written[0].as_uri(), start)) for start in (0, slot)
    )
    assert np.array_equal(resumed, all_sequences[slot:])


def test_shards_are_independent_of_input_order_and_partitioning(
    at_scale, tmp_path, written, rank_path
):
    docs_df = corpus(at_scale, ROWS[::-1]).coalesce(1)
    write_training_order(
        docs_df, rank_path, str(tmp_path), passes=1, **SMALL_SHARD_OPTIONS
    )
    assert read_shard_bytes(tmp_path) == read_shard_bytes(written[0])


def test_existing_shards_are_not_overwritten(spark, written, rank_path):
    with pytest.raises(FileExistsError):
        write_training_order(corpus(spark, ROWS), rank_path, str(written[0]))


def test_empty_input_writes_no_shards(spark, tmp_path):
    output_dir = tmp_path / "out"
    assert queries.training_shards(
        spark, write_corpus_dir(spark, tmp_path, []), str(output_dir)
    ).isEmpty()
    assert list(read_sequences(output_dir.as_uri())) == []
