"""Tests for running a corpus query by name from the command line."""

from __future__ import annotations

import pyarrow.parquet as pq

from tallyhouse.catalog import get_area_queries
from tallyhouse.llm.__main__ import main
from tests.llm.corpora import write_corpus_dir


def test_runs_query_and_writes_output(spark, tmp_path):
    data_dir = write_corpus_dir(spark, tmp_path, [(1, "Hello world")])
    main(["token_counts", data_dir, str(tmp_path / "counts")])
    assert pq.read_table(tmp_path / "counts")["n_tokens"].to_pylist() == [2]
