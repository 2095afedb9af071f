"""Tokenizer vocabulary files used by the queries and the pipeline."""

from __future__ import annotations

import os

COUNTING_VOCABULARY = "byte_bpe_50k.json"
ENCODING_VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to `name` in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
