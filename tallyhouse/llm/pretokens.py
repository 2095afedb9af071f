"""Vectorized pre-tokenization: split a batch of texts into the units for byte-level BPE merges."""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
import pyarrow as pa
from tokenizers import Regex, normalizers

from tallyhouse.llm.batches import pack_binaries, flatten_bytes

# The split pattern of the supported vocabularies; `split_pretokens` returns exactly its matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


def split_pretokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat binary array of all pre-tokens and each text's offsets into that array."""
    data, text_offsets = flatten_bytes(texts)
    code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
    byte_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    is_text_start = np.zeros(len(code_points) + 1, bool)
    is_text_start[np.searchsorted(byte_offsets, text_offsets)] = True

    is_boundary = _find_run_starts(code_points, is_text_start)
    _split_contractions(code_points, is_text_start, is_boundary)
    pretoken_offsets = byte_offsets[np.flatnonzero(is_boundary)]
    return pack_binaries(data, pretoken_offsets), np.searchsorted(
        pretoken_offsets, text_offsets
    )


def _find_run_starts(code_points: np.ndarray, is_text_start: np.ndarray) -> np.ndarray:
    """Return a mask of the positions where a text starts or the character class changes.

    A whitespace character followed by non-whitespace becomes its own pre-token, unless it is a
    space, which prefixes the next pre-token instead.
    """
    classes = _character_classes().take(code_points)
    is_space = classes == _SPACE
    is_last_space = is_space[:-1] & ~is_space[1:] & ~is_text_start[1:-1]
    is_boundary = is_text_start.copy()
    is_boundary[1:-1] |= (classes[1:] != classes[:-1]) & ~(
        is_last_space & (code_points[:-1] == ord(" "))
    )
    is_boundary[:-2] |= is_last_space
    return is_boundary


def _split_contractions(
    code_points: np.ndarray, is_text_start: np.ndarray, is_boundary: np.ndarray
) -> None:
    apostrophes = np.flatnonzero((code_points == ord("'")) & is_boundary[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_start[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_boundary[matches + 1] = False
        is_boundary[matches + 1 + len(suffix)] = True


@cache
def _character_classes() -> np.ndarray:
    """Classify every code point using the Unicode version of `tokenizers`, not Python's."""
    code_points = np.r_[0:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    all_chars = str(code_points, "utf-32-le")
    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}"),
        (_NUMBER, r"\p{N}"),
        (_SPACE, r"\s"),
    ):
        matched_chars = normalizers.Replace(Regex(f"[^{pattern}]+"), "").normalize_str(
            all_chars
        )
        classes[np.frombuffer(matched_chars.encode("utf-32-le"), "<u4")] = char_class
    return classes
