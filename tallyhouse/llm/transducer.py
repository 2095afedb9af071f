"""Streaming transducers for BPE encoding (bytes to token ids) and UTF-8 decoding."""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator, Mapping
from functools import lru_cache
from itertools import pairwise
from math import inf
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from tallyhouse.llm.batches import pack_binaries, flatten_bytes, unpack_binaries

# End-of-input sentinel, appended after the last byte.
END = 256

_STATE_CACHE_SIZE = 400_000
_MERGE_CACHE_SIZE = 100_000


class MergeTransducer:
    """Deterministic transducer that encodes bytes as token ids using ranked BPE merges.

    At any token boundary, the prefix and suffix encode independently of each other. A
    nondeterministic transducer can therefore guess where the incomplete token starts. This
    implementation tracks all candidate starts at once and emits the tokens they agree on. The
    candidates depend only on the pending (not yet emitted) bytes, so those bytes are the state. A
    later byte can affect earlier tokens only through a chain of merges of increasing rank, so
    lookahead is bounded by the vocabulary rather than the input length.

    Arcs are determinised lazily and cached in a transition table, which is reset when it exceeds
    the cache size.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = ranks
        self._lengths = {rank: len(token) for token, rank in ranks.items()}
        self._unfinished = {token[:end] for token in ranks for end in range(len(token))}
        self._merged = lru_cache(_MERGE_CACHE_SIZE)(self._merge)
        self._forget()

    def _forget(self) -> None:
        """Reset the sparse transition table, where 0 marks an entry not yet determinised.

        The table has two levels. A state is the offset of a block that maps a symbol's high bits
        to the offset of a second block, which maps the low four bits to an arc index.
        """
        self._table = array("i", [0] * 16)
        self._pending: dict[int, bytes] = {}
        self._states: dict[bytes, int] = {}
        self._targets = array("i", [0])
        self._written, self._written_bounds = array("i"), array("q", [0, 0])

    def encode(self, inputs: pa.Array) -> pa.Array:
        """Encode a batch of byte strings in lockstep, returning token ids as packed C integers."""
        if len(self._pending) > _STATE_CACHE_SIZE:
            self._forget()
        data, input_offsets = flatten_bytes(inputs)
        symbols = np.insert(data.astype(np.int16), input_offsets[1:], END)
        input_offsets = input_offsets + np.arange(len(input_offsets))
        path = np.empty(len(symbols), np.intc)
        positions = input_offsets[:-1]
        states = np.full(len(inputs), self._state(b""))
        while len(positions):
            current = symbols[positions]
            arcs = path[positions] = self._arcs(states, current)
            positions = positions[current != END] + 1
            states = np.take(self._targets, arcs[current != END])
        outputs = pack_binaries(np.array(self._written), np.array(self._written_bounds))
        token_ids, output_offsets = unpack_binaries(outputs.take(path), np.intc)
        return pack_binaries(token_ids, output_offsets[input_offsets])

    def _arcs(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        arcs = np.take(
            self._table, np.take(self._table, states + (symbols >> 4)) + (symbols & 15)
        )
        missing = np.flatnonzero(arcs == 0)
        if len(missing):
            for state, symbol in set(
                zip(states[missing].tolist(), symbols[missing].tolist())
            ):
                self._add_arc(state, symbol)
            arcs[missing] = self._arcs(states[missing], symbols[missing])
        return arcs

    def _new_block(self, length: int) -> int:
        self._table.frombytes(bytes(length * self._table.itemsize))
        return len(self._table) - length

    def _state(self, pending: bytes) -> int:
        if pending not in self._states:
            self._states[pending] = self._new_block((END >> 4) + 1)
            self._pending[self._states[pending]] = pending
        return self._states[pending]

    def _add_arc(self, state: int, symbol: int) -> None:
        emitted_ids, pending = self.determinise(self._pending[state], symbol)
        high, low = divmod(symbol, 16)
        block = self._table[state + high] = self._table[
            state + high
        ] or self._new_block(16)
        self._table[block + low] = len(self._targets)
        self._targets.append(self._state(pending))
        self._written.extend(emitted_ids)
        self._written_bounds.append(len(self._written))

    def determinise(self, pending: bytes, symbol: int) -> tuple[tuple[int, ...], bytes]:
        """Return the token ids that further input cannot change and the bytes still pending."""
        if symbol == END:
            return self._merged(pending), b""
        pending += bytes([symbol])
        if pending in self._unfinished:
            return (), pending
        starts = (
            i for i in range(1, len(pending) + 1) if pending[i:] in self._unfinished
        )
        emitted_ids = commonprefix([self._merged(pending[:i]) for i in starts])
        return emitted_ids, pending[sum(map(self._lengths.get, emitted_ids)) :]

    def _merge(self, pending: bytes) -> tuple[int, ...]:
        """Repeatedly merge the lowest-ranked pair (leftmost on ties) and return the token ids."""
        parts = [pending[i : i + 1] for i in range(len(pending))]
        while len(parts) > 1:
            ranks = [
                self._ranks.get(left + right, inf) for left, right in pairwise(parts)
            ]
            min_rank = min(ranks)
            if min_rank == inf:
                break
            i = ranks.index(min_rank)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return tuple(self._ranks[part] for part in parts)


# Well-formed UTF-8 (Unicode Standard, table 3-7): lead bytes and their required continuation bytes.
_CONTINUATION_BYTES = range(0x80, 0xC0)
_UTF8_SEQUENCES = (
    (range(0xC2, 0xE0), (_CONTINUATION_BYTES,)),
    (range(0xE0, 0xE1), (range(0xA0, 0xC0), _CONTINUATION_BYTES)),
    (range(0xE1, 0xED), (_CONTINUATION_BYTES, _CONTINUATION_BYTES)),
    (range(0xED, 0xEE), (range(0x80, 0xA0), _CONTINUATION_BYTES)),
    (range(0xEE, 0xF0), (_CONTINUATION_BYTES, _CONTINUATION_BYTES)),
    (range(0xF0, 0xF1), (range(0x90, 0xC0), _CONTINUATION_BYTES, _CONTINUATION_BYTES)),
    (
        range(0xF1, 0xF4),
        (_CONTINUATION_BYTES, _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    ),
    (range(0xF4, 0xF5), (range(0x80, 0x90), _CONTINUATION_BYTES, _CONTINUATION_BYTES)),
)
_CONTINUATIONS_BY_LEAD_BYTE = {
    lead: rest for leads, rest in _UTF8_SEQUENCES for lead in leads
}


def decode_utf8(chunks: Iterable[bytes]) -> Iterator[str]:
    """Yield the characters each chunk completes. Malformed or truncated sequences become U+FFFD."""
    pending = b""
    for chunk in chunks:
        data = pending + chunk
        complete_length = len(data) - _incomplete_suffix_length(data)
        pending = data[complete_length:]
        yield data[:complete_length].decode(errors="replace")
    if pending:
        yield "\N{REPLACEMENT CHARACTER}"


def _incomplete_suffix_length(data: bytes) -> int:
    """Return the length of any incomplete trailing UTF-8 sequence, which is at most three bytes."""
    expected, length = (), 0
    for byte in data[-3:]:
        if expected and byte in expected[0]:
            expected, length = expected[1:], length + 1
        else:
            expected = _CONTINUATIONS_BY_LEAD_BYTE.get(byte, ())
            length = 1
    return length if expected else 0
