"""Running numpy and Arrow code in tasks, on batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources.workspace import distribute_library

Columns = Mapping[str, Any]

MAX_BATCH_BYTES = 2 << 20


def map_partitions(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Turn the batches of each partition into columns of `schema`.

    A batch is never empty, and holds at most `BATCH_BYTES` or else a single row.
    """
    distribute_library(rows.sparkSession)
    struct = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in function(
            part for batch in batches for part in _split_oversized_batch(batch)
        ):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return rows.mapInArrow(run, struct)


def map_batches(
    rows: DataFrame, function: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """`map_partitions` for a function that carries nothing from batch to batch."""
    return map_partitions(rows, lambda batches: map(function, batches), schema)


def _split_oversized_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    if batch.num_rows > 1 and batch.nbytes > MAX_BATCH_BYTES:
        half = batch.num_rows // 2
        yield from _split_oversized_batch(batch.slice(0, half))
        yield from _split_oversized_batch(batch.slice(half))
    elif batch.num_rows:
        yield batch


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Strings or binaries as their joined bytes and the bounds between them, without a copy."""
    wide = values.cast(pa.large_binary())
    _, offsets, data = wide.buffers()
    bounds = np.frombuffer(offsets, np.int64)[wide.offset : wide.offset + len(wide) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def unpack_binaries(
    values: pa.Array, dtype: np.dtype | str
) -> tuple[np.ndarray, np.ndarray]:
    """The inverse of `as_binaries`."""
    data, bounds = flatten_bytes(values)
    return data.view(dtype), bounds // np.dtype(dtype).itemsize


def pack_binaries(numbers: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The runs of `numbers` between `bounds`, each packed into one binary value."""
    offsets = bounds.astype(np.int64) * numbers.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(numbers)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_in_segments(lengths: np.ndarray) -> np.ndarray:
    """0, 1, 2, ... anew for every run."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], lengths)


def sum_segments(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each run of `values` along the first axis; 0 for an empty run."""
    sums = np.zeros(
        (len(bounds) - 1, *values.shape[1:]), np.result_type(values, np.int64)
    )
    filled = np.flatnonzero(np.diff(bounds))
    if len(filled):
        sums[filled] = np.add.reduceat(values, bounds[filled], dtype=sums.dtype)
    return sums
