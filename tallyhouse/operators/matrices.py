"""Invert a matrix of any size using Gauss-Jordan elimination on square blocks.

Only non-empty blocks are stored, a task holds at most four of them, and each diagonal block
requires one shuffle. There is no pivoting between blocks, which suits diagonally dominant matrices,
such as those of an absorbing Markov chain.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, posexplode

from tallyhouse.sources.workspace import materialize, distribute_library

BLOCK_SIDE = 512

_BLOCK_SCHEMA = "i long, j long, values array<double>"


def invert_matrix(entries: DataFrame, size: int) -> DataFrame:
    """Invert a matrix in coordinate (COO) format and return the non-zero entries of the inverse.

    Input and output both have `row`, `column` and `value` columns. Duplicate input entries are
    summed. Row and column indices range from 0 to `size` - 1.
    """
    distribute_library(entries.sparkSession)
    side = min(size, BLOCK_SIDE)
    n_blocks = -(-size // side)
    indexed_entries = entries.selectExpr(
        "*", f"row DIV {side} AS i", f"column DIV {side} AS j"
    )
    blocks = _apply_per_block(indexed_entries, partial(_assemble_block, size, side))
    for pivot in range(n_blocks):
        operands = _replicate_pivot_blocks(blocks, pivot, n_blocks)
        blocks = materialize(
            _apply_per_block(operands, partial(_eliminate_block, pivot, side))
        )
    index_exprs = (
        f"i * {side} + at DIV {side} AS row",
        f"j * {side} + at % {side} AS column",
    )
    return (
        blocks.select("i", "j", posexplode("values").alias("at", "value"))
        .where("value != 0")
        .selectExpr(*index_exprs, "value")
        .where(col("row") < size)
    )


def _apply_per_block(rows: DataFrame, block_fn) -> DataFrame:
    def compute_block(key, group):
        block = block_fn(*key, group)
        records = [] if block is None else [(*key, block.ravel())]
        return pd.DataFrame(records, columns=["i", "j", "values"])

    return rows.groupBy("i", "j").applyInPandas(compute_block, _BLOCK_SCHEMA)


def _assemble_block(
    size: int, side: int, i: int, j: int, entries: pd.DataFrame
) -> np.ndarray:
    """Build a dense block from its entries, padding the last diagonal block with the identity."""
    block = np.diag((i == j) & (i * side + np.arange(side) >= size)).astype(float)
    np.add.at(
        block, (entries["row"] % side, entries["column"] % side), entries["value"]
    )
    return block


def _replicate_pivot_blocks(blocks: DataFrame, pivot: int, n_blocks: int) -> DataFrame:
    """Replicate pivot-row blocks down their columns and pivot-column blocks across their rows."""
    rows = blocks.selectExpr("i AS from_i", "j AS from_j", "values")
    for axis in "ij":
        targets = f"IF(from_{axis} = {pivot}, sequence(0L, {n_blocks - 1}), array(from_{axis}))"
        rows = rows.withColumn(axis, explode(expr(targets)))
    return rows


def _eliminate_block(
    pivot: int, side: int, i: int, j: int, operands: pd.DataFrame
) -> np.ndarray | None:
    """Return block (i, j) after one elimination step, storing the inverse in the pivot column."""
    coords = zip(operands["from_i"], operands["from_j"])
    blocks = {
        coord: values.reshape(side, side)
        for coord, values in zip(coords, operands["values"])
    }
    if (i, pivot) not in blocks or (pivot, j) not in blocks:
        return blocks.get((i, j))
    scaled = np.linalg.solve(
        blocks[pivot, pivot], np.eye(side) if j == pivot else blocks[pivot, j]
    )
    if i == pivot:
        return scaled
    return (0 if j == pivot else blocks.get((i, j), 0)) - blocks[i, pivot] @ scaled
