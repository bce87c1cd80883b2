"""Square matrices stored as DataFrames and processed in tiles, so no process holds a full matrix.

Each record is one row of a tile: ``down`` and ``across`` are the tile's row and column indices,
``line`` is the row index within the tile, and ``cells`` holds the values.
"""

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, sequence

from tillroll.models.arrays import symmetric_pseudoinverse
from tillroll.scaling.scratch import materialize

TILE_SCHEMA = "down int, across int, line int, cells array<double>"


def explode_range(count: int) -> Column:
    """Explode each row into one row per integer in ``range(count)``."""
    return explode(sequence(lit(0), lit(count - 1)))


def tile_to_rows(key: tuple[pa.Scalar, ...], tile: np.ndarray) -> pa.Table:
    """Convert a tile to rows, taking its coordinates from the first two elements of ``key``."""
    tile_row, tile_col = (pa.repeat(index, len(tile)) for index in key[:2])
    offsets = np.arange(len(tile), dtype=np.int32)
    return pa.table(
        {"down": tile_row, "across": tile_col, "line": offsets, "cells": list(tile)}
    )


def invert_matrix(matrix: DataFrame, tiles_per_side: int) -> DataFrame:
    """Invert a tiled positive definite matrix by block Gauss-Jordan elimination."""
    for pivot in range(tiles_per_side):
        matrix = _eliminate_pivot(materialize(matrix), pivot, tiles_per_side)
    return matrix


def _eliminate_pivot(matrix: DataFrame, pivot: int, tiles_per_side: int) -> DataFrame:
    def normalize(
        tile_col: int, tile: np.ndarray, pivot_tile: np.ndarray
    ) -> np.ndarray:
        pivot_inverse = symmetric_pseudoinverse(pivot_tile)
        return pivot_inverse if tile_col == pivot else pivot_inverse @ tile

    def eliminate(
        tile_col: int,
        tile: np.ndarray,
        multiplier: np.ndarray,
        pivot_row_tile: np.ndarray,
    ) -> np.ndarray:
        return (0 if tile_col == pivot else tile) - multiplier @ pivot_row_tile

    in_pivot_row = col("down") == pivot
    pivot_col = matrix.filter(col("across") == pivot).withColumn(
        "across", explode_range(tiles_per_side)
    )
    pivot_row = materialize(
        _apply_per_tile(
            normalize, matrix.filter(in_pivot_row), pivot_col.filter(in_pivot_row)
        )
    )
    operands = (
        matrix,
        pivot_col,
        pivot_row.withColumn("down", explode_range(tiles_per_side)),
    )
    return pivot_row.union(
        _apply_per_tile(eliminate, *(df.filter(~in_pivot_row) for df in operands))
    )


def _apply_per_tile(func: Callable[..., np.ndarray], *matrices: DataFrame) -> DataFrame:
    """Call ``func`` at each tile position with its column index and the tile from each matrix."""
    operand_ids = range(len(matrices))

    def compute_tile(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        tables = (
            rows.filter(pc.equal(rows["role"], i)).sort_by("line") for i in operand_ids
        )
        operands = (np.stack(table["cells"].to_numpy()) for table in tables)
        return tile_to_rows(key, func(key[1].as_py(), *operands))

    tagged = (matrix.withColumn("role", lit(i)) for i, matrix in enumerate(matrices))
    combined = reduce(DataFrame.unionByName, tagged)
    return combined.groupBy("down", "across").applyInArrow(compute_tile, TILE_SCHEMA)
