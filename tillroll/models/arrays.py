"""Helpers for converting Arrow batches to NumPy matrices inside tasks and for fitting models."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def split_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Split each batch evenly into slices of at most ``max_rows`` rows, to limit matrix size."""
    for batch in batches:
        boundaries = np.linspace(0, len(batch), -(-len(batch) // max_rows) + 1).astype(
            int
        )
        for start, end in zip(boundaries, boundaries[1:]):
            yield batch.slice(start, end - start)


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Flatten a list column, returning each element's row index and the elements."""
    return (
        np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()),
        lists.flatten(),
    )


def multi_hot_encode(lists: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return a 0/1 matrix indicating which ``vocabulary`` values each list contains."""
    rows, values = flatten_lists(lists)
    col_indices = pc.index_in(values, vocabulary).fill_null(-1).to_numpy()
    matrix = np.zeros((len(lists), len(vocabulary)), np.float32)
    matrix[rows[col_indices >= 0], col_indices[col_indices >= 0]] = 1
    return matrix


def symmetric_pseudoinverse(matrix: np.ndarray) -> np.ndarray:
    """Compute a generalized inverse for normal equations, which may be singular.

    The matrix is rescaled first so that a rare feature is not mistaken for rounding error. Using an
    eigendecomposition also avoids ``numpy.linalg.solve``, which deadlocks with some OpenBLAS builds
    in a process that has forked, such as one that started Spark.
    """
    scale = np.sqrt(np.diag(matrix).clip(1))
    scales = np.outer(scale, scale)
    return np.linalg.pinv(matrix / scales, rcond=1e-11, hermitian=True) / scales
