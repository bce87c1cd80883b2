"""Run NumPy and Arrow code on size-bounded batches inside Spark tasks."""

import io
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path
from uuid import uuid4
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

import tillroll
from tillroll.scaling.scratch import get_application_folder
from tillroll.storage import Storage

# Intermediate arrays are a few dozen times the text size; at this limit they still fit in CPU cache.
SLICE_BYTES = 1 << 18

# Lower Spark's 64 MiB default, since a worker holds several copies of each batch and its result.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 1 << 22

_shipped_app_ids: set[str] = set()


def batch_column(
    func: Callable[..., pa.Array],
    return_type: str,
    text: Column | str,
    *other_cols: Column | str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to slices of ``text`` and ``other_cols`` using an Arrow UDF.

    Each slice holds about ``slice_bytes`` of text, but a single long value can exceed that limit.
    """

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        sizes = pc.binary_length(columns[0]).fill_null(0).to_numpy()
        slices = slice_by_size(sizes, slice_bytes)
        return pa.concat_arrays(
            [func(*(col[row_slice] for col in columns)) for row_slice in slices]
        )

    _prepare_session(SparkSession.active())
    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for downstream filters.
    return arrow_udf(apply_in_slices, return_type).asNondeterministic()(
        text, *other_cols
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Call ``mapInArrow`` after configuring the session and shipping this package to executors."""
    _prepare_session(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame,
    group_col: str,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, sorted by the integer column ``group_col``.

    Intended for many small groups, where per-group call overhead would dominate. The caller must
    bound the group size.
    """

    def apply_to_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for input_batch in filter(len, batches):
            batch = pa.concat_batches([*pending, input_batch])
            last_group_start = group_boundaries(batch[group_col].to_numpy())[-2]
            if last_group_start:
                yield func(batch[:last_group_start])
            pending = [batch[last_group_start:]]
        yield from map(func, pending)

    return map_partitions(
        df.repartition(group_col).sortWithinPartitions(group_col),
        apply_to_groups,
        schema,
    )


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split items into consecutive slices, each smaller than ``limit`` excluding its last item."""
    boundaries = group_boundaries((np.cumsum(sizes) - sizes) // limit)
    return [slice(start, end) for start, end in pairwise(boundaries.tolist())]


def group_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    return np.flatnonzero(
        np.r_[True, values[1:] != values[:-1], True][: len(values) + 1]
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to cumulative offsets, starting at 0 and ending at the total size."""
    return np.r_[0, np.cumsum(sizes, dtype=np.int64)]


def record(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from the raw bytes of ``values``, split at the given element offsets."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and value offsets of a string or binary array, which must have no nulls."""
    binary = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[binary.offset :][
        : len(binary) + 1
    ]
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _prepare_session(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already set, and ship the package once per application."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    if spark.sparkContext.applicationId not in _shipped_app_ids:
        _ship_package(spark)
        _shipped_app_ids.add(spark.sparkContext.applicationId)


def _ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors so it does not need to be installed on them."""
    package_dir = Path(tillroll.__file__).parent
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{get_application_folder(spark)}/tillroll-{uuid4().hex}.zip"
    Storage(spark).write_bytes(path, buffer.getvalue())
    spark.sparkContext.addPyFile(Storage(spark).uri(path))
