"""Count product co-occurrences in baskets without exploding baskets into product pair rows.

Each task multiplies its own sparse basket-by-product matrix by its transpose, one chunk of baskets
at a time, and Spark sums the partial counts. Baskets are neither shuffled nor joined. Working on
integer codes in Arrow is about four times faster than exploding the names in the JVM.
"""

import sys
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.schema import PRODUCT_SEPARATOR

# Pickle the helpers below by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Per-task buffer limits for basket text, pair counts and names, independent of input size.
_TEXT_BYTES = 1024 * 1024
_PENDING_BYTES = 8 * 1024 * 1024
_MAX_BUFFERED_NAMES = 65_536


def count_product_pairs(sales: DataFrame, *, with_repeats: bool = False) -> DataFrame:
    """Return the ``basket_count`` for each pair where ``product_a`` <= ``product_b``.

    Rows with equal names hold single-product counts. If ``with_repeats`` is set, each basket is
    weighted by the occurrences of ``product_a`` times the occurrences of ``product_b``.
    """
    schema = "product_a string, product_b string, basket_count long"
    return (
        sales.select("product")
        .mapInArrow(partial(_count_pairs_in_partition, with_repeats), schema)
        .groupBy("product_a", "product_b")
        .agg(F.sum("basket_count").alias("basket_count"))
    )


class _PairCounter:
    """A size-bounded buffer of partial product pair counts that flushes when full."""

    def __init__(self):
        self.names = pa.array([], pa.string())
        self._counts = []
        self._size = 0

    def codes(self, names: pa.Array) -> np.ndarray:
        """Dictionary-encode the names, preserving the codes of names already seen."""
        self.names = pc.unique(pa.concat_arrays([self.names.cast(names.type), names]))
        return pc.index_in(names, self.names).to_numpy()

    def add(self, partial_counts: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Buffer partial counts, and flush if aggregating a full buffer frees too little space."""
        self._counts.append(partial_counts)
        self._size += partial_counts.nbytes
        if self._size >= _PENDING_BYTES:
            self._add_up()
            if self._size >= _PENDING_BYTES // 2:
                yield from self._hand_on()

    def finish(self) -> Iterator[pa.RecordBatch]:
        """Aggregate and flush any remaining counts."""
        if self._size:
            self._add_up()
            yield from self._hand_on()

    def _add_up(self) -> None:
        pairs = pa.Table.from_batches(self._counts).group_by(
            ["a", "b"], use_threads=False
        )
        sums = pairs.aggregate([("count", "sum")]).rename_columns(
            {"count_sum": "count"}
        )
        self._counts, self._size = sums.to_batches(), sums.nbytes

    def _hand_on(self) -> Iterator[pa.RecordBatch]:
        batches, self._counts, self._size = self._counts, [], 0
        for batch in batches:
            columns = [
                self.names.take(batch["a"]),
                self.names.take(batch["b"]),
                batch["count"],
            ]
            yield pa.record_batch(columns, ["product_a", "product_b", "basket_count"])


def _count_pairs_in_partition(
    with_repeats: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counter = _PairCounter()
    for chunk in _coalesce_batches(
        _split_batches_by_size(batches, _TEXT_BYTES), _TEXT_BYTES
    ):
        texts, weights = pc.value_counts(chunk["product"]).flatten()
        names, basket, product, occurrences = _build_sparse_matrix(texts)
        values = occurrences if with_repeats else np.ones_like(occurrences)
        codes = counter.codes(names)[product]
        for counts in _multiply_cells_by_offset(
            basket, codes, values, weights.to_numpy()[basket]
        ):
            yield from counter.add(counts)
        if len(counter.names) >= _MAX_BUFFERED_NAMES:
            yield from counter.finish()
            counter = _PairCounter()
    yield from counter.finish()


def _build_sparse_matrix(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted product names and row-major COO arrays: basket, product and occurrences."""
    lists = pc.split_pattern(texts, PRODUCT_SEPARATOR)
    mask = pc.not_equal(lists.flatten(), "")
    items = lists.flatten().filter(mask)
    baskets = pc.list_parent_indices(lists).filter(mask)
    names = pc.unique(items).sort()
    cells = (
        baskets.to_numpy().astype(np.int64) * len(names)
        + pc.index_in(items, names).to_numpy()
    )
    cells, occurrences = np.unique(cells, return_counts=True)
    return (
        names,
        cells // len(names),
        (cells % len(names)).astype(np.int32),
        occurrences,
    )


def _multiply_cells_by_offset(
    basket: np.ndarray, product: np.ndarray, values: np.ndarray, weights: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield weighted pair counts by multiplying cells of the same basket at offsets 0, 1, 2..."""
    left = right = np.arange(len(basket))
    has_next = np.append(basket[1:] == basket[:-1], False)
    while len(left):
        counts = weights[left] * values[left] * values[right]
        yield pa.record_batch(
            {"a": product[left], "b": product[right], "count": counts}
        )
        can_advance = has_next[right]
        left = left[can_advance]
        right = right[can_advance] + 1


def _split_batches_by_size(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with under ``limit`` bytes of text, excluding the last basket."""
    for batch in batches:
        sizes = pc.binary_length(batch["product"]).fill_null(0).to_numpy()
        starts = np.flatnonzero(
            np.diff((np.cumsum(sizes) - sizes) // limit, prepend=-1)
        )
        yield from (
            batch[start:end] for start, end in pairwise([*starts.tolist(), len(batch)])
        )


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.Table]:
    """Combine batches into tables of about ``limit`` bytes."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= limit:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
