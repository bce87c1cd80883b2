"""Packs documents into training sequences using sum-of-squares bin packing.

Let N(g) be the number of open sequences with room for g more tokens. Each piece is placed so as to
minimize the sum of N(g) ** 2 (Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing",
2006). This keeps many different gap sizes available, so most sequences are filled exactly.
"""

from collections import defaultdict
from functools import partial
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    spark_partition_id,
    struct,
    zeroifnull,
)

from tillroll.llm.batches import (
    batch_column,
    to_binary_array,
    group_boundaries,
    to_list_array,
    map_groups,
    sizes_to_offsets,
    record,
)
from tillroll.llm.corpus import text_or_empty
from tillroll.llm.encoding import ENCODING_SLICE_BYTES, load_encoder
from tillroll.llm.hashing import group_indices, positions_in_group
from tillroll.llm.splicing import Chunking
from tillroll.scaling.scratch import materialize_with_metrics


def split_into_pieces(
    documents: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` within the document, ``length`` and
    ``ids`` as little-endian 32-bit integers. A null or empty text yields one piece containing only
    ``end_id``. Duplicate rows each get their own pieces.
    """
    pieces = batch_column(
        partial(_encode_pieces, tokenizer_path, capacity, end_id),
        "array<struct<piece: int, start: bigint, length: bigint, ids: binary>>",
        text_or_empty(),
        slice_bytes=ENCODING_SLICE_BYTES,
    )
    return documents.select("doc_id", inline(pieces))


def pack_pieces(
    pieces: DataFrame, capacity: int, shard_pieces: int = 16_384
) -> DataFrame:
    """Bin-pack rows by ``length``, assigning each a ``sequence_id`` and an ``offset`` within it.

    Pieces are contiguous from offset 0, and no sequence exceeds ``capacity``. Other columns are
    preserved, but existing placements are overwritten. Rows are distributed round-robin to shards
    of about ``shard_pieces`` rows, so every shard has a similar length distribution regardless of
    source. Shards are packed independently, at a cost of about one extra sequence per shard.
    """
    pieces, metrics = materialize_with_metrics(
        pieces.select(struct("*").alias("row")),
        count=count("*"),
        misfits=count_if(~zeroifnull("row.length").between(1, capacity)),
    )
    if metrics["misfits"]:
        raise ValueError(
            f"{metrics['misfits']} pieces have no length between 1 and {capacity}"
        )
    # Row numbering is safe here: a retried task reads the same materialized rows in the same order.
    row_index = monotonically_increasing_id() + F.hash(spark_partition_id())
    shards = max(1, ceil(metrics["count"] / shard_pieces))
    sharded = pieces.withColumn("shard", pmod(row_index, lit(shards)))
    placement_columns = {
        name: lit(0).cast("bigint") for name in ("sequence_id", "offset")
    }
    schema = pieces.withColumns(placement_columns).schema
    packed = map_groups(sharded, "shard", partial(_place, capacity, shards), schema)
    row = col("row").withField("sequence_id", col("sequence_id"))
    return packed.select(row.withField("offset", col("offset")).alias("row")).select(
        "row.*"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence, with its ``ids`` and ``pieces``."""
    pieces = sort_array(collect_list(struct("offset", "length", "doc_id", "piece")))
    ids = expr("listagg(ids) WITHIN GROUP (ORDER BY offset)")
    return packed.groupBy("sequence_id").agg(ids.alias("ids"), pieces.alias("pieces"))


def pack_sum_of_squares(
    lengths: np.ndarray, capacity: int, any_fit: bool = False
) -> np.ndarray:
    """Pack items in the given order and return their bin indices. Ties go to the tightest fit.

    If ``any_fit`` is set, a new bin is opened only when no open bin has room.
    """
    # Full bins are not counted, so the count for gap 0 stays 0.
    gap_counts = np.zeros(capacity + 1, np.int32)
    bins_by_gap = defaultdict(list)
    n_bins = 0
    bin_ids = []
    for length in lengths.tolist():
        # Decrementing a count N changes the sum of squares by 1 - 2N, and incrementing by 1 + 2N.
        new_gaps = np.flatnonzero(gap_counts[length:] > 0)
        costs = (
            2 * (gap_counts[new_gaps] - gap_counts[new_gaps + length])
            + 1
            + (new_gaps > 0)
        )
        if len(costs) and (
            any_fit or costs.min() <= 2 * gap_counts[capacity - length] + 1
        ):
            gap = int(new_gaps[costs.argmin()]) + length
            gap_counts[gap] -= 1
            bin_ids.append(bins_by_gap[gap].pop())
        else:
            gap = capacity
            bin_ids.append(n_bins)
            n_bins += 1
        if gap > length:
            gap_counts[gap - length] += 1
            bins_by_gap[gap - length].append(bin_ids[-1])
    return np.array(bin_ids, np.int64)


def _best_packing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Pack with and without ``any_fit`` and return the result that uses fewer bins.

    The any-fit variant does better when many lengths are equal.
    """
    return min(
        (_pack_iteratively(lengths, capacity, any_fit) for any_fit in (False, True)),
        key=np.max,
    )


def _pack_iteratively(lengths: np.ndarray, capacity: int, any_fit: bool) -> np.ndarray:
    """Pack longest first, then repack partially filled bins for as long as that fills more bins."""
    bin_ids = np.empty(len(lengths), np.int64)
    next_bin_id = 0
    pending = np.argsort(-lengths, kind="stable")
    n_open_bins = len(lengths)
    while len(pending):
        packing = pack_sum_of_squares(lengths[pending], capacity, any_fit)
        is_open = np.bincount(packing, lengths[pending]) < capacity
        if len(is_open) > n_open_bins:
            break
        bin_ids[pending] = next_bin_id + packing
        if is_open.all():
            break
        next_bin_id = next_bin_id + len(is_open)
        pending = pending[is_open[packing]]
        n_open_bins = is_open.sum()
    return np.unique(bin_ids, return_inverse=True)[1]


def _place(capacity: int, shards: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    shard_ids = batch["shard"].to_numpy()
    lengths = batch["row"].field("length").to_numpy().astype(np.int64)
    groups = [
        lengths[start:end] for start, end in pairwise(group_boundaries(shard_ids))
    ]
    seq_ids = (
        np.concatenate([_best_packing(group, capacity) for group in groups]) * shards
        + shard_ids
    )
    order = np.argsort(seq_ids, kind="stable")
    prefix_sums = sizes_to_offsets(lengths[order])
    boundaries = group_boundaries(seq_ids[order])
    offsets = prefix_sums[:-1] - prefix_sums[boundaries[group_indices(boundaries)]]
    columns = {
        "row": batch["row"].take(order),
        "sequence_id": seq_ids[order],
        "offset": offsets,
    }
    return pa.record_batch(columns)


def _encode_pieces(
    tokenizer_path: str, capacity: int, end_id: int, texts: pa.Array
) -> pa.Array:
    ids, offsets = load_encoder(tokenizer_path, Chunking()).encode(texts, end_id)
    piece_offsets = sizes_to_offsets(-(-np.diff(offsets) // capacity))
    piece_indices = positions_in_group(piece_offsets)
    boundaries = np.r_[
        offsets[group_indices(piece_offsets)] + piece_indices * capacity, len(ids)
    ]
    pieces = record(
        piece=piece_indices.astype(np.int32),
        start=piece_indices * capacity,
        length=np.diff(boundaries),
        ids=to_binary_array(ids, boundaries),
    )
    return to_list_array(pieces, piece_offsets)
