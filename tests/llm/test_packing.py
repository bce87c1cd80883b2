"""Tests for sum-of-squares bin packing: placement, packing efficiency and sequence assembly."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when

from tests.llm.support import (
    assert_same_rows,
    documents,
    unpack_token_ids,
    library_ids,
    edge_case_rows,
    with_conflicting_columns,
    word_tokenizer_path,
)
from tillroll.llm.packing import (
    split_into_pieces,
    assemble_sequences,
    pack_pieces,
    pack_sum_of_squares,
)


def validated_sequence_lengths(packed_rows: list, capacity: int) -> dict[int, int]:
    """Return each sequence's length, asserting its pieces are contiguous and within capacity."""
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return sequence_lengths


@settings(max_examples=200, deadline=None, derandomize=True)
@given(st.lists(st.integers(1, 12), max_size=60))
def test_each_placement_minimizes_sum_of_squares(lengths):
    def placement_cost(gaps: list[int], target_bin: int, length: int) -> int:
        new_gaps = (
            gap - length * (i == target_bin) for i, gap in enumerate([*gaps, 12])
        )
        return sum(count**2 for gap, count in Counter(new_gaps).items() if 0 < gap < 12)

    gaps = []
    for length, assigned_bin in zip(
        lengths, pack_sum_of_squares(np.array(lengths), 12), strict=True
    ):
        candidate_bins = [i for i, gap in enumerate([*gaps, 12]) if gap >= length]
        min_cost = min(
            placement_cost(gaps, candidate, length) for candidate in candidate_bins
        )
        assert (
            assigned_bin in candidate_bins
            and placement_cost(gaps, assigned_bin, length) == min_cost
        )
        gaps += [12] * int(assigned_bin == len(gaps))
        gaps[assigned_bin] -= length


def test_sequences_preserve_all_tokens_of_edge_case_rows(spark):
    rows = [*edge_case_rows(), (1, "a " * 255), (2, "a " * 256)]
    capacity = 256
    docs = with_conflicting_columns(documents(spark, rows))
    packed_df = pack_pieces(
        split_into_pieces(docs, word_tokenizer_path(), capacity, end_id=1), capacity
    )
    sequences = {
        row.sequence_id: unpack_token_ids(row.ids)
        for row in assemble_sequences(packed_df).collect()
    }
    pieces = packed_df.collect()
    assert validated_sequence_lengths(pieces, capacity) == {
        sequence_id: len(ids) for sequence_id, ids in sequences.items()
    }
    actual = [
        (
            row.doc_id,
            row.piece,
            row.start,
            sequences[row.sequence_id][row.offset :][: row.length],
        )
        for row in pieces
    ]
    encoded = [(doc_id, [*library_ids(text), 1]) for doc_id, text in rows]
    expected = [
        (doc_id, start // capacity, start, ids[start : start + capacity])
        for doc_id, ids in encoded
        for start in range(0, len(ids), capacity)
    ]
    assert_same_rows(actual, expected)


def test_sharded_packing_is_efficient_with_skewed_lengths(spark):
    hashed_length = pmod(F.hash("id"), lit(400)) + 1
    length = when(col("id") < 2000, 170).otherwise(hashed_length).alias("length")
    pieces = spark.range(6000, numPartitions=5).select(
        length, lit("old").alias("offset")
    )
    packed_rows = pack_pieces(pieces, 512, shard_pieces=1500).collect()
    sequence_lengths = validated_sequence_lengths(packed_rows, 512)
    assert len(packed_rows) == 6000
    assert len(sequence_lengths) <= 1.01 * math.ceil(
        sum(sequence_lengths.values()) / 512
    )
    assert max(Counter(row.sequence_id % 4 for row in packed_rows).values()) <= 1505


def test_empty_input_produces_no_sequences(spark):
    pieces = split_into_pieces(
        documents(spark, []), word_tokenizer_path(), 64, end_id=1
    )
    assert assemble_sequences(pack_pieces(pieces, 64)).collect() == []


def test_rejects_invalid_piece_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(spark.sql("VALUES (0), (8), (9), (NULL) AS pieces(length)"), 8)
