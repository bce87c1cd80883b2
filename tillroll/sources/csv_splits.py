"""Split CSV files of any size into records in parallel, with support for multiline fields.

A record ends at a line separator outside quotes. Files are read as plain text, which is splittable,
and each task assembles the lines of its split into records. A task must know whether its split
starts inside a quoted field, so a first pass computes each split's end state for both start states.
Only the few records that span split boundaries are shuffled.

Spark recomputes split sizes for every query from the total input size and the available cores.
The scan is therefore planned once and reused by all passes, so it is safe under dynamic allocation.
"""

import sys
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, bool_or, concat_ws, expr, lit, rtrim

# Pickle this module's helpers by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A quote only opens a quoted field at the start of the field; elsewhere it is a literal character.
_OPEN_FIELD = r'"(?:[^"]|"")*'
_FIELD = rf'(?:{_OPEN_FIELD}")?(?:[^",][^,]*)?'
_ENDS_IN_OPEN_FIELD = rf"\A(?:{_FIELD},)*{_OPEN_FIELD}\z"

_RECORD_SCHEMA = (
    "file_uri string, split long, began long, is_header boolean, record string"
)


def split_records(
    spark: SparkSession, file_sizes: Mapping[str, int], line_end: str
) -> DataFrame:
    """Return each non-empty ``record`` after the header, along with its ``file_uri``.

    ``file_sizes`` maps each input path to its size in bytes. Trailing carriage returns are
    stripped from each record.
    """
    sql_conf = spark._jsparkSession.sessionState().conf()
    min_split_bytes = min(
        sql_conf.filesMaxPartitionBytes(), sql_conf.filesOpenCostInBytes()
    )
    scan_df = _read_lines(spark, list(file_sizes), line_end)
    lines_df = scan_df.drop("is_cut")
    multi_split_df = scan_df.filter("is_cut").drop("is_cut")
    start_splits = (
        _beginnings(multi_split_df)
        if max(file_sizes.values(), default=0) > min_split_bytes
        else {}
    )

    assemble = partial(_assemble_records, start_splits, line_end)
    records_df = lines_df.mapInArrow(assemble, _RECORD_SCHEMA).filter("began IS NULL")
    records_df = records_df.select("file_uri", "is_header", "record")
    if continuations := [
        (*split_key, start_split)
        for split_key, start_split in start_splits.items()
        if start_split is not None
    ]:
        spanned_splits = {
            f"{split} {file_uri}"
            for file_uri, *splits in continuations
            for split in splits
        }
        sorted_fragments = expr(
            "sort_array(collect_list(struct(split, record))).record"
        )
        records_df = records_df.union(
            multi_split_df.filter(
                concat_ws(" ", "split", "file_uri").isin(spanned_splits)
            )
            .mapInArrow(assemble, _RECORD_SCHEMA)
            .filter("began IS NOT NULL")
            .groupBy("file_uri", "began")
            .agg(bool_or("is_header"), array_join(sorted_fragments, line_end))
            .drop("began")
        )
    trimmed_df = records_df.withColumn("record", rtrim("record", lit("\r")))
    return trimmed_df.filter("NOT is_header AND record != ''").drop("is_header")


def _read_lines(spark: SparkSession, paths: list[str], line_end: str) -> DataFrame:
    """Read the files as lines, with split boundaries that stay fixed across queries."""
    lines = spark.read.text(paths, lineSep=line_end).selectExpr(
        "_metadata.file_path AS file_uri",
        "_metadata.file_block_start AS split",
        "_metadata.file_block_length < _metadata.file_size AS is_cut",
        "value AS line",
    )
    # An RDD pins the partitioning. Unlike ``lines.rdd``, the JVM RDD avoids Python serialization.
    pinned_jdf = spark._jsparkSession.createDataFrame(
        lines._jdf.rdd(), lines._jdf.schema()
    )
    return DataFrame(pinned_jdf, spark)


def _beginnings(lines: DataFrame) -> dict[tuple[str, int], int | None]:
    """Map each split to the split where its first record starts; None if it starts a new record."""
    schema = (
        "file_uri string, split long, ends_open array<boolean>, never_closes boolean"
    )
    start_splits = {}
    # Safe to collect: one row per split, comparable to the tasks the driver already tracks.
    for _, split_states in groupby(
        sorted(lines.mapInArrow(_compute_split_end_states, schema).collect()),
        lambda row: row[0],
    ):
        start_split = None
        for file_uri, split, ends_open, never_closes in split_states:
            start_splits[file_uri, split] = start_split
            if start_split is None or not never_closes:
                start_split = split if ends_open[start_split is not None] else None
    return start_splits


def _compute_split_end_states(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each split's final quote state for both start states: outside and inside quotes."""
    for (file_uri, split), split_batches in _group_by_split(batches):
        ends_open, never_closes = [False, True], True
        for batch in split_batches:
            in_quotes = _compute_quote_states(batch["line"], np.c_[ends_open])
            ends_open = in_quotes[:, -1].tolist()
            never_closes = never_closes and in_quotes[1].all()
        end_state = {"ends_open": [ends_open], "never_closes": [bool(never_closes)]}
        yield pa.record_batch({"file_uri": [file_uri], "split": [split], **end_state})


def _assemble_records(
    start_splits: Mapping[tuple[str, int], int | None],
    line_end: str,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Assemble the lines of each split into records.

    Fragments of a record that spans splits have ``began`` set to the split where it starts.
    """
    continued_splits = {
        (file_uri, start_split) for (file_uri, _), start_split in start_splits.items()
    }
    for (file_uri, split), split_batches in _group_by_split(batches):
        if split and (file_uri, split) not in start_splits:
            raise RuntimeError(f"{file_uri} changed between two reads; try again")

        def build_batch(
            records: pa.Array, start_split: int | None, is_header: bool
        ) -> pa.RecordBatch:
            constants = [file_uri, split, pa.scalar(start_split, pa.int64()), is_header]
            columns = [
                *(pa.repeat(value, len(records)) for value in constants),
                records,
            ]
            return pa.record_batch(
                columns, ["file_uri", "split", "began", "is_header", "record"]
            )

        start_split, is_header = start_splits.get((file_uri, split)), split == 0
        line_buffer = []
        in_quotes = start_split is not None
        for batch in split_batches:
            quote_states = _compute_quote_states(batch["line"], in_quotes)
            end_offsets = np.flatnonzero(~quote_states) + 1 + sum(map(len, line_buffer))
            line_buffer = [*line_buffer, batch["line"]]
            in_quotes = quote_states[-1]
            if len(end_offsets):
                lines = pa.concat_arrays(line_buffer)
                records, line_buffer = _join_lines(lines, end_offsets, line_end), [
                    lines[end_offsets[-1] :]
                ]
                yield build_batch(records[:1], start_split, is_header)
                yield build_batch(records[1:], None, False)
                start_split, is_header = None, False
        if in_quotes:
            lines = pa.concat_arrays(line_buffer)
            start_split = (
                split if (file_uri, split) in continued_splits else start_split
            )
            yield build_batch(
                _join_lines(lines, [len(lines)], line_end), start_split, is_header
            )


def _group_by_split(batches: Iterable[pa.RecordBatch]) -> Iterator:
    """Group batches of lines by file URI and split offset, slicing them at split boundaries."""

    def slice_batches() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            run_ends = (
                pc.run_end_encode(batch[name]).run_ends
                for name in ("file_uri", "split")
            )
            yield from (
                batch[start:end]
                for start, end in pairwise([0, *np.union1d(*run_ends).tolist()])
            )

    return groupby(
        slice_batches(),
        lambda batch: (batch["file_uri"][0].as_py(), batch["split"][0].as_py()),
    )


def _compute_quote_states(
    lines: pa.Array, starts_in_quotes: bool | np.ndarray
) -> np.ndarray:
    """Return whether each line ends inside a quoted field."""
    raw_lines = lines.cast(pa.binary())
    state_if_closed, state_if_open = (
        pc.match_substring_regex(text, _ENDS_IN_OPEN_FIELD).to_numpy(
            zero_copy_only=False
        )
        for text in (raw_lines, pc.binary_join_element_wise(b'"', raw_lines, b""))
    )
    # Each line preserves the quote state, toggles it, or resets it regardless of the prior state.
    parity = np.r_[False, np.logical_xor.accumulate(state_if_closed)]
    last_reset_idx = np.maximum.accumulate(
        np.where(state_if_closed == state_if_open, np.arange(len(raw_lines)), -1)
    )
    return parity[1:] ^ np.where(
        last_reset_idx < 0, starts_in_quotes, parity[last_reset_idx]
    )


def _join_lines(lines: pa.Array, end_offsets: Iterable[int], line_end: str) -> pa.Array:
    records = pa.ListArray.from_arrays(
        pa.array(np.r_[0, end_offsets], pa.int32()), lines
    )
    return pc.binary_join(records, pa.scalar(line_end, lines.type))
