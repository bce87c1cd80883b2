"""Exact substring deduplication: removes every long repeated byte string using suffix arrays.

The corpus's suffix array is built in independent pieces. The seed of a window is its minimum
rolling hash (its minimizer), so equal windows have equal seeds, and consecutive windows with the
same seed form a segment. Spark groups the segments by seed, initially without their bytes. A seed
that occurs once needs no sorting, and identical segments are counted rather than sorted again. The
suffixes of the remaining groups are sorted by `tillroll.llm.suffix_order`, which makes equal
windows adjacent.

A passage shared by many documents produces a skewed group, which is sorted in buckets of bounded
size. That resolves the passage in all but the earliest document of each bucket. The unresolved
spans are treated as a new corpus and segmented again with longer seeds. The final seed is the whole
window, which is enough to split any group.
"""

from collections.abc import Sequence
from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    inline,
    length,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillroll.llm.batches import (
    SLICE_BYTES,
    batch_column,
    flatten_bytes,
    group_boundaries,
    to_list_array,
    map_groups,
    record,
    slice_by_size,
)
from tillroll.llm.corpus import document_key, join_texts, text_or_empty
from tillroll.llm.hashing import rolling_hashes, combine_sliding_windows, span_hashes
from tillroll.llm.suffix_order import LATER, UNIQUE, mark_repeated_windows
from tillroll.scaling.joins import join_lookup
from tillroll.scaling.scratch import materialize

# Maximum windows per segment, since repetitive text can keep the same seed for a long run.
_SEGMENT_WINDOWS = 2048


def drop_repeated_substrings(
    documents: DataFrame,
    min_bytes: int = 400,
    max_group_segments: int = 256,
    count_copied: bool = False,
) -> DataFrame:
    """Return each document's ``n_bytes``, removed ``spans`` and remaining ``kept`` bytes.

    A byte of the UTF-8 text is removed if it is in a substring of ``min_bytes`` that also occurs
    elsewhere, in the same row or another. All occurrences are removed, including overlapping ones
    and those in duplicate rows. Spans (``start``, ``end``) are maximal, sorted and end-exclusive.
    They can split a character, so ``kept`` is binary. A null text is treated as empty. Groups of
    more than ``max_group_segments`` distinct segments are split, which does not affect the result.

    ``count_copied`` adds ``n_copied``, the number of removed bytes in such a substring that an
    earlier document also contains. It is 0 for an original and for a text that only repeats itself.
    Documents are ordered by ``doc_id``, nulls last, with ties broken by a hash of the text.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    texts = documents.select(
        "doc_id", document_key(), text_or_empty().cast("binary").alias("data")
    )
    min_seed_size = max(1, min_bytes // 4)
    seed_sizes = sorted(
        {min_seed_size, min_bytes - isqrt(min_bytes - min_seed_size), min_bytes}
    )
    repeats = _find_repeated_spans(
        texts.drop("doc_id"), min_bytes, seed_sizes, max_group_segments
    )
    merged = _merge_spans(
        repeats.groupBy("key"), spans=lit(True), later=col("is_later")
    )
    n_copied = "aggregate(later, 0L, (total, span) -> total + span.end - span.start) AS n_copied"
    spans = coalesce("spans", array())
    result = join_lookup(
        texts, merged.selectExpr("key", "spans", n_copied), ["key"], "left"
    )
    return result.select(
        "doc_id",
        length("data").cast("bigint").alias("n_bytes"),
        spans.alias("spans"),
        batch_column(_remove_spans, "binary", "data", spans).alias("kept"),
        *([zeroifnull("n_copied").alias("n_copied")] if count_copied else []),
    )


def _find_repeated_spans(
    texts: DataFrame, width: int, seed_sizes: Sequence[int], max_group_segments: int
) -> DataFrame:
    """Return spans (``key``, ``start``, ``end``) that together cover all repeated windows.

    Spans flagged ``is_later`` cover the windows that also occur in an earlier document.
    """
    seed_size, *remaining_seed_sizes = seed_sizes
    segments = _segments_with_repeated_seeds(texts, width, seed_size)
    resolved = segments.filter("NOT needs_sorting").select(
        "key", "start", "end", "is_later"
    )
    unresolved = segments.filter("needs_sorting")
    if unresolved.isEmpty():
        return resolved

    distinct = materialize(_distinct_segments(unresolved, texts))
    n_buckets = (
        ceil(col("variants") / max_group_segments) if remaining_seed_sizes else lit(1)
    )
    group_key = xxhash64("seed", pmod("content", n_buckets)).alias("group")
    segment_cols = ["seed", "content", "first"]
    spans = materialize(
        map_groups(
            distinct.select(
                group_key, (n_buckets > 1).alias("is_split"), *segment_cols, "data"
            ),
            "group",
            partial(_find_repeats_in_groups, width),
            "seed bigint, content bigint, first struct<id: bigint, digest: bigint>, "
            "start int, end int, is_repeated boolean, is_later boolean, data binary",
        )
    )
    duplicates = distinct.filter("is_copied").select(
        *segment_cols, lit(0), "size", lit(False)
    )
    repeats = spans.filter("is_repeated").select(
        *segment_cols, "start", "end", "is_later"
    )
    repeats = repeats.union(duplicates)
    remaining_texts = _unresolved_texts(spans)
    if not remaining_texts.isEmpty():
        cross_bucket_repeats = _find_repeated_spans(
            remaining_texts, width, remaining_seed_sizes, max_group_segments
        )
        repeats = repeats.union(
            _merge_spans(
                cross_bucket_repeats.groupBy("key", "is_later"), spans=lit(True)
            )
            .select(
                "key",
                _parent_document_key().alias("first"),
                "is_later",
                inline("spans"),
            )
            .withColumns(
                {name: col("key.start") + col(name) for name in ("start", "end")}
            )
            .select("key.seed", "key.content", "first", "start", "end", "is_later")
        )
    occurrences = unresolved.select(
        "seed", "content", "key", col("start").alias("shift")
    )
    occurrences = occurrences.join(materialize(repeats), ["seed", "content"])
    occurrences = occurrences.withColumn(
        "is_later", col("is_later") | (_parent_document_key() > col("first"))
    )
    return resolved.union(
        occurrences.selectExpr("key", "shift + start", "shift + end", "is_later")
    )


def _parent_document_key() -> Column:
    """Return the document key within a text's or span's ``key``; earlier documents sort first."""
    return struct("key.id", "key.digest")


def _unresolved_texts(spans: DataFrame) -> DataFrame:
    """Return, as texts, the spans of split groups found in no earlier document of their bucket."""
    key = struct("first.id", "first.digest", "seed", "content", "start")
    return spans.filter("data IS NOT NULL").select("data", key.alias("key"))


def _segments_with_repeated_seeds(
    texts: DataFrame, width: int, seed_size: int
) -> DataFrame:
    """Return the segments whose seed occurs more than once, in the same segment or another.

    A seed ``needs_sorting`` unless each of its distinct ``variants`` occurs at least twice and all
    first appear in the same document. A segment ``is_later`` if an earlier document has its seed.
    """
    segment_array = batch_column(
        partial(_extract_segments, width, seed_size),
        "array<struct<seed: bigint, content: bigint, recurs: boolean, start: int, end: int>>",
        "data",
    )
    segments = materialize(texts.select("key", inline(segment_array)))
    seeds = (
        segments.groupBy("seed", "content")
        .agg(
            expr("count(*) = 1 AS is_single"),
            expr("any(recurs) AS recurs"),
            F.min(_parent_document_key()).alias("first"),
        )
        .groupBy("seed")
        .agg(
            expr("count(*) AS variants"),
            expr("any(is_single) OR min(first) < max(first) AS needs_sorting"),
            expr("any(recurs) AS recurs"),
            expr("min(first) AS earliest"),
        )
        .filter("variants > 1 OR NOT needs_sorting OR recurs")
    )
    # Materialize both sides of the join so that Spark can split the skewed partitions of hot seeds.
    joined = segments.join(materialize(seeds), "seed")
    joined = joined.withColumn("is_later", _parent_document_key() > col("earliest"))
    return materialize(joined.drop("recurs", "earliest"))


def _distinct_segments(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Deduplicate segments and add their bytes, ``first`` document and ``is_copied`` flag."""
    segment = struct(
        "seed", "content", "variants", "is_copied", "sample.start", "sample.end"
    )
    segments_by_text = (
        segments.groupBy("seed", "content", "variants")
        .agg(
            expr("min(struct(key, start, end)) AS sample"),
            expr("count(*) > 1 AS is_copied"),
        )
        .groupBy("sample.key")
        .agg(collect_list(segment).alias("wanted"))
    )
    segments_with_data = expr("""transform(wanted, each -> struct(
            each.seed, each.content, each.variants, each.is_copied, each.end - each.start AS size,
            substring(data, each.start + 1, each.end - each.start) AS data))""")
    return join_texts(texts, segments_by_text).select(
        _parent_document_key().alias("first"), inline(segments_with_data)
    )


def _merge_spans(groups: GroupedData, **conditions: Column) -> DataFrame:
    """Merge each group's overlapping or adjacent spans, into one column per named filter."""
    span = struct("start", "end")
    result = groups.agg(
        *(
            collect_set(when(condition, span)).alias(name)
            for name, condition in conditions.items()
        )
    )
    # With starts and ends sorted separately, a gap occurs where a start exceeds the previous end.
    merged = expr("""zip_with(
            filter(a, (start, i) -> i = 0 OR start > get(b, i - 1)),
            filter(b, (end, i) -> i = size(b) - 1 OR get(a, i + 1) > end),
            (start, end) -> struct(start, end))""")
    for name in conditions:
        sorted_bounds = f"inline(array(struct(sort_array({name}.start), sort_array({name}.end)))) AS (a, b)"
        result = (
            result.selectExpr("*", sorted_bounds)
            .withColumn(name, merged)
            .drop("a", "b")
        )
    return result


def _extract_segments(width: int, seed_size: int, texts: pa.Array) -> pa.Array:
    data, offsets = flatten_bytes(texts)
    # Process very long texts one block of windows at a time.
    block_size = 4 * SLICE_BYTES
    blocks = [
        _block_segments(
            data[low : low + block_size + width - 1], offsets - low, width, seed_size
        )
        for low in range(0, len(data) - width + 1, block_size)
    ]
    rows, seeds, content_hashes, recurs, starts, ends = np.hstack(
        [np.empty((6, 0), np.int64), *blocks]
    )
    starts = starts.astype(np.int32)
    ends = ends.astype(np.int32)
    segments = record(
        seed=seeds, content=content_hashes, recurs=recurs > 0, start=starts, end=ends
    )
    return to_list_array(segments, np.searchsorted(rows, np.arange(len(offsets))))


def _block_segments(
    data: np.ndarray, offsets: np.ndarray, width: int, seed_size: int
) -> np.ndarray:
    """Return six rows: each segment's text index, seed, content hash, recurs flag, start, end."""
    gram_hashes = rolling_hashes(data, seed_size)
    grams_per_window = width - seed_size + 1
    seeds = combine_sliding_windows(gram_hashes, grams_per_window, np.minimum)
    boundaries = group_boundaries(seeds)
    long_runs = np.flatnonzero(np.diff(boundaries) > _SEGMENT_WINDOWS)
    split_points = (
        np.arange(boundaries[run], boundaries[run + 1], _SEGMENT_WINDOWS)
        for run in long_runs
    )
    rows, starts, ends = _split_window_runs(
        np.concatenate([boundaries, *split_points]), offsets, width
    )
    hashes = np.stack([seeds[starts], span_hashes(data, starts, ends)]).view(np.int64)
    # A hash is some window's minimum if it equals the maximum seed of the windows containing it.
    minima = gram_hashes[
        gram_hashes
        == combine_sliding_windows(
            np.pad(seeds, grams_per_window - 1), grams_per_window, np.maximum
        )
    ]
    recurs = np.isin(seeds[starts], minima[1:][minima[1:] == minima[:-1]])
    return np.stack(
        [rows, *hashes, recurs, starts - offsets[rows], ends - offsets[rows]]
    )


def _find_repeats_in_groups(width: int, segments: pa.RecordBatch) -> pa.RecordBatch:
    """Return the spans of repeated windows. Small groups are sorted together.

    A bucket of a split group also returns its unique windows, and the bytes of every span that is
    not ``is_later``.
    """
    data, offsets = flatten_bytes(segments["data"])
    ranks = np.unique(
        np.column_stack(segments["first"].flatten()), axis=0, return_inverse=True
    )[1]
    boundaries = group_boundaries(segments["group"].to_numpy())
    labels = np.empty(len(data), np.int8)
    for groups in slice_by_size(np.diff(offsets[boundaries]), SLICE_BYTES):
        low = boundaries[groups.start]
        high = boundaries[groups.stop]
        byte_range = slice(offsets[low], offsets[high])
        local_offsets = offsets[low : high + 1] - offsets[low]
        labels[byte_range] = mark_repeated_windows(
            data[byte_range], local_offsets, ranks[low:high], width
        )

    is_split = segments["is_split"].to_numpy(zero_copy_only=False)
    rows, starts, ends = _split_window_runs(group_boundaries(labels), offsets, width)
    output_mask = (labels[starts] != UNIQUE) | is_split[rows]
    rows = rows[output_mask]
    starts = starts[output_mask]
    ends = ends[output_mask]
    is_later = labels[starts] == LATER
    spans = zip((is_split[rows] & ~is_later).tolist(), starts.tolist(), ends.tolist())
    span_bytes = [
        data[start:end].tobytes() if needs_data else None
        for needs_data, start, end in spans
    ]
    return pa.record_batch(
        {
            "seed": segments["seed"].take(rows),
            "content": segments["content"].take(rows),
            "first": segments["first"].take(rows),
            "start": (starts - offsets[rows]).astype(np.int32),
            "end": (ends - offsets[rows]).astype(np.int32),
            "is_repeated": labels[starts] != UNIQUE,
            "is_later": is_later,
            "data": pa.array(span_bytes, pa.binary()),
        }
    )


def _split_window_runs(
    split_points: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split window runs at split points and text boundaries; return text index, start and end."""
    boundaries = np.union1d(
        split_points,
        np.clip(np.r_[offsets, offsets - width + 1], 0, split_points.max()),
    )
    starts = boundaries[:-1]
    ends = boundaries[1:] + width - 1
    rows = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = ends <= offsets[rows + 1]
    return rows[in_bounds], starts[in_bounds], ends[in_bounds]


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def remove_from_text(data: bytes, text_spans: list[dict]) -> bytes:
        starts = [0, *(s["end"] for s in text_spans)]
        ends = [*(s["start"] for s in text_spans), len(data)]
        return b"".join(data[start:end] for start, end in zip(starts, ends))

    return pa.array(
        map(remove_from_text, texts.to_pylist(), spans.to_pylist()), pa.binary()
    )
