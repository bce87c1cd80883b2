"""Deduplicate runs of consecutive sentences across a corpus.

A span starts at every sentence. Spans are grouped corpus-wide by 128-bit hash, and a sentence is
removed if any span containing it has an earlier occurrence. The hashes are larger than the text, so
they are shuffled once and never materialized.

A short run has one span per context window of words around it. Two exact checks avoid hashing most
of these windows. If the full context covered by the windows occurred earlier, the run is removed
immediately. Otherwise, a window can only repeat if a probe does: the run extended on one side by
half of the words it needs to reach the minimum length.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    inline,
    lead,
    rank,
    shiftright,
    struct,
    when,
)

from tillroll.llm.batches import batch_column, to_list_array, sizes_to_offsets, record
from tillroll.llm.corpus import document_key, text_or_empty
from tillroll.llm.hashing import (
    TextBuffer,
    group_indices,
    positions_in_group,
    runs,
    span_hashes,
)
from tillroll.scaling.joins import join_lookup
from tillroll.scaling.scratch import materialize

_IS_TERMINATOR = np.isin(np.arange(256), list(b".!?"))
_IS_CLOSING_PUNCTUATION = np.isin(np.arange(256), list(b"\"')]"))

# ``run`` is encoded as 2 * (index of its first sentence within the text), plus 1 for a short run.
_SPAN_LIST_TYPE = "array<struct<hash: long, check: long, run: int, is_probe: boolean, is_settled: boolean>>"


@dataclass(frozen=True)
class SpanSize:
    """A span is the shortest run with at least ``sentences`` sentences and ``min_words`` words.

    ``min_words`` avoids removing short phrases that repeat by chance. A run of ``enough_words``
    words is a span even with fewer sentences, so passages of long sentences are also detected. A
    short run (``sentences`` sentences but too few words) is extended to ``min_words`` with context
    words. The context must also match, but only the run is removed.
    """

    sentences: int = 3
    min_words: int = 25
    enough_words: int = 40


def drop_repeated_sentences(
    documents: DataFrame, size: SpanSize = SpanSize()
) -> DataFrame:
    """Return each document's deduplicated ``text`` with ``n_sentences`` and ``n_removed`` counts.

    A sentence ends at the end of a line, or at a word ending in ``.``, ``!`` or ``?`` with an
    optional closing quote or bracket. Sentences are compared exactly, ignoring whitespace between
    them. The first occurrence is kept, ordered by ``doc_id`` (nulls last) and then position, so
    duplicates within a document are also removed. Rows with the same ID and text count as one
    document and get the same result. A null text is returned as an empty string.
    """
    texts = documents.select("doc_id", document_key(), text_or_empty())
    spans = batch_column(partial(_extract_spans, size), _SPAN_LIST_TYPE, "text", "key")
    matches = materialize(_find_repeated_runs(texts, spans))
    candidates = join_lookup(texts, _pack_runs(matches, "undecided"), ["key"])
    context_windows = batch_column(
        partial(_hash_context_windows, size),
        _SPAN_LIST_TYPE,
        "text",
        "key",
        "undecided",
    )
    duplicate_runs = _pack_runs(
        matches.union(_find_repeated_runs(candidates, context_windows)), "repeats"
    )
    cleaned = batch_column(
        partial(_remove_spans, size),
        "struct<n_sentences: bigint, n_removed: bigint, text: string>",
        "text",
        "repeats",
    )
    results = join_lookup(texts, duplicate_runs, ["key"], "left").withColumn(
        "cleaned", cleaned
    )
    text = coalesce("cleaned.text", "text").alias("text")
    return results.select("doc_id", "cleaned.n_sentences", "cleaned.n_removed", text)


def _find_repeated_runs(texts: DataFrame, spans: Column) -> DataFrame:
    """Return, per ``key``, confirmed ``repeats`` and ``undecided`` runs with only a probe match."""
    hash_window = Window.partitionBy("hash", "check").orderBy("id", "digest", "run")
    has_earlier = rank().over(hash_window) > 1
    has_later = lead("run").over(hash_window).isNotNull()
    is_matched = col("is_settled") | has_earlier | (col("is_probe") & has_later)
    repeats = collect_set(when(~col("is_probe"), col("run")))
    probe_matches = collect_set(when(col("is_probe"), col("run")))
    return (
        texts.select("key.*", inline(spans))
        .withColumn("is_matched", is_matched)
        .filter("is_matched")
        .groupBy(struct("id", "digest").alias("key"))
        .agg(
            repeats.alias("repeats"),
            array_except(probe_matches, repeats).alias("undecided"),
        )
    )


def _pack_runs(matches: DataFrame, col_name: str) -> DataFrame:
    """Pack the runs in ``col_name`` into 64-bit bitmap blocks per ``key``, omitting empty keys."""
    return (
        matches.select("key", explode(col_name).alias("run"))
        .groupBy("key", shiftright("run", 6).alias("block"))
        .agg(expr("bit_or(shiftleft(1L, run & 63)) AS bits"))
        .groupBy("key")
        .agg(collect_list(struct("block", "bits")).alias(col_name))
    )


def _unpack_runs(packed: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode each run's row index, first sentence index within its text, and short-run flag."""
    blocks, bits = (field.to_numpy() for field in packed.flatten().flatten())
    entry, bit = np.nonzero(
        np.unpackbits(bits.view(np.uint8), bitorder="little").reshape(-1, 64)
    )
    return packed.value_parent_indices().to_numpy()[entry], *np.divmod(
        64 * blocks[entry] + bit, 2
    )


class _Sentences:
    """Sentence boundaries for a batch of texts, indexed consecutively across the batch."""

    def __init__(self, texts: pa.Array, size: SpanSize):
        self.texts = TextBuffer.of(texts)
        data = self.texts.data
        word_starts, word_ends = self.texts.words()
        last_byte = data[word_ends - 1]
        second_last_byte = data[word_ends - 2]
        is_sentence_end = _IS_TERMINATOR[last_byte] | (
            _IS_CLOSING_PUNCTUATION[last_byte] & _IS_TERMINATOR[second_last_byte]
        )
        words_before_line_end = np.searchsorted(
            word_starts, np.flatnonzero(data == ord("\n"))
        )
        is_sentence_end[words_before_line_end[words_before_line_end > 0] - 1] = True
        word_offsets = np.r_[0, np.flatnonzero(is_sentence_end) + 1]
        self.starts = word_starts[word_offsets[:-1]]
        self.ends = word_ends[word_offsets[1:] - 1]
        self.offsets = self.texts.firsts(self.starts)
        self.word_starts = word_starts
        self.word_ends = word_ends
        self.words_before = word_offsets
        self.size, self.rows = size, group_indices(self.offsets)

        def find_span_ends(min_words: int) -> np.ndarray:
            return np.searchsorted(word_offsets, word_offsets[:-1] + max(1, min_words))

        default_ends = np.maximum(
            np.arange(len(self.starts)) + size.sentences, find_span_ends(size.min_words)
        )
        self.span_ends = np.minimum(default_ends, find_span_ends(size.enough_words))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return two 64-bit hashes for each run of sentences."""
        return self._run_hashes(self.starts, self.ends, starts, ends)

    def hashes_within(
        self, short_starts: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return two 64-bit hashes for each short run combined with its enclosing word window."""
        context_hashes = self._run_hashes(
            self.word_starts, self.word_ends, starts, ends
        )
        offset_in_window = self.words_before[short_starts] - starts
        return (
            self.hashes(short_starts, short_starts + self.size.sentences)
            + context_hashes
            + offset_in_window
        )

    def _run_hashes(
        self,
        item_starts: np.ndarray,
        item_ends: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> np.ndarray:
        def hash_with_seed(seed: int) -> np.ndarray:
            item_hashes = span_hashes(self.texts.data, item_starts, item_ends, seed)
            return span_hashes(item_hashes, starts, ends, seed).view(np.int64)

        return np.array([hash_with_seed(0), hash_with_seed(1)])

    def surroundings(self, short_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end word indices covered by each short run's context windows."""
        word_offsets = self.words_before
        rows = self.rows[short_starts]
        size = self.size
        text_start = word_offsets[self.offsets[rows]]
        text_end = word_offsets[self.offsets[rows + 1]]
        return (
            np.maximum(
                word_offsets[short_starts + size.sentences] - size.min_words, text_start
            ),
            np.minimum(word_offsets[short_starts] + size.min_words, text_end),
        )

    def listed(
        self,
        keys: pa.StructArray,
        run_starts: np.ndarray,
        hashes: np.ndarray,
        is_short: np.ndarray,
        is_probe: np.ndarray,
    ) -> pa.Array:
        """Build a list of spans per text, marking matches within the batch as ``is_settled``.

        Only the first occurrence of a span keeps its hashes. Duplicates use their document's key
        instead, so a very common passage does not cause partition skew.
        """
        ids, digests = (field.to_numpy() for field in keys.flatten())
        doc_ranks = np.unique(np.c_[ids, digests], axis=0, return_inverse=True)[
            1
        ].ravel()
        rows = self.rows[run_starts]
        run_ids = 2 * (run_starts - self.offsets[rows]) + is_short
        spans = np.array(
            [(doc_ranks[rows] << 32) + run_ids, hashes[1] + is_probe, hashes[0]]
        )
        order = np.lexsort(spans)
        order = order[_differs_from_previous(spans[:, order])]
        rows, run_ids, is_probe, (_, check_hash, primary_hash) = (
            values[..., order] for values in (rows, run_ids, is_probe, spans)
        )
        is_first = _differs_from_previous(np.array([primary_hash, check_hash]))
        span_records = record(
            hash=np.where(is_first, primary_hash, digests[rows]),
            check=np.where(is_first, check_hash, ids[rows]),
            run=run_ids.astype(np.int32),
            is_probe=is_probe,
            is_settled=~is_first | (is_probe & ~np.roll(is_first, -1)),
        )
        row_order = np.argsort(rows, kind="stable")
        return to_list_array(
            span_records.take(row_order),
            sizes_to_offsets(np.bincount(rows, minlength=len(keys))),
        )

    def text_without(self, row: int, is_removed: np.ndarray) -> str:
        """Rebuild a text without the flagged sentences, keeping separate lines separate."""
        row_slice = slice(*self.offsets[row : row + 2])
        starts = self.starts[row_slice]
        ends = self.ends[row_slice]
        data, parts = self.texts.data.data, []
        retained_starts, retained_ends = runs(~is_removed)
        for i, (start, end) in enumerate(zip(retained_starts, retained_ends)):
            if i:
                gap = bytes(data[ends[retained_ends[i - 1] - 1] : starts[start]])
                parts.append(b"\n" if b"\n" in gap else b" ")
            parts.append(data[starts[start] : ends[end - 1]])
        return b"".join(parts).decode(errors="replace")


def _differs_from_previous(matrix: np.ndarray) -> np.ndarray:
    """Return a mask of the columns that differ from the previous one; the first is always true."""
    return np.r_[True, (matrix[:, 1:] != matrix[:, :-1]).any(axis=0)][: matrix.shape[1]]


def _extract_spans(size: SpanSize, texts: pa.Array, keys: pa.StructArray) -> pa.Array:
    """Hash each full-length run, plus the full context and probes of each short run."""
    sentences = _Sentences(texts, size)
    text_ends = sentences.offsets[sentences.rows + 1]
    word_offsets = sentences.words_before
    full_starts = np.flatnonzero(sentences.span_ends <= text_ends)
    short_starts = np.flatnonzero(
        np.arange(len(text_ends)) + size.sentences <= text_ends
    )
    start = word_offsets[short_starts]
    end = word_offsets[short_starts + size.sentences]
    left, right = sentences.surroundings(short_starts)
    probe_padding = (size.min_words - (end - start) + 1) // 2
    window_starts = np.array([left, start - probe_padding, start])
    window_ends = np.array([right, end, end + probe_padding])
    has_window = (end - start < size.min_words) & (right - left >= size.min_words)
    is_valid = has_window & (window_starts >= left) & (window_ends <= right)
    window_kinds, run_indices = np.nonzero(is_valid)
    hashes = np.c_[
        sentences.hashes(full_starts, sentences.span_ends[full_starts]),
        sentences.hashes_within(
            short_starts[run_indices], window_starts[is_valid], window_ends[is_valid]
        ),
    ]
    run_starts = np.r_[full_starts, short_starts[run_indices]]
    is_probe = np.r_[np.zeros(len(full_starts), bool), window_kinds > 0]
    return sentences.listed(
        keys,
        run_starts,
        hashes,
        np.arange(len(run_starts)) >= len(full_starts),
        is_probe,
    )


def _hash_context_windows(
    size: SpanSize, texts: pa.Array, keys: pa.StructArray, short_runs: pa.Array
) -> pa.Array:
    """Hash each given short run with every window of ``min_words`` words that contains it."""
    sentences = _Sentences(texts, size)
    rows, sentence_indices, _ = _unpack_runs(short_runs)
    short_starts = sentences.offsets[rows] + sentence_indices
    left, right = sentences.surroundings(short_starts)
    window_offsets = sizes_to_offsets(right - left - size.min_words + 1)
    run_indices = group_indices(window_offsets)
    run_starts = short_starts[run_indices]
    window_starts = left[run_indices] + positions_in_group(window_offsets)
    hashes = sentences.hashes_within(
        run_starts, window_starts, window_starts + size.min_words
    )
    is_short = np.ones(len(run_starts), bool)
    return sentences.listed(keys, run_starts, hashes, is_short, is_probe=~is_short)


def _remove_spans(size: SpanSize, texts: pa.Array, repeats: pa.Array) -> pa.Array:
    """Remove duplicate runs and return sentence counts and the cleaned text (null if unchanged)."""
    sentences = _Sentences(texts, size)
    offsets = sentences.offsets
    rows, sentence_indices, is_short = _unpack_runs(repeats)
    run_starts = offsets[rows] + sentence_indices
    run_ends = np.where(
        is_short, run_starts + size.sentences, sentences.span_ends[run_starts]
    )
    max_ends = np.zeros(offsets[-1], np.int64)
    np.maximum.at(max_ends, run_starts, run_ends)
    is_removed = np.arange(len(max_ends)) < np.maximum.accumulate(max_ends)
    cleaned_texts = [None] * len(texts)
    for row in np.unique(rows):
        cleaned_texts[row] = sentences.text_without(
            row, is_removed[offsets[row] : offsets[row + 1]]
        )
    return record(
        n_sentences=np.diff(offsets),
        n_removed=np.bincount(sentences.rows[is_removed], minlength=len(texts)),
        text=pa.array(cleaned_texts, pa.string()),
    )
