"""Detect benchmark contamination in documents, allowing for word substitutions.

A spaced seed is a hash of the words selected by a mask such as ``1110100111``, where 1 includes a
word and 0 ignores it. Documents are joined to benchmark items on these seeds, and each candidate
match is verified by comparing the surrounding words. A size-bounded Bloom filter prunes nearly
all document seeds before the join.
"""

from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    bit_count,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    inline,
    least,
    length,
    lit,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tillroll.llm.batches import (
    batch_column,
    to_list_array,
    record,
    matrix_to_list_array,
)
from tillroll.llm.corpus import document_key, keyed_rows, text_or_empty
from tillroll.llm.hashing import TextBuffer, in_range, pattern_hashes, runs, span_hashes
from tillroll.scaling.joins import Lookup, join_lookup
from tillroll.scaling.scratch import materialize

_SEEDS_TYPE = (
    "array<struct<seed: bigint, first: int, n_words: int, context: array<int>>>"
)
# Cap the filter at 2 ** 22 64-bit words (32 MiB). More seeds only raise the false positive rate.
_MAX_FILTER_POWER = 22
_BLOOM_WORDS_PER_SEED = 4
# Offsets of the 6-bit seed fields that select which bits to set within a filter word.
_BLOOM_HASH_SHIFTS = (40, 46, 52)


def _mask_positions(mask: str) -> list[int]:
    return [position for position, digit in enumerate(mask) if digit == "1"]


@dataclass(frozen=True)
class SpacedSeeds:
    """Configuration for spaced-seed leak detection.

    A leak is a match of ``window`` words from a benchmark item with at most ``substitutions``
    replaced. Items too short to meet that threshold must match in full, and items with fewer than
    ``min_item_words`` words are ignored. The masks must be lossless: for any combination of
    substituted positions, at least one mask placement avoids them all.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111111", "1110100111", "11001110011")
    min_item_words: int = 7

    def __post_init__(self):
        if not 0 <= self.substitutions < self.window <= 32:
            raise ValueError(
                "a window has at most 32 words, and more than may be replaced"
            )
        if any(
            not mask or mask != mask.strip("0") or set(mask) - {*"01"}
            for mask in self.masks
        ):
            raise ValueError("a mask is made of 0 and 1, and starts and ends with 1")
        if not any(
            "0" not in mask and len(mask) <= self.min_item_words for mask in self.masks
        ):
            raise ValueError(
                "the shortest items need a mask without gaps that fits them"
            )
        placements = [
            {shift + position for position in _mask_positions(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(f"no mask avoids substitutions at {substituted}")

    @property
    def lead(self) -> int:
        """The maximum number of words that can precede a seed within a window."""
        return self.window - min(map(len, self.masks))


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, config: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return each document's ``leaks`` from the benchmark (``item_id``, ``text``), sorted by item.

    Each leak contains the ``item_id`` and the zero-based ``first_word`` and ``last_word`` indices
    of the match in the document. Words are lowercased alphanumeric runs, so matching ignores case,
    punctuation and whitespace. Null or empty text on either side never matches. Items with the
    same id, including a null id, are reported as one item.
    """
    leak = struct("item_id", "first_word", "last_word")
    leaks = _find_leak_matches(documents, benchmark, config).groupBy("key")
    leaks = leaks.agg(sort_array(collect_list(leak)).alias("leaks"))
    joined = join_lookup(
        documents.select("doc_id", document_key()), leaks, ["key"], "left"
    )
    return joined.select("doc_id", coalesce("leaks", array()).alias("leaks"))


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop the documents flagged by `find_leaks`, leaving the remaining rows unchanged."""
    contaminated = (
        _find_leak_matches(documents, benchmark, config).select("key").distinct()
    )
    return join_lookup(keyed_rows(documents), contaminated, ["key"], "anti").select(
        "row.*"
    )


def _find_leak_matches(
    documents: DataFrame, benchmark: DataFrame, config: SpacedSeeds
) -> DataFrame:
    """Return one row per document ``key`` and leaked benchmark item."""
    min_matches = least("n_words", lit(config.window - config.substitutions))
    benchmark_seeds = materialize(
        benchmark.select("item_id", _explode_seeds(config, None))
        .filter(col("n_words") >= config.min_item_words)
        .select(
            "item_id",
            "seed",
            col("context").alias("expected"),
            min_matches.alias("needed"),
        )
        .withColumn("passage", xxhash64("seed", "expected", "needed"))
    )
    # Items built from the same template share passages; deduplicate to verify each only once.
    passages = Lookup.of(benchmark_seeds.drop("item_id").distinct())
    bloom_filter = documents.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(passages.rows)
    )
    candidates = documents.select(document_key(), _explode_seeds(config, bloom_filter))
    if not passages.is_small:
        # Duplicated leaks skew the join, and finding the hot keys to salt rescans the candidates.
        candidates = materialize(candidates)
    match_mask = col("matched")
    first_word = col("first") + bit_count(match_mask.bitwiseXOR(match_mask - 1)) - 1
    last_word = col("first") + length(F.bin(match_mask)) - 1
    verified = materialize(
        join_lookup(candidates, passages, ["seed"])
        .select(
            "key", "passage", "first", explode(_matched_words(config)).alias("matched")
        )
        .filter(match_mask != 0)
        .select(
            "key",
            "passage",
            first_word.alias("first_word"),
            last_word.alias("last_word"),
        )
    )
    return (
        join_lookup(
            verified,
            benchmark_seeds.select("passage", "item_id").distinct(),
            ["passage"],
        )
        .groupBy("key", "item_id")
        .agg(
            F.min("first_word").alias("first_word"),
            F.max("last_word").alias("last_word"),
        )
    )


def _matched_words(config: SpacedSeeds) -> Column:
    """Return a one-element array with a bitmask of the matching context words in leaked windows."""
    bits = lit([1 << pos for pos in range(config.lead + config.window)]).cast(
        "array<bigint>"
    )
    expected = col("expected")
    zero = lit(0).cast("bigint")
    match_bits = transform(
        "context", lambda word, i: when(word == expected[i], bits[i])
    )
    context_mask = aggregate(
        array_compact(match_bits), zero, lambda acc, bit: acc + bit
    )

    def keep_leaked_windows(match_mask: Column) -> Column:
        leak_mask = zero
        for start in range(config.lead + 1):
            window_matches = match_mask.bitwiseAND(((1 << config.window) - 1) << start)
            is_leaked = bit_count(window_matches) >= col("needed")
            leak_mask = leak_mask.bitwiseOR(
                when(is_leaked, window_matches).otherwise(0)
            )
        return leak_mask

    return transform(array(context_mask), keep_leaked_windows)


def _build_bloom_filter(passages: DataFrame) -> np.ndarray:
    """Build a Bloom filter of the passage seeds, stored as an array of 64-bit words."""
    log2_size = min(
        _MAX_FILTER_POWER, (passages.count() * _BLOOM_WORDS_PER_SEED).bit_length()
    )
    bits = " | ".join(
        f"shiftleft(1L, int(seed >> {shift} & 63))" for shift in _BLOOM_HASH_SHIFTS
    )
    word_index = col("seed").bitwiseAND((1 << log2_size) - 1)
    indices, values = (
        passages.groupBy(word_index).agg(expr(f"bit_or({bits})")).toArrow().columns
    )
    bloom_filter = np.zeros(1 << log2_size, np.int64)
    bloom_filter[indices.to_numpy()] = values.to_numpy()
    return bloom_filter


def _probe_bloom_filter(hashes: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that may be in the Bloom filter."""
    entries = bloom_filter[hashes & (len(bloom_filter) - 1)]
    indices = np.flatnonzero(entries != 0)
    for shift in _BLOOM_HASH_SHIFTS:
        indices = indices[entries[indices] >> (hashes[indices] >> shift & 63) & 1 == 1]
    return indices


def _explode_seeds(config: SpacedSeeds, wanted: Broadcast | None) -> Column:
    return inline(
        batch_column(
            partial(_extract_seeds, config, wanted), _SEEDS_TYPE, text_or_empty()
        )
    )


def _extract_seeds(
    config: SpacedSeeds, wanted: Broadcast | None, texts: pa.Array
) -> pa.Array:
    """Extract each text's seeds, pruned by the Bloom filter ``wanted`` if provided.

    Each seed's context starts at word index ``first`` and is null-padded outside the text.
    """
    word_hashes, offsets = _hash_normalized_words(texts)
    candidates = []
    for mask in config.masks:
        hashes = pattern_hashes(word_hashes, _mask_positions(mask)).view(np.int64)
        positions = (
            np.arange(len(word_hashes))
            if wanted is None
            else _probe_bloom_filter(hashes, wanted.value)
        )
        rows = np.searchsorted(offsets, positions, "right") - 1
        in_bounds = positions + len(mask) <= offsets[rows + 1]
        candidates.append(np.stack([rows, positions, hashes[positions]])[:, in_bounds])
    candidates = np.concatenate(candidates, axis=1)
    rows, positions, hashes = candidates[:, np.argsort(candidates[1], kind="stable")]
    context_idx = positions[:, None] + np.arange(-config.lead, config.window)
    is_padding = (context_idx < offsets[rows, None]) | (
        context_idx >= offsets[rows + 1, None]
    )
    context = np.ma.masked_array(
        word_hashes.take(context_idx, mode="clip").astype(np.int32), is_padding
    )
    seed_records = record(
        seed=hashes,
        first=(positions - config.lead - offsets[rows]).astype(np.int32),
        n_words=np.diff(offsets)[rows].astype(np.int32),
        context=matrix_to_list_array(context),
    )
    return to_list_array(seed_records, np.searchsorted(rows, np.arange(len(offsets))))


def _hash_normalized_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a hash per lowercased alphanumeric word, and each text's offset into the hashes."""
    lowercased = TextBuffer.of(pc.utf8_lower(texts))
    data = lowercased.data
    is_word_byte = in_range(data, "a", "z") | in_range(data, "0", "9") | (data >= 0x80)
    # In UTF-8, Latin-1 symbols start with C2. General and CJK punctuation (typographic quotes,
    # dashes and spaces) start with E2 80 and E3 80.
    symbols = np.flatnonzero(data == 0xC2)
    punctuation = np.flatnonzero((data[:-1] | 1 == 0xE3) & (data[1:] == 0x80))
    is_word_byte[symbols[:, None] + np.arange(2)] = False
    is_word_byte[punctuation[:, None] + np.arange(3)] = False
    starts, ends = runs(is_word_byte)
    return span_hashes(data, starts, ends), lowercased.firsts(starts)
