"""Filter out documents that are too short, repetitive, or unlike any known language.

Each text is summarized by two histograms: characters by class, and words by frequency rank in a
language. Both are compared with per-language references using Jensen-Shannon distance. Evaluation
uses only built-in row-level expressions, so it needs no shuffle or Python UDF.

A text is compared with its declared language, the languages whose common words it matches best, and
all frequent languages. This stops a rare label containing only junk from passing unrelated texts.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    forall,
    from_json,
    greatest,
    least,
    length,
    lit,
    log2,
    map_from_entries,
    map_keys,
    median,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
    zip_with,
)

from tillroll.llm.corpus import text_or_empty
from tillroll.llm.text_statistics import (
    CHARACTER_CLASSES,
    character_counts,
    let,
    non_blank_lines,
    count_duplicates,
    count_words_in_repeated_ngrams,
    split_words,
)
from tillroll.scaling.joins import join_lookup
from tillroll.scaling.ordering import top_per_group
from tillroll.scaling.scratch import materialize, materialize_with_metrics

# Bins double in size: the most common word, the next 2, the next 4, and so on. Word frequency is
# roughly proportional to 1 / rank (Zipf's law), so the bins are balanced even for short texts.
_WORD_BINS = 5
_COMMON_WORD_CHARS = 5
_REPEAT_WINDOW = 5

# Exclude numbers, symbols and words with capitals, which do not help identify the language.
_COMMON_WORD_PATTERN = r"^[\p{Ll}\p{Lo}\p{Lm}\p{M}]+$"
_REFERENCE_LIST_TYPE = (
    "array<struct<lang: string, common_words: array<string>, character_shares: array<double>, "
    "word_shares: array<double>, is_frequent: boolean>>"
)

# The DataFrame returned by `reference_table`, or its collected rows.
type References = DataFrame | Sequence[LanguageReference]


@dataclass(frozen=True)
class LanguageReference:
    """A language's ranked common words and its typical character and word histograms."""

    lang: str
    common_words: tuple[str, ...]
    character_shares: tuple[float, ...]
    word_shares: tuple[float, ...]
    is_frequent: bool = True


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Distances range from 0 to 1 and apply only to sufficiently long texts.

    Word histograms of short texts are noisy, so the squared word distance threshold is increased
    by ``word_noise`` divided by the word count.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_character_distance: float = 0.35
    max_word_distance: float = 0.2
    word_noise: float = 3.0
    min_chars_for_distance: int = 200
    min_words_for_distance: int = 50


@dataclass(frozen=True)
class ReferenceSupport:
    """Minimum support required to fit a reference for a ``lang`` value.

    A reference is fitted on documents with at least ``min_words`` words and needs ``min_documents``
    of them, regardless of corpus size. The largest language and any with at least
    ``frequent_share`` of those documents are marked frequent and compared with every text.
    """

    min_documents: int = 10
    min_words: int = 50
    frequent_share: float = 0.01


def reference_table(
    documents: DataFrame, support: ReferenceSupport = ReferenceSupport()
) -> DataFrame:
    """Return the `LanguageReference` fields per ``lang``, or no rows if it is null or missing.

    Each share is the median over the language's documents, so junk and duplicates cannot skew a
    reference unless they make up most of that language.
    """
    texts = documents.select(_declared_language(documents), text_or_empty())
    vocabularies = _common_words(texts, support)

    def build_histograms(words: Column) -> Column:
        char_histogram = let(character_counts(col("text"), words), _character_histogram)
        declared = array(struct("lang", "common_words"))
        word_histograms = let(
            _filter_short_words(words),
            lambda short_words: _word_histograms(short_words, size(words), declared),
        )
        combined = concat(char_histogram, word_histograms[col("lang")])
        return when(size(words) >= support.min_words, combined)

    supported_texts = join_lookup(texts, vocabularies, ["lang"])
    return _aggregate_references(
        supported_texts, let(split_words(col("text")), build_histograms), vocabularies
    )


def fit_references(
    documents: DataFrame, support: ReferenceSupport = ReferenceSupport()
) -> list[LanguageReference]:
    """Collect `reference_table`, sorted by ``lang``, for inspection or reuse in a later run."""
    rows = sorted(reference_table(documents, support).collect())
    return [
        LanguageReference(lang, *map(tuple, arrays), is_frequent)
        for lang, *arrays, is_frequent in rows
    ]


def evaluate_quality(
    documents: DataFrame, references: References, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each document's counts, distances to the nearest references, and quality verdict.

    ``base_failed`` flags texts with too few words (including null and empty texts) or too many
    words in repeated 5-grams. Other texts are ``kept`` unless a distance exceeds its threshold. A
    distance is null, and never causes rejection, if the text is too short or there is no reference.
    The word distance is also null if ``lang`` names a language without a reference. A null, missing
    or incorrect ``lang`` is tolerated because the nearest language is used.
    """
    texts = documents.select("doc_id", _declared_language(documents), text_or_empty())
    evaluated = _with_languages(texts, references).select(
        "doc_id", _quality_verdict(rules).alias("verdict")
    )
    return evaluated.select("doc_id", "verdict.*")


def evaluate_corpus(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    support: ReferenceSupport = ReferenceSupport(),
) -> DataFrame:
    """Evaluate documents against references fitted on the same corpus.

    Equivalent to `fit_references` followed by `evaluate_quality`, but text metrics are computed
    once, materialized, and reused for both steps.
    """
    texts = documents.select("doc_id", _declared_language(documents), text_or_empty())
    vocabularies = _common_words(texts, support)
    metrics_df = materialize(
        _with_languages(texts, vocabularies).select(
            "doc_id", "lang", _text_metrics().alias("found")
        )
    )
    metrics = col("found")
    shares = concat(
        metrics["characters"], try_element_at(metrics["words"], col("lang"))
    )
    shares = when(metrics["base"]["n_words"] >= support.min_words, shares)
    with_references = _with_languages(
        metrics_df, _aggregate_references(metrics_df, shares, vocabularies)
    )
    return with_references.withColumn("verdict", _apply_rules(metrics, rules)).select(
        "doc_id", "verdict.*"
    )


def drop_low_quality(
    documents: DataFrame, references: References, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, unchanged."""
    df = documents.select(
        struct("*").alias("row"), _declared_language(documents), text_or_empty()
    )
    return (
        _with_languages(df, references)
        .filter(_quality_verdict(rules)["kept"])
        .select("row.*")
    )


def jensen_shannon_distance(
    shares: Column, reference: Column | Sequence[float]
) -> Column:
    """Return the Jensen-Shannon distance: 0 for identical distributions, 1 for disjoint ones."""

    def bin_divergence(observed: Column, expected: Column) -> Column:
        terms = (
            when(p > 0, p * log2(2 * p / (observed + expected)))
            for p in (observed, expected)
        )
        return reduce(add, map(zeroifnull, terms)) / 2

    reference_col = reference if isinstance(reference, Column) else lit(list(reference))
    divergence = aggregate(
        zip_with(shares, reference_col, bin_divergence), lit(0.0), _add
    )
    return sqrt(greatest(divergence, lit(0.0)))


def _aggregate_references(
    df: DataFrame, shares: Column, vocabularies: DataFrame
) -> DataFrame:
    """Aggregate ``shares`` (both histograms concatenated) into medians per ``lang``, skipping nulls."""
    n_classes = len(CHARACTER_CLASSES)
    # Rounding limits the aggregation state of each exact median to 1,001 counts.
    medians = [
        median(F.round(col("shares")[i], 3)) for i in range(n_classes + _WORD_BINS + 1)
    ]
    char_medians = array(*medians[:n_classes])
    word_medians = array(*medians[n_classes:])
    median_shares = (
        df.select("lang", shares.alias("shares"))
        .groupBy("lang")
        .agg(char_medians.alias("characters"), word_medians.alias("words"))
    )
    references = median_shares.join(vocabularies, "lang").select(
        "lang",
        "common_words",
        _normalize_shares(col("characters")).alias("character_shares"),
        _normalize_shares(col("words")).alias("word_shares"),
        "is_frequent",
    )
    return materialize(references)


def _with_languages(df: DataFrame, languages: References) -> DataFrame:
    """Add the array of all ``languages`` to each row, since its text may be in any of them."""
    if not isinstance(languages, DataFrame):
        languages_json = json.dumps([asdict(reference) for reference in languages])
        return df.withColumn(
            "languages", from_json(lit(languages_json), _REFERENCE_LIST_TYPE)
        )
    return df.withColumn("languages", languages.agg(collect_list(struct("*"))).scalar())


def _quality_verdict(rules: QualityRules) -> Column:
    return let(_text_metrics(), lambda metrics: _apply_rules(metrics, rules))


def _text_metrics() -> Column:
    """Compute a text's ``base`` counts, ``n_chars``, and ``characters`` and ``words`` histograms."""
    text = text_or_empty()

    def build_metrics(words: Column, counts: Column) -> Column:
        base_counts = {
            "n_words": size(words),
            "word_chars": counts["in_words"],
            "n_symbols": counts["symbols"],
            "n_dup_lines": count_duplicates(non_blank_lines(text)),
            "n_repeat_words": count_words_in_repeated_ngrams(words, _REPEAT_WINDOW),
        }
        fields = (
            count.cast("bigint").alias(name) for name, count in base_counts.items()
        )
        word_histograms = let(
            _filter_short_words(words),
            lambda short_words: _word_histograms(
                short_words, size(words), _candidate_languages(short_words)
            ),
        )
        return struct(
            struct(*fields).alias("base"),
            (counts["in_words"] + counts["spaces"]).alias("n_chars"),
            _character_histogram(counts).alias("characters"),
            word_histograms.alias("words"),
        )

    def metrics_from_words(words: Column) -> Column:
        return let(
            character_counts(text, words), lambda counts: build_metrics(words, counts)
        )

    return let(split_words(text), metrics_from_words)


def _apply_rules(metrics: Column, rules: QualityRules) -> Column:
    """Add the verdict and both distances to the base counts from `_text_metrics`."""
    base_counts = metrics["base"]
    n_words = metrics["base"]["n_words"]
    too_repetitive = (
        100 * base_counts["n_repeat_words"] > rules.max_repeat_percent * n_words
    )
    base_failed = (n_words < rules.min_words) | too_repetitive
    noise_tolerance = rules.word_noise / greatest(n_words, lit(1))

    def build_verdict(distances: Column) -> Column:
        is_char_outlier = zeroifnull(distances[0]) > rules.max_character_distance
        is_word_outlier = zeroifnull(distances[1]) > sqrt(
            rules.max_word_distance**2 + noise_tolerance
        )
        return (
            base_counts.withField("base_failed", base_failed)
            .withField("kept", ~(base_failed | is_char_outlier | is_word_outlier))
            .withField("character_distance", distances[0])
            .withField("word_distance", distances[1])
        )

    def char_distance(reference: Column) -> Column:
        return jensen_shannon_distance(
            metrics["characters"], reference["character_shares"]
        )

    def word_distance(reference: Column) -> Column:
        return jensen_shannon_distance(
            metrics["words"][reference["lang"]], reference["word_shares"]
        )

    def has_histogram(lang: Column) -> Column:
        return array_contains(map_keys(metrics["words"]), lang)

    candidates = F.filter(
        "languages", lambda reference: has_histogram(reference["lang"])
    )
    min_char_distance, min_word_distance = (
        array_min(transform(candidates, fn)) for fn in (char_distance, word_distance)
    )
    is_comparable = col("lang").isNull() | has_histogram(col("lang"))
    min_distances = array(
        when(metrics["n_chars"] >= rules.min_chars_for_distance, min_char_distance),
        when(
            (n_words >= rules.min_words_for_distance) & is_comparable, min_word_distance
        ),
    )
    return let(min_distances, build_verdict)


def _candidate_languages(words: Column) -> Column:
    """Select the ``languages`` that are declared, frequent, or the best match for ``words``."""

    def count_overlaps(informative_words: Column) -> Column:
        return transform(
            "languages",
            lambda language: size(
                array_intersect(informative_words, language["common_words"])
            ),
        )

    def select_candidates(overlaps: Column, max_overlap: Column) -> Column:
        def is_candidate(language: Column, index: Column) -> Column:
            is_best_match = (overlaps[index] == max_overlap) & (max_overlap > 0)
            return (
                language["is_frequent"]
                | language["lang"].eqNullSafe(col("lang"))
                | is_best_match
            )

        return F.filter("languages", is_candidate)

    counts = let(
        F.filter(array_distinct(words), lambda w: w.rlike(_COMMON_WORD_PATTERN)),
        count_overlaps,
    )
    candidates = let(
        counts,
        lambda overlaps: let(
            array_max(overlaps),
            lambda max_overlap: select_candidates(overlaps, max_overlap),
        ),
    )
    all_frequent = forall("languages", lambda language: language["is_frequent"])
    return when(all_frequent, col("languages")).otherwise(candidates)


def _word_histograms(words: Column, total: Column, languages: Column) -> Column:
    """Map each language to the text's histogram over that language's common words."""

    def build_entry(language: Column) -> Column:
        histogram = _word_histogram(words, total, language["common_words"])
        return struct(language["lang"].alias("lang"), histogram.alias("histogram"))

    return let(transform(languages, build_entry), map_from_entries)


def _character_histogram(counts: Column) -> Column:
    total = greatest(counts["in_words"] + counts["spaces"], lit(1))
    return array(*(counts[name] / total for name in CHARACTER_CLASSES))


def _word_histogram(words: Column, total: Column, common_words: Column) -> Column:
    """Return each common-word bin's share of ``total`` words, plus a final bin for all others."""

    def add_occurrences(acc: Column, word: Column) -> Column:
        return acc + size(words) - size(array_remove(words, word))

    def count_per_bin(matched_words: Column) -> Column:
        bins = (
            F.slice(common_words, 2**power, 2**power) for power in range(_WORD_BINS)
        )
        matched_bins = (array_intersect(bin_words, matched_words) for bin_words in bins)
        return array(
            *(
                aggregate(bin_words, lit(0), add_occurrences)
                for bin_words in matched_bins
            )
        )

    def to_shares(counts: Column) -> Column:
        all_counts = array_append(counts, total - aggregate(counts, lit(0), _add))
        return transform(all_counts, lambda count: count / greatest(total, lit(1)))

    return let(let(array_intersect(words, common_words), count_per_bin), to_shares)


def _common_words(texts: DataFrame, support: ReferenceSupport) -> DataFrame:
    """Return ranked short ``common_words`` and ``is_frequent`` per ``lang`` with enough documents."""
    has_min_words = col("text").rlike(rf"^\s*+(?:\S++\s*+){{{support.min_words}}}")
    doc_counts = (
        texts.dropna(subset="lang").filter(has_min_words).groupBy("lang").count()
    )
    supported_languages, thresholds = materialize_with_metrics(
        doc_counts.filter(col("count") >= support.min_documents),
        frequent=least(F.max("count"), F.sum("count") * support.frequent_share),
    )
    word_counts = (
        texts.dropna(subset="lang")
        .select("lang", explode(split_words(col("text"))).alias("word"))
        .filter(length("word") <= _COMMON_WORD_CHARS)
        .groupBy("lang", "word")
        .count()
    )
    order_by = [col("word").rlike(r"^[\p{L}\p{M}]+$").desc(), desc("count"), "word"]
    top_words = top_per_group(
        word_counts, ["lang"], order_by, 2**_WORD_BINS - 1, "rank"
    )
    ranked_words = sort_array(collect_list(struct("rank", "word")))["word"].alias(
        "ranked"
    )
    vocabularies = supported_languages.join(
        top_words.groupBy("lang").agg(ranked_words), "lang", "left"
    ).select(
        "lang",
        coalesce("ranked", array()).alias("common_words"),
        (col("count") >= lit(thresholds["frequent"])).alias("is_frequent"),
    )
    return materialize(vocabularies)


def _declared_language(documents: DataFrame) -> Column:
    declared = col("lang") if "lang" in documents.columns else lit(None)
    return declared.cast("string").alias("lang")


def _filter_short_words(words: Column) -> Column:
    return F.filter(words, lambda word: length(word) <= _COMMON_WORD_CHARS)


def _add(total: Column, value: Column) -> Column:
    return total + value


def _normalize_shares(shares: Column) -> Column:
    total = aggregate(shares, lit(0.0), _add)
    return transform(shares, lambda share: zeroifnull(try_divide(share, total)))
