"""Tests for quality rules against plain Python. Low-quality texts are corrupted synthetic prose."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tests.llm.support import (
    assert_filtered,
    assert_same_rows,
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
    words,
)
from tillroll.llm.quality_rules import (
    drop_low_quality,
    fit_references,
    jensen_shannon_distance,
    evaluate_corpus,
    evaluate_quality,
    reference_table,
)

GERMAN_WORDS = (
    "der die und den von zu das mit sich des auf für ist im dem nicht".split()
)
LOW_QUALITY_TEXTS = {
    1001: generate_text(200, 1).upper(),
    1002: " ".join(f"{word}###" for word in words(200, 2)),
    1003: " ".join(word for word in words(300, 3) if len(word) > 5),
    1004: " ".join(str(number * 7919) for number in range(200)),
}


def expected_base_counts(text: str | None) -> tuple:
    def split_words(segment: str) -> list[str]:
        return re.findall(r"[^\x20\x09-\x0D]+", segment)

    text = text or ""
    tokens = split_words(text)
    lines = list(filter(split_words, text.split("\n")))
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    base_failed = len(tokens) < 10 or 100 * len(repeated_positions) > 20 * len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def with_language(df, lang: str | None):
    return df.withColumn("lang", lit(lang).cast("string"))


def make_documents_df(spark, text_lang_pairs: list[tuple[str, str | None]]):
    rows = [(doc_id, *pair) for doc_id, pair in enumerate(text_lang_pairs)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string")


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a two-language corpus; about a third of the English rows repeat one low-quality text."""
    english_rows = [(doc_id, generate_text(300, doc_id)) for doc_id in range(40)] + [
        (99, LOW_QUALITY_TEXTS[1001])
    ] * 20
    german_rows = [
        (doc_id, generate_text(300, doc_id, GERMAN_WORDS)) for doc_id in range(100, 130)
    ]
    corpus = with_language(documents(spark, english_rows + edge_case_rows()), "en")
    corpus = corpus.union(with_language(documents(spark, german_rows), "de"))
    corpus = corpus.union(with_language(documents(spark, german_rows[:3]), "rare"))
    corpus = corpus.union(with_language(documents(spark, german_rows), None))
    return with_conflicting_columns(corpus)


@pytest.fixture(scope="module")
def references(corpus):
    return fit_references(corpus)


def test_fits_one_reference_per_frequent_language(references):
    assert [reference.lang for reference in references] == ["de", "en"]
    assert {"der", "die", "und"} <= set(references[0].common_words[:7])


def test_evaluate_corpus_matches_separate_fit_and_evaluate(corpus, references):
    assert_same_rows(
        evaluate_corpus(corpus), evaluate_quality(corpus, references).collect()
    )


def test_corpus_without_languages_falls_back_to_base_rules(spark):
    assert evaluate_corpus(documents(spark, [])).collect() == []
    result_df = evaluate_corpus(
        documents(spark, [(1, LOW_QUALITY_TEXTS[1001]), (2, None)])
    )
    assert_same_rows(result_df.select("doc_id", "kept"), [(1, True), (2, False)])


def test_base_counts_match_python_implementation(spark, references):
    texts = [
        "a b c d e",
        "a a a a a a",
        "a b c d e x a b c d e " + " ".join(words(39, 1)),
        "a b c d e x a b c d e " + " ".join(words(38, 1)),
        "ab c d e f a bc d e f",
        "x\n\n \nx\nx \nx\r\n \nx\n<a|b> #*$%& \u0085\n\u0085\n\u0085",
        *(
            " ".join(words(150, seed, ["a", "b"])[::2]).replace("ba", " a a ")
            for seed in range(9)
        ),
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    results = evaluate_quality(
        with_conflicting_columns(documents(spark, rows)), references
    ).collect()
    assert_same_rows(
        (row[:7] for row in results),
        ((doc_id, *expected_base_counts(text)) for doc_id, text in rows),
    )
    assert not any(row.kept and row.base_failed for row in results)


def test_drops_only_low_quality_texts_regardless_of_language_label(spark, references):
    clean_rows = [
        (doc_id, generate_text(50 + 10 * doc_id, 500 + doc_id)) for doc_id in range(30)
    ]
    clean_rows += [
        (30, generate_text(200, 1, GERMAN_WORDS)),
        (None, generate_text(99, 2)),
        *[(31, generate_text(99, 3))] * 2,
    ]
    docs = with_language(
        documents(spark, [*clean_rows, *LOW_QUALITY_TEXTS.items(), (32, None)]), "en"
    )
    docs = with_conflicting_columns(docs)
    assert_filtered(drop_low_quality(docs, references), docs, clean_rows)


def test_word_distance_is_skipped_for_short_texts_and_unknown_languages(
    spark, references
):
    short_df = with_language(
        documents(spark, [(1, " ".join(LOW_QUALITY_TEXTS[1001].split()[:12]))]), "en"
    )
    unknown_lang_df = with_language(
        documents(spark, [(2, LOW_QUALITY_TEXTS[1003])]), "rare"
    )
    result_df = evaluate_quality(short_df.union(unknown_lang_df), references)
    result_df = result_df.selectExpr(
        "doc_id", "kept", "character_distance IS NULL", "word_distance"
    )
    assert_same_rows(result_df, [(1, True, True, None), (2, True, False, None)])


def test_word_distance_applies_to_low_resource_languages_and_unlabelled_texts(spark):
    # Each of the 120 synthetic languages accounts for less than 1% of the rows.
    stems = [first + second for first in "abcdefghijkl" for second in "qrstuvwxyz"]
    vocab_by_lang = {
        f"x{stem}": [stem + suffix for suffix in "klmnopqrst"] for stem in stems
    }
    clean_rows = [
        (generate_text(150, seed, vocab_by_lang[lang]), lang)
        for lang in vocab_by_lang
        for seed in range(10)
    ]
    clean_rows += [(generate_text(150, seed), "en") for seed in range(100)]
    clean_rows += [
        (generate_text(150, 77, vocab_by_lang["xaq"]), lang) for lang in (None, "en")
    ] + [(generate_text(150, 7), None)]
    low_quality_rows = [
        (LOW_QUALITY_TEXTS[1003], lang) for lang in (*vocab_by_lang, "en", None)
    ]
    docs = make_documents_df(spark, clean_rows + low_quality_rows)
    expected = [(doc_id,) for doc_id in range(len(clean_rows))]
    assert_same_rows(evaluate_corpus(docs).filter("kept").select("doc_id"), expected)
    assert_same_rows(
        drop_low_quality(docs, reference_table(docs)).select("doc_id"), expected
    )


def test_rare_low_quality_language_does_not_weaken_filtering_of_others(spark):
    clean_rows = [(generate_text(60, seed), "en") for seed in range(1200)]
    low_quality_rows = [
        (text, lang) for text in LOW_QUALITY_TEXTS.values() for lang in ("en", None)
    ]
    rare_lang_rows = [
        (text, f"x{text_id}") for text_id, text in LOW_QUALITY_TEXTS.items()
    ] * 10
    results = evaluate_corpus(
        make_documents_df(spark, low_quality_rows + rare_lang_rows + clean_rows)
    ).collect()
    assert [row.kept for row in results if row.doc_id < len(low_quality_rows)] == [
        False
    ] * len(low_quality_rows)


def test_jensen_shannon_distance(spark):
    pairs = [
        ([0.5, 0.5, 0.0], [0.5, 0.5, 0.0]),
        ([1.0, 0.0], [0.0, 1.0]),
        ([1.0, 0.0], [0.5, 0.5]),
    ]
    distances = (
        spark.range(1)
        .select(*(jensen_shannon_distance(lit(a), b) for a, b in pairs))
        .first()
    )
    assert list(distances) == pytest.approx(
        [0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))]
    )


def test_evaluation_plan_has_no_shuffle_or_python_udf(spark, references, capsys):
    evaluate_quality(
        spark.range(3).selectExpr("id doc_id", "string(id) text"), references
    ).explain()
    assert not re.search("Exchange|Python|Arrow", capsys.readouterr().out)


def test_empty_reference_corpus_falls_back_to_base_rules(spark):
    empty_df = with_language(documents(spark, []), "en")
    assert fit_references(empty_df) == [] == evaluate_quality(empty_df, []).collect()
    docs = documents(spark, [(1, LOW_QUALITY_TEXTS[1001]), (2, "too short")])
    assert_same_rows(drop_low_quality(docs, []).select("doc_id"), [(1,)])
