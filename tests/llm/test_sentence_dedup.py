"""Tests for sentence-span deduplication against a sequential brute-force implementation."""

import random
import re
from itertools import accumulate, chain

from tests.llm.support import (
    assert_same_rows,
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import CLUSTER_LIKE_CONF
from tillroll.llm.sentence_dedup import SpanSize, drop_repeated_sentences
from tillroll.scaling.scratch import get_application_folder
from tillroll.storage import Storage

SENTENCE_PATTERN = re.compile(
    r"""(?=\S).*?(?:[.!?]["')\]]?(?=\s)|\S(?=[^\S\n]*\n))""", re.ASCII
)


def sentences(text: str | None) -> list[str]:
    return SENTENCE_PATTERN.findall(f"{text or ''}\n")


def brute_force_dedup(rows, span_size: SpanSize) -> list[tuple]:
    def meets_span_size(candidate: list[str]) -> bool:
        word_count = len(re.findall(r"\S+", " ".join(candidate), re.ASCII))
        return (
            word_count >= span_size.enough_words
            or len(candidate) >= span_size.sentences
            and word_count >= span_size.min_words
        )

    seen, results = set(), {}
    for row in sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0)):
        doc_sentences, removed_indices = sentences(row[1]), set()
        sentence_words = [
            re.findall(r"\S+", sentence, re.ASCII) for sentence in doc_sentences
        ]
        doc_words = list(chain(*sentence_words))
        word_offsets = [0, *accumulate(map(len, sentence_words))]
        for start in range(len(doc_sentences) - span_size.sentences + 1):
            end = start + span_size.sentences
            for window_start in range(
                max(0, word_offsets[end] - span_size.min_words), word_offsets[start] + 1
            ):
                if (
                    len(
                        window := doc_words[
                            window_start : window_start + span_size.min_words
                        ]
                    )
                    == span_size.min_words
                ):
                    dedup_key = (
                        tuple(doc_sentences[start:end]),
                        word_offsets[start] - window_start,
                        *window,
                    )
                    removed_indices.update(
                        range(start, end) if dedup_key in seen else ()
                    )
                    seen.add(dedup_key)
        for start in range(len(doc_sentences)):
            valid_ends = (
                end
                for end in range(start + 1, len(doc_sentences) + 1)
                if meets_span_size(doc_sentences[start:end])
            )
            if end := next(valid_ends, None):
                span = tuple(doc_sentences[start:end])
                removed_indices.update(range(start, end) if span in seen else ())
                seen.add(span)
        remaining_sentences = [
            sentence
            for i, sentence in enumerate(doc_sentences)
            if i not in removed_indices
        ]
        results[row] = (
            row[0],
            len(doc_sentences),
            len(removed_indices),
            remaining_sentences,
        )
    return [results[row] for row in rows]


def test_results_match_brute_force(spark, settings):
    settings(CLUSTER_LIKE_CONF)
    rng = random.Random(1)
    span_size = SpanSize(sentences=3, min_words=8, enough_words=14)
    endings = [".", "!", '?"', ".)", "\n", ". 3.5 é."]
    sentence_pool = [
        " ".join(words(1 + i * i % 15, i)) + endings[i % 6] for i in range(9)
    ]
    rows = [
        (
            doc_id,
            "".join(
                sentence + rng.choice([" ", "\t ", "\r\n"])
                for sentence in rng.choices(sentence_pool, k=9)
            ),
        )
        for doc_id in range(60)
    ]
    rows += edge_case_rows()
    actual = drop_repeated_sentences(
        with_conflicting_columns(documents(spark, rows)), span_size
    ).collect()
    assert_same_rows(
        ((*row[:3], sentences(row.text)) for row in actual),
        brute_force_dedup(rows, span_size),
    )


def test_keeps_duplicate_passage_only_in_first_document(spark):
    passage = generate_text(60, 1)
    long_sentence = " ".join(words(55, 2))
    rows = [
        (doc_id, f"Before {doc_id}. {passage} After {doc_id}.")
        for doc_id in range(10, 50)
    ]
    rows += [(None, passage), (1, f" Yes. No. Maybe.  \n{long_sentence}\n")]
    rows += [(2, f"Yes. No. Maybe. Own.\n{long_sentence}"), (3, None)]
    expected = [
        rows[0],
        *((doc_id, f"Before {doc_id}.\nAfter {doc_id}.") for doc_id in range(11, 50)),
    ]
    expected += [(None, ""), rows[41], (2, "Yes. No. Maybe. Own."), (3, "")]
    assert_same_rows(
        drop_repeated_sentences(documents(spark, rows)).select("doc_id", "text"),
        expected,
    )


def test_removes_short_sentences_with_enough_matching_context(spark):
    def make_text(
        doc_id: int,
        words_before: int,
        words_after: int,
        short_sentences: str = "Yes. No. Maybe. ",
    ) -> str:
        left_context = words(30, 1)[-words_before:]
        right_context = words(30, 2)[:words_after]
        return f"Own{doc_id} {' '.join(left_context)}. {short_sentences}{' '.join(right_context)} own{doc_id}."

    cases = [(1, 30, 30), (2, 11, 11), (3, 2, 20), (4, 11, 10), (5, 25, 25)]
    rows = [(case[0], make_text(*case)) for case in cases]
    expected = [
        rows[0],
        rows[3],
        *((cases[i][0], make_text(*cases[i], "")) for i in (1, 2, 4)),
    ]
    assert_same_rows(
        drop_repeated_sentences(documents(spark, rows)).select("doc_id", "text"),
        expected,
    )


def test_scratch_usage_is_below_text_size_for_short_sentences(spark):
    rng = random.Random(2)
    sentence_pool = [" ".join(words(5, seed)) + "." for seed in range(6)]
    texts = [" ".join(rng.choices(sentence_pool, k=150)) for _ in range(40)]
    rows = list(enumerate(texts * 2))
    drop_repeated_sentences(documents(spark, rows[:1]))
    baseline_bytes = Storage(spark).total_size(get_application_folder(spark))
    actual = drop_repeated_sentences(documents(spark, rows)).collect()
    assert Storage(spark).total_size(
        get_application_folder(spark)
    ) - baseline_bytes < sum(map(len, texts))
    assert_same_rows(
        ((*row[:3], sentences(row.text)) for row in actual),
        brute_force_dedup(rows, SpanSize()),
    )


def test_empty_input_and_null_text(spark):
    assert drop_repeated_sentences(documents(spark, [])).collect() == []
    assert_same_rows(
        drop_repeated_sentences(documents(spark, [(1, None)])), [(1, 0, 0, "")]
    )
