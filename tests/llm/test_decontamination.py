"""Tests for spaced-seed decontamination against a brute-force search of all alignments."""

import random
import re
from collections import defaultdict
from itertools import combinations

import pytest

from tests.llm.support import (
    assert_filtered,
    assert_same_rows,
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import CLUSTER_LIKE_CONF
from tillroll.llm import decontamination
from tillroll.llm.decontamination import SpacedSeeds, drop_contaminated, find_leaks
from tillroll.scaling.scratch import materialize

BENCHMARK_ITEMS = [
    (item_id, " ".join(words(size, item_id)))
    for item_id, size in enumerate([6, 7, 11, 12, 40])
]


def brute_force_leaks(text: str | None, items) -> list[tuple]:
    doc_words = re.findall(r"\w+", (text or "").lower())
    matches = defaultdict(list)
    for item_id, item_text in items:
        item_words, positions_by_shift = item_text.split(), defaultdict(list)
        for pos, word in enumerate(doc_words):
            for item_pos in (
                i for i, item_word in enumerate(item_words) if item_word == word
            ):
                positions_by_shift[pos - item_pos].append(pos)
        for aligned_positions in positions_by_shift.values():
            for start in aligned_positions:
                window = [pos for pos in aligned_positions if start <= pos < start + 13]
                if len(item_words) >= 7 and len(window) >= min(11, len(item_words)):
                    matches[item_id] += window
    return sorted(
        (item_id, min(positions), max(positions))
        for item_id, positions in matches.items()
    )


def collect_leaks(spark, rows, items) -> list[tuple]:
    benchmark = with_conflicting_columns(documents(spark, items, "item_id"))
    results = find_leaks(
        with_conflicting_columns(documents(spark, rows)), benchmark
    ).collect()
    return [(row.doc_id, [tuple(leak) for leak in row.leaks]) for row in results]


def generate_mutated_passages(count: int) -> list[tuple[int, str]]:
    rng, rows = random.Random(1), []
    for doc_id in range(count):
        passage = rng.choice(BENCHMARK_ITEMS)[1].split()[rng.choice([0, 0, 1, 20]) :]
        mutation_rate = rng.choice([0, 0.1, 0.3])
        passage = [
            "other" if rng.random() < mutation_rate else word for word in passage
        ]
        prefix, suffix = (
            words(rng.choice([0, 3, 30]), seed) for seed in (100 + doc_id, 500 + doc_id)
        )
        rows.append((doc_id, " ".join(prefix + passage + suffix)))
    return rows


@pytest.mark.parametrize("filter_power", [22, 0], ids=["roomy filter", "full filter"])
def test_leaks_match_brute_force(spark, settings, monkeypatch, filter_power):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_POWER", filter_power)
    settings({} if filter_power else CLUSTER_LIKE_CONF)
    rows = generate_mutated_passages(150) + edge_case_rows()
    expected = [
        (doc_id, brute_force_leaks(text, BENCHMARK_ITEMS)) for doc_id, text in rows
    ]
    assert 30 < sum(bool(leaks) for _, leaks in expected) < 120
    assert_same_rows(collect_leaks(spark, rows, BENCHMARK_ITEMS), expected)


def test_detects_leaks_with_two_substitutions_but_not_three(spark):
    item_words = [f"w{i}" for i in range(13)]
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = (
        " ".join("x" if i in positions else item_words[i] for i in range(13))
        for positions in substitutions
    )
    actual = collect_leaks(spark, enumerate(texts), [(1, " ".join(item_words))])
    assert sorted(doc_id for doc_id, leaks in actual if leaks) == list(range(78))


def test_filtering_handles_case_punctuation_and_edge_case_items(spark):
    passage = BENCHMARK_ITEMS[4][1]
    contaminated_rows = [
        (1, f"{generate_text(20, 70)} “{passage.upper().replace(' ', '”, ')}"),
        (None, passage),
    ]
    items = [
        BENCHMARK_ITEMS[4],
        BENCHMARK_ITEMS[4],
        (None, BENCHMARK_ITEMS[3][1]),
        (8, None),
        (9, ""),
    ]
    docs = with_conflicting_columns(
        documents(
            spark,
            [*edge_case_rows(), *contaminated_rows * 2, (904, BENCHMARK_ITEMS[3][1])],
        )
    )
    assert_filtered(
        drop_contaminated(docs, documents(spark, items, "item_id")),
        docs,
        edge_case_rows(),
    )


def test_skewed_seeds_are_salted_when_benchmark_is_not_broadcast(
    spark, settings, monkeypatch, capsys
):
    def explain_and_materialize(df):
        df.explain()
        return materialize(df)

    settings(CLUSTER_LIKE_CONF)
    monkeypatch.setattr(decontamination, "materialize", explain_and_materialize)
    rows = [
        (
            doc_id,
            generate_text(30, doc_id + 10) if doc_id % 3 else BENCHMARK_ITEMS[3][1],
        )
        for doc_id in range(90)
    ]
    expected = [
        (doc_id, brute_force_leaks(text, BENCHMARK_ITEMS)) for doc_id, text in rows
    ]
    assert_same_rows(collect_leaks(spark, rows, BENCHMARK_ITEMS), expected)
    assert re.search(r"hashpartitioning\(seed#\w+, _salt", capsys.readouterr().out)


def test_empty_tables(spark):
    assert collect_leaks(spark, [(1, BENCHMARK_ITEMS[4][1])], []) == [(1, [])]
    assert collect_leaks(spark, [], BENCHMARK_ITEMS) == []


def test_rejects_masks_that_could_miss_a_leak():
    with pytest.raises(ValueError, match="no mask avoids"):
        SpacedSeeds(masks=("1111111", "1110100111"))
