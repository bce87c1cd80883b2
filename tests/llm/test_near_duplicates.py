"""Tests for MinHash near-duplicate grouping against exact pairwise Jaccard similarity."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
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
from tillroll.llm.minhash import MinHash
from tillroll.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups


def shingles(text: str | None) -> set:
    tokens = (text or "").encode().lower().split()
    return {tuple(tokens[i : i + 5]) for i in range(max(1, len(tokens) - 4))} - {()}


def brute_force_groups(rows, threshold_pct: int) -> list[tuple]:
    shingle_sets, groups = [shingles(text) for _, text in rows], list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            groups = [groups[a] if group == groups[b] else group for group in groups]
    results = []
    for (doc_id, _), doc_shingles, group in zip(rows, shingle_sets, groups):
        member_ids = (
            row[0]
            for row, row_group in zip(rows, groups)
            if row_group == group and row[0] is not None
        )
        min_id = min(member_ids, default=None)
        results.append((doc_id, len(doc_shingles), min_id, doc_id == min_id))
    return results


def replace_random_words(
    original: list[str], num_edits: int, rng: random.Random
) -> str:
    positions = set(rng.sample(range(len(original)), num_edits))
    return " ".join(
        f"edit{i}" if i in positions else word for i, word in enumerate(original)
    )


def near_threshold_texts() -> list[str]:
    """Generate a large near-threshold group, a transitive chain, boilerplate and boundary cases."""
    rng = random.Random(1)
    base_words = words(150, 1)
    chain_words = words(400, 2)
    texts = [
        replace_random_words(base_words, rng.choice([1, 2, 2, 3, 4]), rng)
        for _ in range(120)
    ]
    texts += [" ".join(chain_words[i : i + 100]) for i in range(0, 300, 6)]
    texts += [
        f"{generate_text(100, 3)} {generate_text(25, 10 + seed)}" for seed in range(40)
    ]
    texts += [" ".join(words(104, 4)[:size]) for size in (104, 89)]
    texts += [" ".join(words(104, 5)[:size]) for size in (104, 88)]
    texts += ["Two  Words", "two\twords\n", "two words two", "É", "é"]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("block", [400, 7])
def test_groups_match_brute_force(spark, settings, block):
    settings(CLUSTER_LIKE_CONF if block == 7 else {})
    rows = [*enumerate(near_threshold_texts()), *edge_case_rows(), (None, "one")]
    docs = with_conflicting_columns(documents(spark, rows))
    assert_same_rows(
        near_duplicate_groups(docs, MinHash(percent=85), block),
        brute_force_groups(rows, 85),
    )


def test_signatures_estimate_jaccard_similarity():
    tokens = words(300, 1)
    texts = [" ".join(tokens[:200]), " ".join(tokens[50:250])]
    signatures = MinHash().full_sets(pa.array(texts)).field("signature").to_pylist()
    a, b = map(shingles, texts)
    estimated_jaccard = np.equal(
        *(np.frombuffer(signature, np.uint32) for signature in signatures)
    ).mean()
    assert estimated_jaccard == pytest.approx(len(a & b) / len(a | b), abs=0.12)
    assert 0.5 * 160 < MinHash().least_agreement() < 0.7 * 160


def test_keeps_exactly_one_row_per_group(spark):
    original = generate_text(200, 1)
    duplicates = [
        (5, f"{original} end"),
        (5, f"{original} end"),
        (6, original),
        (None, original),
    ]
    docs = with_conflicting_columns(documents(spark, [*edge_case_rows(), *duplicates]))
    assert_filtered(
        drop_near_duplicates(docs), docs, [*set(edge_case_rows()), duplicates[0]]
    )


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
