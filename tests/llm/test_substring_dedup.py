"""Tests for suffix sorting and substring deduplication against brute-force references."""

import random
import re
from collections import Counter
from itertools import compress

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as trials
from hypothesis import strategies as st

from tests.llm.support import (
    assert_same_rows,
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import CLUSTER_LIKE_CONF
from tillroll.llm.batches import sizes_to_offsets
from tillroll.llm.substring_dedup import drop_repeated_substrings
from tillroll.llm.suffix_order import sorted_suffixes

PIECES = [
    b"a",
    b"\0",
    b"\xff",
    b"ab" * 20,
    *(generate_text(12, seed).encode() for seed in range(4)),
]


def brute_force_dedup(rows, window_size: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[i : i + window_size]
        for text in texts
        for i in range(len(text) - window_size + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        keep_mask = bytearray(b"\1" * len(text))
        for i in range(len(text) - window_size + 1):
            if window_counts[text[i : i + window_size]] > 1:
                keep_mask[i : i + window_size] = bytes(window_size)
        spans = [match.span() for match in re.finditer(b"\0+", keep_mask)]
        results.append((doc_id, len(text), spans, bytes(compress(text, keep_mask))))
    return results


def count_copied_bytes(rows, window_size: int) -> dict[int, int]:
    seen, counts = set(), {}
    for doc_id, text in sorted(set(rows)):
        data = (text or "").encode()
        windows = [
            data[i : i + window_size] for i in range(len(data) - window_size + 1)
        ]
        copied_mask = bytearray(len(data))
        for i, window in enumerate(windows):
            if window in seen:
                copied_mask[i : i + window_size] = b"\1" * window_size
        seen.update(windows)
        counts[doc_id] = sum(copied_mask)
    return counts


def run_dedup(spark, rows, *args) -> list[tuple]:
    deduped_df = drop_repeated_substrings(
        with_conflicting_columns(documents(spark, rows)), *args
    )
    return [
        (doc_id, size, [*map(tuple, spans)], kept)
        for doc_id, size, spans, kept in deduped_df.collect()
    ]


@trials(max_examples=150, deadline=None, derandomize=True)
@given(
    st.lists(st.lists(st.sampled_from(PIECES), max_size=12).map(b"".join), max_size=5)
)
def test_sorted_suffixes_matches_naive_sort(texts):
    texts = [*texts, PIECES[-1][:-3]]
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = sizes_to_offsets([*map(len, texts)])
    suffixes = [text[i:] for text in texts for i in range(len(text))]
    order = sorted_suffixes(data, offsets, np.arange(len(data)))
    assert [suffixes[i] for i in order] == sorted(suffixes)


def test_removes_only_repeats_of_at_least_min_length(spark):
    exact, short = (
        generate_text(200, seed).encode("ascii", "ignore").decode() for seed in (1, 2)
    )
    texts = [
        f"<{exact[:400]}>",
        f"[{exact[:400]}]",
        f"<{short[:399]}>",
        f"[{short[:399]}]",
    ]
    texts += [
        "y" * 400,
        "z" * 401,
        "né" * 300,
        generate_text(90, 3) + generate_text(50, 4) + generate_text(90, 3),
    ]
    # A passage split across adjacent rows must not count as a duplicate of the full passage.
    texts += [short[500:1000], short[500:750], short[750:1000]]
    rows = [*enumerate(texts), *edge_case_rows()]
    assert_same_rows(run_dedup(spark, rows), brute_force_dedup(rows, 400))


def test_splitting_oversized_groups_preserves_results(spark, settings):
    settings(CLUSTER_LIKE_CONF)
    rng = random.Random(1)
    passage = generate_text(40, 1)

    def generate_noise() -> str:
        return "".join(rng.choices("ab", k=rng.randint(0, 40)))

    rows = [
        (
            doc_id,
            generate_noise() + passage[: rng.choice([30, 55, 200])] + generate_noise(),
        )
        for doc_id in range(90)
    ]
    rows += [(100 + i, f"{passage[:i]}#{passage[i:]}") for i in range(0, 200, 7)]
    rows += rows[:5]
    assert_same_rows(run_dedup(spark, rows, 60, 3), brute_force_dedup(rows, 60))


def test_only_passages_from_earlier_documents_count_as_copied(spark):
    # Synthetic test data.
    shared_text, self_repeated_text = (
        random.Random(seed).randbytes(250).hex() for seed in (1, 2)
    )
    rows = [
        (3, f"[{shared_text}|{shared_text}]"),
        (-1, f"<{shared_text}>"),
        (-1, f"<{shared_text}>"),
        (None, shared_text),
    ]
    rows += [
        (4, f"{self_repeated_text}|{self_repeated_text}"),
        (5, f"({shared_text[:399]})"),
        (6, None),
    ]
    deduped_df = drop_repeated_substrings(documents(spark, rows), count_copied=True)
    expected = [
        (3, 3, 1000),
        *[(-1, 0, 0)] * 2,
        (None, 0, 500),
        (4, 1, 0),
        (5, 401, 0),
        (6, 0, 0),
    ]
    assert_same_rows(
        deduped_df.selectExpr("doc_id", "length(kept)", "n_copied"), expected
    )


@pytest.mark.parametrize("group_segments", [3, 256])
def test_copied_byte_counts_are_exact_with_and_without_group_splitting(
    spark, settings, group_segments
):
    settings(CLUSTER_LIKE_CONF)
    # Synthetic test data: overlapping slices of one passage, plus duplicates of those texts.
    rng = random.Random(2)
    passage = generate_text(300, 2)
    starts = [rng.choices(range(0, len(passage), 9), k=3) for _ in range(60)]
    texts = [
        "#".join(passage[i : i + rng.randint(50, 120)] for i in doc_starts * 2)
        for doc_starts in starts
    ]
    texts += [
        *texts[:20],
        *[f"<{generate_text(40, 3)}>", f"[{generate_text(40, 3)}]"] * 2,
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    deduped_df = drop_repeated_substrings(
        documents(spark, rows), 60, group_segments, count_copied=True
    )
    copied_counts = count_copied_bytes(rows, 60)
    expected = [
        (doc_id, kept, copied_counts[doc_id])
        for doc_id, _, _, kept in brute_force_dedup(rows, 60)
    ]
    assert_same_rows(deduped_df.select("doc_id", "kept", "n_copied"), expected)


def test_detects_repeat_spanning_block_boundary(spark):
    large_text = random.Random(1).randbytes(600_000).hex()
    boundary = 1 << 20
    actual = sorted(
        run_dedup(
            spark,
            [(1, large_text), (2, f"<{large_text[boundary - 300 : boundary + 600]}>")],
        )
    )
    assert [row[2] for row in actual] == [
        [(boundary - 300, boundary + 600)],
        [(1, 901)],
    ]


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, "abcab"), (2, "xcay"), (3, "zzz")]]
)
def test_tiny_corpora(spark, rows):
    assert_same_rows(run_dedup(spark, rows, 2), brute_force_dedup(rows, 2))
