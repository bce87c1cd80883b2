"""Test pair counts, frequent itemsets and PageRank against brute-force implementations."""

from collections import Counter, defaultdict
from itertools import combinations_with_replacement, permutations

import numpy as np
import pytest

from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_rows_equal,
    edge_case_sales,
    connect_duckdb,
    make_df,
    sale,
)
from tillroll.operators.products import itemsets, pair_counts, queries
from tillroll.operators.products.centrality import product_centrality
from tillroll.operators.products.itemsets import frequent_itemsets
from tillroll.scaling.scratch import materialize

BASKETS = {
    "awkward": [row["product"] for row in edge_case_sales()],
    "two sides and loners": ["Hub, A"] * 30
    + ["Hub, B", "C, D", "Lone", "Alone, Alone", ""],
    "no links": ["A", "B"] * 10,
    "nothing": [],
}


def product_sets(basket_strings) -> list[set[str]]:
    return [set(text.split(", ")) - {""} for text in basket_strings]


def expected_itemsets(baskets: list[set[str]]) -> list[tuple]:
    baskets_by_product = defaultdict(set)
    min_count = max(10, len(baskets) / 1000)
    for basket_id, basket in enumerate(baskets):
        for product in basket:
            baskets_by_product[product].add(basket_id)

    def extend(prefix, basket_ids, candidates):
        matches = [
            (product, basket_ids & baskets_by_product[product])
            for product in candidates
        ]
        frequent = [(product, ids) for product, ids in matches if len(ids) >= min_count]
        for i, (product, ids) in enumerate(frequent, 1):
            yield ", ".join([*prefix, product]), len(prefix) + 1, len(ids), len(
                ids
            ) / len(baskets)
            yield from extend(
                [*prefix, product], ids, [candidate for candidate, _ in frequent[i:]]
            )

    return list(extend([], set(range(len(baskets))), sorted(baskets_by_product)))


def expected_page_ranks(baskets: list[set[str]]) -> list[tuple]:
    products = sorted(set().union(*baskets))
    if not products:
        return []
    cooccurrences = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    weights = np.array(
        [[cooccurrences[a, b] for b in products] for a in products], float
    )
    transition = np.where(weights.any(axis=1, keepdims=True), weights, 1)
    transition = 0.85 * transition / transition.sum(axis=1, keepdims=True) + 0.15 / len(
        products
    )
    ranks = np.linalg.matrix_power(transition, 256)[0]
    return list(zip(products, (weights > 0).sum(axis=1).tolist(), ranks.tolist()))


@pytest.fixture(scope="module")
def sample_baskets(data_dir) -> list[set[str]]:
    rows = (
        connect_duckdb(data_dir).sql("SELECT product FROM pos_transactions").fetchall()
    )
    return product_sets(text for (text,) in rows)


@pytest.mark.parametrize("with_repeats", [False, True])
def test_pair_counts_are_independent_of_batch_and_buffer_size(
    spark, settings, monkeypatch, with_repeats
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    monkeypatch.setattr(pair_counts, "_TEXT_BYTES", 1)
    monkeypatch.setattr(pair_counts, "_PENDING_BYTES", 500)
    basket_strings = [*BASKETS["awkward"], *[""] * 30, ", ".join(map(str, range(250)))]
    expected = Counter()
    for text in basket_strings:
        product_counts = Counter(filter(None, text.split(", ")))
        for a, b in combinations_with_replacement(sorted(product_counts), 2):
            expected[a, b] += (
                product_counts[a] * product_counts[b] if with_repeats else 1
            )
    sales_df = make_df(spark, [sale(product=text) for text in basket_strings])
    counts_df = pair_counts.count_product_pairs(sales_df, with_repeats=with_repeats)
    assert_rows_equal(counts_df, [(*pair, count) for pair, count in expected.items()])


def test_itemsets_on_sample_data(spark, data_dir, sample_baskets):
    assert_rows_equal(
        queries.frequent_itemsets(spark, data_dir), expected_itemsets(sample_baskets)
    )


def test_itemsets_deduplicate_baskets_differing_only_in_infrequent_products(
    spark, monkeypatch
):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(itemsets, "materialize", materialize_spy)
    basket_strings = [f"A, B, C, D, Rare {i}" for i in range(200)]
    itemsets_df = frequent_itemsets(
        make_df(spark, [sale(product=text) for text in basket_strings])
    )
    assert_rows_equal(itemsets_df, expected_itemsets(product_sets(basket_strings)))
    assert 0 < sum(df.count() for df in materialized_dfs) < 10


def test_bundle_rules_on_sample_data(spark, data_dir, sample_baskets):
    counts = {
        frozenset(row[0].split(", ")): row[2]
        for row in expected_itemsets(sample_baskets)
    }
    expected = []
    for itemset, count in counts.items():
        for item in itemset if len(itemset) > 1 else ():
            confidence = count / counts[itemset - {item}]
            lift = confidence * len(sample_baskets) / counts[frozenset([item])]
            expected.append(
                (", ".join(sorted(itemset - {item})), item, count, confidence, lift)
            )
    assert_rows_equal(
        queries.bundle_rules(spark, data_dir),
        [row for row in expected if row[3] >= 0.2],
    )


def test_centrality_on_sample_data(spark, data_dir, sample_baskets):
    assert_rows_equal(
        queries.product_centrality(spark, data_dir), expected_page_ranks(sample_baskets)
    )


@pytest.mark.parametrize("case", BASKETS)
def test_itemsets_on_edge_case_baskets(spark, settings, case):
    settings(CLUSTER_LIKE_CONF)
    sales_df = make_df(spark, [sale(product=text) for text in BASKETS[case]])
    assert_rows_equal(
        frequent_itemsets(sales_df), expected_itemsets(product_sets(BASKETS[case]))
    )


@pytest.mark.parametrize("case", BASKETS)
def test_centrality_on_edge_case_baskets(spark, case):
    sales_df = make_df(spark, [sale(product=text) for text in BASKETS[case]])
    assert_rows_equal(
        product_centrality(sales_df), expected_page_ranks(product_sets(BASKETS[case]))
    )


def test_centrality_on_large_sparse_graph_is_within_tolerance(spark):
    pairs = np.random.default_rng(1).integers(0, 2500, (20_000, 2))
    weights = np.zeros((2500, 2500))
    np.add.at(weights, tuple(pairs[pairs[:, 0] != pairs[:, 1]].T), 1)
    transition, expected = (weights + weights.T) / (weights + weights.T).sum(
        axis=0
    ), np.zeros(2500)
    for _ in range(200):
        expected = 0.85 * (transition @ expected) + 0.15 / 2500
    sales_df = make_df(spark, [sale(product=f"{a}, {b}") for a, b in pairs])
    actual = product_centrality(sales_df).collect()
    assert len(actual) == 2500
    assert (
        sum(abs(rank - expected[int(product)]) for product, _, rank in actual) <= 1e-10
    )
