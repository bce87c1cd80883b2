"""Test refund matching against a LIFO reference with one stack per customer and product."""

from collections import defaultdict

from tests.support import (
    CLUSTER_LIKE_CONF,
    as_tuple,
    assert_rows_equal,
    edge_case_sales,
    connect_duckdb,
    make_df,
)
from tillroll.operators.products.queries import refund_matching
from tillroll.operators.products.returns import match_refunds


def expected_matches(sales) -> list[tuple]:
    events = [
        (txn_ts, cost < 0, txn_id, customer, product)
        for txn_id, txn_ts, customer, products, _, cost, *_ in set(sales)
        for product in set(products.split(", ")) - {""}
        if cost
    ]
    unmatched_sales, matches = defaultdict(list), []
    for txn_ts, is_refund, txn_id, *match_key in sorted(events):
        stack = unmatched_sales[tuple(match_key)]
        if not is_refund:
            stack.append((txn_id, txn_ts))
            continue
        sale_id, sold_at = stack.pop() if stack else (None, None)
        days_to_refund = sold_at and (txn_ts.date() - sold_at.date()).days
        matches.append((txn_id, txn_ts, *match_key, sale_id, sold_at, days_to_refund))
    return matches


def test_refund_matching_on_sample_data(spark, data_dir):
    expected = expected_matches(
        connect_duckdb(data_dir).sql("FROM pos_transactions").fetchall()
    )
    assert_rows_equal(refund_matching(spark, data_dir), expected)


def test_refund_matching_handles_ties_and_duplicates(spark, settings):
    settings(CLUSTER_LIKE_CONF)
    sales = edge_case_sales()
    assert_rows_equal(
        match_refunds(make_df(spark, sales)), expected_matches(map(as_tuple, sales))
    )
    assert match_refunds(make_df(spark, [])).isEmpty()
