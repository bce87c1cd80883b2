"""Test sketch estimates and the audit sample against exact results."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.fixtures import sample_data_dir
from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_rows_equal,
    edge_case_sales,
    connect_duckdb,
    write_data_folder,
)
from tillroll.operators.estimates import queries, sketches
from tillroll.operators.quality.queries import stratified_audit_sample
from tillroll.operators.quality.sampling import draw_audit_sample
from tillroll.sources.datasets import read_sales


@pytest.fixture(scope="module", params=["sample", "awkward", "crowded"])
def folder(request, spark, tmp_path_factory) -> str:
    """Provide sample data, edge cases, or two cities whose customer counts far exceed sketch capacity."""
    if request.param == "sample":
        return sample_data_dir("sf0.1")
    folder = tmp_path_factory.mktemp(request.param)
    if request.param == "awkward":
        return write_data_folder(folder, edge_case_sales())
    spark.range(0, 300_000, 1, 6).selectExpr(
        "id AS transaction_id",
        "TIMESTAMP_NTZ '2024-12-01' + make_dt_interval(0, 0, int(id DIV 4)) AS txn_ts",
        "string(if(id % 3 = 0, floor(sqrt(id % 9973)), pmod(hash(id), 150000))) AS customer_name",
        "CAST(pmod(hash(id, 1), 1000000) / 100 AS decimal(18, 2)) AS total_cost",
        "'Cash' AS payment_method",
        "if(id % 7 < 5, 'Avon', '') AS city",
    ).write.parquet(f"{folder}/pos_transactions.parquet")
    return str(folder)


def query_exact_results(folder: str, sql: str, num_key_columns: int) -> dict:
    return {
        row[:num_key_columns]: row[num_key_columns:]
        for row in connect_duckdb(folder).sql(sql).fetchall()
    }


def test_distinct_customers(spark, folder):
    sql = """
        SELECT city, period, count(*), count(DISTINCT customer_name)
        FROM pos_transactions,
            unnest([strftime(txn_ts, '%Y-%m'), strftime(txn_ts, '%Y'), 'all']) AS periods(period)
        GROUP BY ALL"""
    expected = query_exact_results(folder, sql, 2)
    for city, period, sale_count, estimate in queries.approx_distinct_customers(
        spark, folder
    ).collect():
        exact_sale_count, customer_count = expected.pop((city, period))
        assert sale_count == exact_sale_count and abs(estimate - customer_count) <= max(
            2, 0.05 * customer_count
        )
    assert not expected


def test_sketches_from_separate_loads_are_mergeable(spark, data_dir):
    sales = read_sales(spark, data_dir)
    is_odd = col("total_items") % 2 == 1
    partials = [
        sketches.monthly_customer_sketches(sales.filter(predicate))
        for predicate in (is_odd, ~is_odd)
    ]
    merged_df = sketches.distinct_customers(partials[0].union(partials[1])).orderBy(
        "city", "period"
    )
    single_pass_df = queries.approx_distinct_customers(spark, data_dir).orderBy(
        "city", "period"
    )
    for actual, expected in zip(
        merged_df.collect(), single_pass_df.collect(), strict=True
    ):
        assert actual[:3] == expected[:3] and actual[3] == pytest.approx(
            expected[3], rel=0.02
        )


def test_ticket_percentiles(spark, folder):
    sql = """
        SELECT payment_method, year(txn_ts), list(total_cost ORDER BY total_cost)
        FROM pos_transactions GROUP BY ALL"""
    expected = query_exact_results(folder, sql, 2)
    for method, year, sale_count, *percentiles in queries.approx_ticket_percentiles(
        spark, folder
    ).collect():
        (costs,) = expected.pop((method, year))
        assert sale_count == len(costs) and percentiles == sorted(percentiles)
        for quantile, cost in zip((0.5, 0.9, 0.99), percentiles):
            min_rank = costs.index(cost) + 1
            tolerance = 0.001 * sale_count + 1
            assert (
                min_rank - tolerance
                <= quantile * sale_count
                <= min_rank + costs.count(cost) - 1 + tolerance
            )
    assert not expected


def test_frequent_customers(spark, folder):
    sql = """
        SELECT city, customer_name, sum(count(*)) OVER (PARTITION BY city), count(*)
        FROM pos_transactions GROUP BY city, customer_name"""
    expected = query_exact_results(folder, sql, 2)
    for city, name, total, estimate in queries.approx_frequent_customers(
        spark, folder
    ).collect():
        exact_total, frequency = expected.pop((city, name))
        assert (
            total == exact_total
            and frequency >= 0.003 * total
            and abs(estimate - frequency) <= 0.001 * total
        )
    assert all(
        frequency < 0.005 * exact_total for exact_total, frequency in expected.values()
    )


@pytest.mark.parametrize(
    "estimate", [sketches.ticket_percentiles, sketches.frequent_customers]
)
def test_sketches_are_merged_in_two_stages(spark, data_dir, capsys, estimate):
    estimate(read_sales(spark, data_dir)).explain()
    shuffles = [
        line for line in capsys.readouterr().out.splitlines() if "Exchange" in line
    ]
    assert ["merge_group" in line for line in shuffles] == [False, True]


def test_city_overlap(spark, folder):
    sql = (
        "SELECT city, list(DISTINCT customer_name) FROM pos_transactions GROUP BY city"
    )
    customers = {
        city: set(names) for city, names in connect_duckdb(folder).sql(sql).fetchall()
    }
    rows = queries.approx_city_overlap(spark, folder).collect()
    assert len({row[:2] for row in rows}) == len(rows) == math.comb(len(customers), 2)
    for a, b, intersection, union in rows:
        exact_intersection = len(customers[a] & customers[b])
        exact_union = len(customers[a] | customers[b])
        assert a < b and 0 <= intersection <= union
        assert max(
            abs(intersection - exact_intersection), abs(union - exact_union)
        ) <= max(2, 0.05 * exact_union)


def test_audit_sample_has_exact_size_and_matches_time_distribution(spark, folder):
    sql = """
        SELECT city, transaction_id, min(txn_ts), sum(total_cost)::DOUBLE
        FROM pos_transactions GROUP BY ALL"""
    transactions = query_exact_results(folder, sql, 2)
    population_ts = defaultdict(list)
    sample_ts = defaultdict(list)
    for (city, _), (txn_ts, _) in transactions.items():
        population_ts[city].append(txn_ts)
    for city, transaction_id, txn_ts, revenue, weight in stratified_audit_sample(
        spark, folder
    ).collect():
        assert transactions.pop((city, transaction_id)) == (txn_ts, revenue)
        assert weight == len(population_ts[city]) / math.ceil(
            len(population_ts[city]) / 100
        )
        sample_ts[city].append(txn_ts)
    for city, population in population_ts.items():
        assert len(sample_ts[city]) == math.ceil(len(population) / 100)
        population, sample = (
            np.sort(np.array(values, "M8[us]"))
            for values in (population, sample_ts[city])
        )
        cdfs = [
            values.searchsorted(population, "right") / len(values)
            for values in (population, sample)
        ]
        assert np.abs(cdfs[0] - cdfs[1]).max() <= 2.5 / math.sqrt(len(sample))


def test_audit_sample_depends_on_seed_but_not_row_order(spark, settings, data_dir):
    sales = read_sales(spark, data_dir)
    baseline = draw_audit_sample(sales).collect()
    settings(CLUSTER_LIKE_CONF)
    assert_rows_equal(draw_audit_sample(sales.repartition(7, "total_cost")), baseline)
    assert (
        len(set(draw_audit_sample(sales, seed=1).collect()) & set(baseline))
        < len(baseline) / 5
    )
