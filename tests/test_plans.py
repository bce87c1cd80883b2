"""Test the physical plan properties that the most heavily used queries rely on to scale."""

import re
from datetime import timedelta

import pytest

from tests.support import make_df, sale
from tillroll.operators.estimates.sketches import monthly_customer_sketches
from tillroll.operators.ingest.queries import typed_ingest
from tillroll.operators.products.pair_counts import count_product_pairs
from tillroll.operators.quality.queries import ticket_outliers
from tillroll.operators.reports import queries as reports
from tillroll.operators.summaries import STANDARD_SUMMARIES
from tillroll.operators.trends import breakdowns
from tillroll.operators.trends.queries import drilldown_cube
from tillroll.plans.refresh import get_affected_dates, read_sales_for_dates
from tillroll.scaling.joins import Lookup
from tillroll.scaling.scratch import materialize
from tillroll.sources.datasets import read_sales
from tillroll.streaming.customer_scores import lookup_customer_totals
from tillroll.streaming.visits import customer_visits, find_affected_visits


@pytest.fixture
def plan_of(capsys, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})

    def capture_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return capture_plan


def columns_read(plan: str) -> set[str]:
    return set(
        re.findall(r"(\w+):", ",".join(re.findall(r"ReadSchema: struct<(.*)>", plan)))
    )


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


@pytest.mark.parametrize(
    "summary", STANDARD_SUMMARIES, ids=lambda summary: summary.name
)
def test_summary_prunes_columns_and_shuffles_once(spark, data_dir, plan_of, summary):
    plan = plan_of(summary.build(read_sales(spark, data_dir)))
    assert count_shuffles(plan) == 1 and "partial_sum" in plan
    assert not columns_read(plan) & {"product", "customer_name", "transaction_id"}


def test_loyalty_ranking_reads_two_columns_and_avoids_global_sort(
    spark, data_dir, plan_of
):
    plan = plan_of(reports.loyalty_score(spark, data_dir))
    assert columns_read(plan) == {"customer_name", "txn_ts"}
    assert "TakeOrderedAndProject" in plan and "Sort " not in plan


def test_top_customers_sorts_only_after_join(spark, data_dir, plan_of):
    above_join, below_join = plan_of(reports.top_customers(spark, data_dir)).split(
        "HashJoin"
    )
    assert "SortAggregate" in above_join and "Sort" not in below_join


def test_sketches_preserve_scan_parallelism(spark, data_dir, plan_of):
    plan = plan_of(monthly_customer_sketches(read_sales(spark, data_dir)))
    assert "Coalesce" not in plan and count_shuffles(plan) == 2


def test_incremental_reads_push_down_filters(spark, warehouse, plan_of):
    sales = make_df(spark, [sale()])
    table = warehouse.fact_table()
    table.append(sales)
    assert "LessThanOrEqual(txn_ts," in plan_of(
        read_sales_for_dates(table, Lookup.of(get_affected_dates(sales)))
    )
    visits = find_affected_visits(
        materialize(customer_visits(sales)), sales, timedelta(minutes=30)
    )
    assert "GreaterThanOrEqual(visit_end," in plan_of(visits)
    assert "EqualTo(customer_name,Ann)" in plan_of(
        lookup_customer_totals(table.read(), Lookup.of(sales))
    )


def test_city_slice_pushes_down_filter(spark, data_dir, plan_of):
    assert "EqualTo(city,Port Aldervane)" in plan_of(
        reports.yearly_city_slice(spark, data_dir)
    )


def test_typed_ingest_avoids_python_udfs_and_shuffles(spark, data_dir, plan_of):
    plan = plan_of(typed_ingest(spark, data_dir))
    assert "Python" not in plan and count_shuffles(plan) == 0


def test_outlier_detection_does_not_shuffle_sales(spark, data_dir, plan_of):
    assert count_shuffles(plan_of(ticket_outliers(spark, data_dir))) == 0


def test_cube_shuffles_only_aggregates_after_explode(spark, data_dir, plan_of):
    above_generate, _ = plan_of(drilldown_cube(spark, data_dir)).split("Generate")
    assert count_shuffles(above_generate) == 1


def test_cube_partition_count_scales_with_input_size(spark, plan_of):
    def get_partition_count(num_rows: int) -> int:
        sales = spark.range(num_rows).selectExpr(
            "string(id) AS customer_name",
            "timestamp_ntz'2024-01-05 10:00:00' AS txn_ts",
            "CAST(10 AS decimal(18, 2)) AS total_cost",
            *(
                f"string(id % 3) AS {column}"
                for column in ("city", "payment_method", "customer_category")
            ),
        )
        plan = plan_of(breakdowns.drilldown_cube(sales))
        return int(re.search(r"hashpartitioning\(customer_name#\d+, (\d+)\)", plan)[1])

    assert get_partition_count(300_000_000) > 9 * get_partition_count(30_000_000)


def test_pairs_are_counted_without_joining_or_exploding_baskets(
    spark, data_dir, plan_of
):
    plan = plan_of(count_product_pairs(read_sales(spark, data_dir)))
    assert count_shuffles(plan) == 1 and not re.search("Join|Generate", plan)
