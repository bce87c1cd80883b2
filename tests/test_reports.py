"""Test dashboard reports, report exports and ad hoc SQL against hand-computed results."""

from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tests.support import (
    assert_rows_equal,
    edge_case_sales,
    make_df,
    sale,
    write_data_folder,
)
from tillroll.operators.reports import cities, customers, payments
from tillroll.operators.summaries import CITY_SUMMARY
from tillroll.plans import ad_hoc, reporting
from tillroll.plans.refresh import refresh_summaries
from tillroll.sources.datasets import read_sales

AS_OF = date(2025, 7, 21)


def test_top_customers_breaks_ties_by_name(spark):
    names = [f"Guest {i:02}" for i in range(21)]
    top_df = customers.top_customers(
        make_df(spark, [sale(customer_name=name) for name in names[::-1]])
    )
    assert [row.customer_name for row in top_df.collect()] == names[:20]


def test_promo_response_tiers_use_rounded_rate(spark):
    high = customers.HIGH_TIER
    moderate = customers.MODERATE_TIER
    low = customers.LOW_TIER
    expected = [
        ("a", 5, 5, 100.0, high),
        ("b", 18_749, 25_000, 75.0, high),
        ("c", 5, 7, 71.43, moderate),
        ("d", 5, 10, 50.0, moderate),
        ("e", 5, 32, 15.62, low),
    ]
    sales = [
        sale(customer_name=name, promotion="" if i < promo_count else "None")
        for name, promo_count, total_count, *_ in [*expected, ("too few", 4, 9)]
        for i in range(total_count)
    ]
    assert_rows_equal(
        customers.promo_response(make_df(spark, sales)), expected, ordered=True
    )


def test_loyalty_uses_calendar_days_and_sorts_null_scores_last(spark):
    last_purchases = {
        "eve": "2025-07-20 23:59:59",
        "week": "2025-07-14",
        "far ahead": "2025-07-23",
        "tomorrow": "2025-07-22",
    }
    sales_df = make_df(
        spark, [sale(at=ts, customer_name=name) for name, ts in last_purchases.items()]
    )
    scores_df = customers.loyalty_score(sales_df, AS_OF).drop(
        "total_transactions", "last_txn_ts"
    )
    expected = [
        ("eve", 1, 0.5),
        ("week", 7, 0.12),
        ("far ahead", -2, -1.0),
        ("tomorrow", -1, None),
    ]
    assert_rows_equal(scores_df, expected, ordered=True)


def test_loyalty_defaults_to_current_date(spark):
    (today,) = spark.sql("SELECT current_date()").first()
    (row,) = customers.loyalty_score(
        make_df(spark, [sale(at=today - timedelta(days=9))])
    ).collect()
    assert row.days_since_last_purchase in (9, 10)


def test_city_average_weights_days_equally_and_rounds_half_to_even(spark):
    sales = [sale(at="2024-01-01", cost=cost) for cost in ("10", "20", "30")] + [
        sale(cost="100")
    ]
    for city, costs in {"Brook": ("1.01", "1.02"), "Cove": ("0.54", "0.55")}.items():
        sales += [
            sale(at="2024-01-01", cost=costs[0], city=city),
            sale(cost=costs[1], city=city),
        ]
    report_df = cities.city_metrics(CITY_SUMMARY.build(make_df(spark, sales)))
    expected = [
        ("Avon", 4, 160.0, 60.0),
        ("Brook", 2, 2.03, 1.02),
        ("Cove", 2, 1.09, 0.54),
    ]
    assert_rows_equal(report_df, expected, ordered=True)


def test_unknown_filter_value_returns_no_rows(spark):
    sales_df = make_df(spark, [sale()])
    assert cities.yearly_city_slice(sales_df, "avon").isEmpty()
    assert payments.yearly_payment_slice(sales_df, "Cash ").isEmpty()


def test_exports_overwrite_previous_output_and_round_trip(spark, tmp_path):
    rows = edge_case_sales() + [
        sale(customer_name=name, promotion="", cost="999999")
        for name in ["\r", "a\rb", "\n", '"', '""', "\\", "#", "null", "\t", "﻿"] * 5
    ]
    sales_df = make_df(spark, rows)
    export_dir = str(tmp_path)
    reporting.export_reports(make_df(spark, [sale(city="Earlier")]), export_dir, AS_OF)
    reporting.export_reports(sales_df, export_dir, AS_OF)
    for name, report in reporting.REPORTS.items():
        live_df = report(sales_df, AS_OF)
        stored_df = reporting.read_export(spark, export_dir, name)
        assert stored_df.dtypes == live_df.dtypes
        assert_rows_equal(stored_df, live_df)


def test_falls_back_to_export_on_missing_source_but_not_invalid_query(
    spark, tmp_path, caplog
):
    def serve(load_sales, name="yoy_city"):
        return reporting.serve_report(spark, name, load_sales, str(tmp_path))

    def read_missing_table():
        return spark.table("no_such_table")

    sales_df = make_df(spark, [sale()])
    reporting.export_reports(sales_df, str(tmp_path), names=["yoy_city"])
    assert serve(lambda: sales_df).served_from == "live"
    assert (
        serve(read_missing_table).served_from == "stored"
        and "serving the stored copy" in caplog.text
    )
    empty_result = serve(read_missing_table, "promo_response")
    assert empty_result.rows.isEmpty() and "no copy of promo_response" in caplog.text
    assert empty_result.rows.dtypes == customers.promo_response(sales_df).dtypes
    with pytest.raises(AnalysisException):
        serve(lambda: sales_df.drop("city"))


def test_existing_export_is_preserved_and_served_when_source_is_corrupt(
    spark, tmp_path
):
    export_dir = str(tmp_path / "export")
    data_dir = write_data_folder(tmp_path, [sale()])
    reporting.export_reports(
        read_sales(spark, data_dir), export_dir, names=["yoy_city"]
    )
    # Simulate a corrupt source file.
    (tmp_path / "pos_transactions.parquet").write_bytes(b"no longer a Parquet file")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        reporting.export_reports(
            read_sales(spark, data_dir), export_dir, names=["yoy_city"]
        )
    result = reporting.serve_report(
        spark, "yoy_city", lambda: read_sales(spark, data_dir), export_dir
    )
    assert result.served_from == "stored"
    assert_rows_equal(result.rows, [("Avon", 2024, 1, 10.0)])


def test_sql_string_or_file_runs_against_warehouse_tables(spark, warehouse):
    warehouse.fact_table().append(
        make_df(spark, [sale(), sale(promotion="", cost="5")])
    )
    refresh_summaries(warehouse)
    ad_hoc.register_warehouse_views(warehouse)
    sql_path = ad_hoc.STATEMENTS / "daily_promo_share.sql"
    for statement in (sql_path, sql_path.read_text()):
        assert_rows_equal(
            ad_hoc.run_sql(spark, statement), [(date(2024, 1, 5), 2, 15.0, 1, 5.0, 0.5)]
        )
    city_query = (
        "SELECT total_revenue FROM summary.daily_city_metrics WHERE city = :city"
    )
    assert_rows_equal(ad_hoc.run_sql(spark, city_query, {"city": "Avon"}), [(15.0,)])


def test_sql_errors_are_raised(spark):
    with pytest.raises(FileNotFoundError):
        ad_hoc.run_sql(spark, Path("no such file.sql"))
    for statement in ("SELEC 1", "SELECT 1; SELECT 2", "SELECT * FROM no_such_table"):
        with pytest.raises(AnalysisException):
            ad_hoc.run_sql(spark, statement)
