"""Tests for dashboard panels and summary tables defined in SQL files."""

from datetime import date
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from tests.support import assert_rows_equal, edge_case_sales, make_df, sale
from tillroll.cli import EXIT_FILES_REJECTED, main
from tillroll.operators.summaries import CITY_SUMMARY
from tillroll.plans import reporting
from tillroll.plans.dashboard import PANELS, Dashboard
from tillroll.plans.refresh import refresh_lock, refresh_summaries
from tillroll.plans.reporting import REPORTS, export_reports, read_export
from tillroll.plans.sql_summaries import refresh_sql_summaries, sql_summary_table
from tillroll.sources.fact_table import FactTable
from tillroll.sources.locks import AlreadyRunningError
from tillroll.sources.stored_reports import ReportStore
from tillroll.warehouse import Warehouse, create_temp_warehouse

SALES = [sale(promotion="Coupon")] * 5 + [
    sale(at="2023-01-01", city=city) for city in ("", "Avon")
]
YEARLY_PANELS = [
    name for name in PANELS if "yoy" in name or name.endswith(("choices", "series"))
]


@pytest.fixture
def stocked(spark, warehouse):
    warehouse.fact_table().append(make_df(spark, SALES))
    return warehouse


def test_stored_panels_match_live_panels(spark, stocked, tmp_path):
    export_dir = str(tmp_path)
    as_of = date(2024, 2, 1)
    refresh_summaries(stocked, [CITY_SUMMARY])
    export_reports(stocked.fact_table().read(), export_dir, as_of)
    live_dashboard = Dashboard(stocked, export_dir, as_of)
    fallback_dashboard = Dashboard(create_temp_warehouse(spark), export_dir)
    for panel in PANELS:
        live = live_dashboard.serve(panel)
        stored = fallback_dashboard.serve(panel)
        assert (live.served_from, stored.served_from) == ("live", "stored")
        assert live.rows.dtypes == stored.rows.dtypes
        assert_rows_equal(stored.rows, live.rows)
    assert_rows_equal(
        fallback_dashboard.serve("city_choices").rows,
        [("", 1), ("Avon", 2)],
        ordered=True,
    )
    assert_rows_equal(
        fallback_dashboard.serve("city_series").rows, [("", 2023, 1, 10.0)]
    )
    assert [
        row.year
        for row in fallback_dashboard.serve("city_series", "Avon").rows.collect()
    ] == [2023, 2024]


def test_yearly_panels_share_one_scan_per_page(stocked, tmp_path):
    sales_df = stocked.fact_table().read()
    with (
        patch.object(FactTable, "read", return_value=sales_df) as mock_read,
        patch.object(reporting, "materialize_ordered", side_effect=lambda df: df),
        patch.object(reporting, "materialize", side_effect=lambda df: df),
    ):
        results = Dashboard(stocked, str(tmp_path)).serve_page(YEARLY_PANELS)
    assert mock_read.call_count == 1 and len(results) == 6
    for result in results.values():
        assert set(result.rows.inputFiles()).isdisjoint(sales_df.inputFiles())


@pytest.mark.parametrize(
    "others, own_scans", [([], 1), (["yoy_payment", "payment_metrics"], 0)]
)
def test_yearly_city_export_reuses_payment_scan(stocked, tmp_path, others, own_scans):
    input_files = []
    with patch.object(
        ReportStore, "write", lambda _, name, df: input_files.append(df.inputFiles())
    ):
        export_reports(
            stocked.fact_table().read(), str(tmp_path), names=["yoy_city", *others]
        )
    assert sum(map(bool, input_files)) == own_scans


@pytest.mark.parametrize("copies", [0, 2])
def test_shared_scan_preserves_nulls_and_duplicates(spark, warehouse, tmp_path, copies):
    sales_with_nulls = [
        sale(**{name: None})
        for name in ("city", "payment_method", "txn_ts", "total_items")
    ]
    sales_with_nulls.append(sale(at="1999-01-01", total_cost=None))
    warehouse.fact_table().append(
        make_df(spark, (edge_case_sales(90) + sales_with_nulls) * copies)
    )
    sales_df = warehouse.fact_table().read()
    export_dir = str(tmp_path)
    dashboard = Dashboard(warehouse, export_dir)
    selections = {"payment_series": "Cash"}
    for panel, result in dashboard.serve_page(YEARLY_PANELS, selections).items():
        expected_df = dashboard.serve(panel, selections.get(panel)).rows
        assert result.served_from == "live" and result.rows.dtypes == expected_df.dtypes
        assert_rows_equal(result.rows, expected_df, ordered=True)
    report_names = ["yoy_city", "yoy_payment"]
    export_reports(sales_df, export_dir, names=report_names)
    for name in report_names:
        expected_df = REPORTS[name](sales_df, None).fillna("")
        assert_rows_equal(
            read_export(spark, export_dir, name), expected_df, ordered=True
        )


def test_serve_page_reads_latest_data_and_falls_back_per_report(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), "page_tests")
    export_dir = str(tmp_path / "export")
    dashboard = Dashboard(warehouse, export_dir)
    panels = ["city_choices", "payment_choices"]
    for count, city in enumerate(["Avon", "Brook"], 1):
        warehouse.fact_table().append(make_df(spark, [sale(city=city)]))
        assert dashboard.serve_page(panels)["city_choices"].rows.count() == count
    export_reports(warehouse.fact_table().read(), export_dir, names=["yoy_payment"])
    # Simulate a schema mismatch by writing a file with a numeric payment_method column.
    invalid_table = make_df(spark, [sale()]).toArrow().drop_columns("payment_method")
    path = tmp_path / "raw/pos_transactions/v000001/damaged.parquet"
    pq.write_table(invalid_table.append_column("payment_method", [[1]]), path)
    results = dashboard.serve_page(panels)
    assert [results[panel].served_from for panel in panels] == ["live", "stored"]


def test_live_tier_counts_do_not_materialize_customer_rows(spark, warehouse, tmp_path):
    sales = [
        sale(customer_name=name, promotion="") for name in ("Ann", "ann", "", None)
    ]
    sales += [sale(customer_name=None, promotion=None)]
    warehouse.fact_table().append(make_df(spark, sales * 5))
    tiers_df = Dashboard(warehouse, str(tmp_path)).serve("promo_tiers").rows
    assert_rows_equal(
        tiers_df, [("Highly Responsive", 3), ("Moderately Responsive", 1)], ordered=True
    )
    assert spark.read.parquet(*tiers_df.inputFiles()).count() == 2


def test_choice_list_is_sorted_without_range_partitioning(stocked, tmp_path, capsys):
    choices_df = Dashboard(stocked, str(tmp_path)).serve("city_choices").rows
    assert_rows_equal(choices_df, [("", 1), ("Avon", 2)], ordered=True)
    choices_df.explain()
    assert "rangepartitioning" not in capsys.readouterr().out


def test_page_is_empty_without_tables_or_export(warehouse, tmp_path):
    for result in Dashboard(warehouse, str(tmp_path)).serve_page().values():
        assert result.served_from == "nowhere" and result.rows.isEmpty()


def test_city_report_requires_only_summary_table(spark, warehouse):
    refresh_summaries(warehouse, [CITY_SUMMARY], sales=make_df(spark, SALES))
    metrics_df = Dashboard(warehouse).serve("city_metrics").rows
    assert_rows_equal(
        metrics_df, [("Avon", 6, 60.0, 10.0), ("", 1, 10.0, 10.0)], ordered=True
    )


def test_invalid_sql_file_preserves_its_table_and_does_not_block_others(
    spark, stocked, tmp_path
):
    sql_files = {
        name: tmp_path / f"{name}.sql" for name in ("absent", "first", "second")
    }
    for name in ("first", "second"):
        sql_files[name].write_text(
            "SELECT count(*) AS sales FROM pos_transactions; -- all\n"
        )
    assert (
        main(["summarize", stocked.root, *map(str, sql_files.values())])
        == EXIT_FILES_REJECTED
    )

    sql_files["first"].write_text("DROP TABLE raw.pos_transactions")
    sql_files["second"].write_text(
        "WITH t AS (FROM raw.pos_transactions) SELECT DISTINCT city FROM t"
    )
    assert list(refresh_sql_summaries(stocked, sql_files)) == ["absent", "first"]
    assert_rows_equal(sql_summary_table(stocked, "first").read(), [(7,)])
    assert_rows_equal(spark.table("summary.second"), [("",), ("Avon",)])


def test_rejects_concurrent_refresh(stocked):
    with refresh_lock(stocked):
        with pytest.raises(AlreadyRunningError):
            refresh_summaries(stocked)
        with pytest.raises(AlreadyRunningError):
            refresh_sql_summaries(stocked, {})
