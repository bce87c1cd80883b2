"""Test rebuilding and backfilling the daily summary tables."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.faults import OutageError, failing_moves
from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_rows_equal,
    edge_case_sales,
    make_df,
    sale,
)
from tillroll.operators.summaries import (
    CITY_SUMMARY,
    STANDARD_SUMMARIES,
    Summary,
    standard_registry,
)
from tillroll.plans.maintenance import compact, upsert_arrivals
from tillroll.plans.refresh import (
    backfill_summaries,
    get_affected_dates,
    refresh_summaries,
)
from tillroll.plans.retries import RetryPolicy


def data_files(table) -> list[Path]:
    return sorted(Path(table.folder.removeprefix("file:")).glob("v*/**/part-*.parquet"))


def assert_summaries_up_to_date(warehouse, summaries, sales_df) -> None:
    for summary in summaries:
        stored_df = warehouse.spark.table(f"summary.{summary.name}")
        assert stored_df.columns == [*summary.key, *summary.measures]
        assert_rows_equal(stored_df, summary.build(sales_df))


def test_refresh_includes_registered_custom_summary(spark, warehouse):
    registry = standard_registry()
    sales_df = make_df(spark, edge_case_sales())
    refunds = Summary(
        "city_refunds", "city", {"worst": "min(total_cost)"}, where="total_cost < 0"
    )
    registry.register(refunds)
    with pytest.raises(ValueError, match="already registered"):
        registry.register(refunds)
    for _ in range(2):
        refresh_summaries(warehouse, registry, sales=sales_df)
    assert_summaries_up_to_date(warehouse, registry, sales_df)


def test_summary_is_sorted_by_key_across_files(spark, settings, warehouse):
    settings(CLUSTER_LIKE_CONF)
    refresh_summaries(
        warehouse, [CITY_SUMMARY], sales=make_df(spark, edge_case_sales())
    )
    files = data_files(warehouse.summary_table(CITY_SUMMARY))
    rows = [row for path in files for row in pq.read_table(path).to_pylist()]
    keys = [(row["metric_date"], row["city"]) for row in rows]
    assert len(files) > 1 and keys == sorted(keys)


def test_failed_refresh_preserves_old_table_and_rerun_succeeds(spark, warehouse):
    old_df = make_df(spark, [sale()])
    new_df = make_df(spark, edge_case_sales())
    refresh_summaries(warehouse, sales=old_df)
    with failing_moves(lambda path: "/daily_city_metrics/v" in path), pytest.raises(
        OutageError
    ):
        refresh_summaries(warehouse, sales=new_df, retries=RetryPolicy(retries=0))
    assert_summaries_up_to_date(warehouse, [CITY_SUMMARY], old_df)
    refresh_summaries(warehouse, sales=new_df)
    assert_summaries_up_to_date(warehouse, STANDARD_SUMMARIES, new_df)
