"""Test that every streaming job matches its batch result, even after failing mid-micro-batch."""

import os
import time
from collections import defaultdict
from datetime import date, timedelta
from itertools import batched
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.faults import failing_moves
from tests.support import (
    CLUSTER_LIKE_CONF,
    make_arrival,
    as_tuple,
    assert_rows_equal,
    edge_case_arrivals,
    edge_case_sales,
    make_df,
    sale,
    make_raw_sale,
    write_csv,
    write_parquet,
)
from tillroll.operators.reports.customers import customer_totals, with_loyalty
from tillroll.operators.summaries import (
    CITY_SUMMARY,
    PROMOTION_SUMMARY,
    STANDARD_SUMMARIES,
)
from tillroll.schema import ARRIVAL_SCHEMA, SALE_COLUMNS
from tillroll.sources import csv_splits
from tillroll.streaming.customer_scores import CUSTOMER_KEY, compute_customer_scores
from tillroll.streaming.file_load import build_landing_report
from tillroll.streaming.increments import Pace
from tillroll.streaming.jobs import start_job
from tillroll.streaming.visits import customer_visits

HISTORY = edge_case_sales()
ARRIVALS = edge_case_arrivals(HISTORY)


@pytest.fixture
def run_job(warehouse, tmp_path):
    """Return a function that runs a job over micro-batches with an injected failure.

    The second batch fails on a rename to a path containing ``stop_at``, and the job is restarted.
    Later files have their modification time backdated a month to simulate an offline POS terminal.
    """

    def write_arrivals(batch_id, rows):
        write_parquet(tmp_path / f"{batch_id}.parquet", rows, ARRIVAL_SCHEMA)

    def run(job_name, batches=None, stop_at="/receipts/", write_batch=write_arrivals):
        def process_available():
            config = Pace(max_files=1, state_partitions=2)
            start_job(job_name, warehouse, str(tmp_path), config).awaitTermination()

        first, second, *remaining = batches or [*batched(ARRIVALS, 80), []]
        write_batch(0, first)
        process_available()
        write_batch(1, second)
        with failing_moves(lambda path: stop_at in path):
            with pytest.raises(StreamingQueryException, match="made-up outage"):
                process_available()
        existing_files = set(tmp_path.iterdir())
        backdated_mtime = time.time() - 30 * 24 * 3600
        for batch_id, rows in enumerate(remaining, 2):
            write_batch(batch_id, rows)
        for path in set(tmp_path.iterdir()) - existing_files:
            os.utime(path, (backdated_mtime, backdated_mtime))
        process_available()

    return run


def totals_by_key(keyed_costs) -> list[tuple]:
    groups = defaultdict(list)
    for key, cost in keyed_costs:
        groups[key].append(cost)
    return [(*key, len(costs), sum(costs)) for key, costs in groups.items()]


def expected_visits(sales) -> list[tuple]:
    visits = []
    for *visit_key, txn_ts, cost in sorted(
        (row["customer_name"], row["city"], row["txn_ts"], row["total_cost"])
        for row in sales
    ):
        if (
            visits
            and visits[-1][:2] == visit_key
            and txn_ts - visits[-1][3] <= timedelta(minutes=30)
        ):
            visits[-1][3:] = txn_ts, visits[-1][4] + 1, visits[-1][5] + cost
        else:
            visits.append([*visit_key, txn_ts, txn_ts, 1, cost])
    return visits


@pytest.mark.parametrize(
    ("summary", "stop_at"),
    [(CITY_SUMMARY, "/receipts/"), (PROMOTION_SUMMARY, "/pending/")],
)
def test_streaming_summary_matches_batch_summary(spark, run_job, summary, stop_at):
    run_job(summary.name, stop_at=stop_at)
    expected_df = summary.build(make_df(spark, ARRIVALS, ARRIVAL_SCHEMA))
    assert_rows_equal(spark.table(f"live.{summary.name}"), expected_df)


def test_job_with_trigger_interval_keeps_publishing(spark, warehouse, tmp_path):
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    hidden_path = tmp_path / ".unfinished"
    query = start_job(CITY_SUMMARY.name, warehouse, str(tmp_path), Pace("1 second"))
    try:
        for i in (1, 2):
            write_parquet(
                hidden_path, [make_arrival(i, "2025-01-01", sale())], ARRIVAL_SCHEMA
            )
            hidden_path.rename(tmp_path / f"{i}.parquet")
            query.processAllAvailable()
            assert (
                spark.table("live.daily_city_metrics").first().total_transactions == i
            )
        assert (
            query.isActive
            and spark.conf.get("spark.sql.shuffle.partitions") == partitions
        )
    finally:
        query.stop()


def test_incremental_warehouse_refresh_matches_full_rebuild(spark, warehouse, run_job):
    warehouse.fact_table().append(make_df(spark, HISTORY))
    run_job("warehouse", batched(ARRIVALS, 120), "payment_behavior/pending/")
    for summary in STANDARD_SUMMARIES:
        expected_df = summary.build(make_df(spark, HISTORY + ARRIVALS))
        assert_rows_equal(spark.table(f"summary.{summary.name}"), expected_df)


def test_each_sale_falls_in_four_sliding_windows_regardless_of_time_zone(
    spark, settings, run_job
):
    settings({"spark.sql.session.timeZone": "America/St_Johns"})
    run_job("payment_windows")

    def get_windows(txn_ts):
        latest_start = txn_ts.replace(
            minute=txn_ts.minute // 15 * 15, second=0, microsecond=0
        )
        starts = (
            latest_start - timedelta(minutes=offset) for offset in (0, 15, 30, 45)
        )
        return [(start, start + timedelta(hours=1)) for start in starts]

    expected = totals_by_key(
        ((*window, row["payment_method"]), row["total_cost"])
        for row in ARRIVALS
        for window in get_windows(row["txn_ts"])
    )
    assert_rows_equal(spark.table("live.payment_windows"), expected)


def test_redelivered_sales_are_deduplicated(spark, warehouse, run_job):
    warehouse.fact_table().append(make_df(spark, HISTORY))
    run_job("new_sales")
    existing_rows = list(map(as_tuple, HISTORY))
    new_rows = set(map(as_tuple, ARRIVALS)) - set(existing_rows)
    assert_rows_equal(warehouse.fact_table().read(), [*existing_rows, *new_rows])


@pytest.mark.parametrize(
    "stop_at", ["corrected_revenue/receipts/", "sale_versions/pending/"]
)
def test_corrections_replace_earlier_versions(spark, run_job, stop_at):
    run_job("corrected_revenue", stop_at=stop_at)
    sorted_arrivals = sorted(
        ARRIVALS, key=lambda row: (row["arrived_at"], row["arrival_id"])
    )
    latest = {row["transaction_id"]: row for row in sorted_arrivals}.values()
    expected = totals_by_key(
        ((row["txn_ts"].date(), row["city"]), row["total_cost"]) for row in latest
    )
    assert_rows_equal(spark.table("live.corrected_revenue"), expected)


def test_customer_totals_bootstrap_from_fact_table(spark, settings, warehouse, run_job):
    settings(CLUSTER_LIKE_CONF)
    warehouse.fact_table().append(make_df(spark, HISTORY))
    run_job("customer_totals")
    as_of = date(2025, 7, 21)
    scores_df = compute_customer_scores(
        warehouse.live_table("customer_totals", CUSTOMER_KEY), as_of
    )
    expected_df = with_loyalty(
        customer_totals(make_df(spark, HISTORY + ARRIVALS)), as_of
    )
    assert_rows_equal(scores_df, expected_df.select(*scores_df.columns))


def test_late_sales_extend_and_merge_visits(spark, run_job):
    batch_timestamps = [
        ["01 23:10:00", "02 00:10:00", "02 09:00:00", "03 12:00:00"],
        ["01 23:40:00", "02 09:30:01", "03 11:30:00"],
        ["01 22:40:00", "02 00:40:00", "03 11:45:00"],
    ]
    batches = [
        [
            *rows,
            *(
                make_arrival(0, "2025-01-01", sale(at=f"2024-05-{ts}"))
                for ts in timestamps
            ),
        ]
        for rows, timestamps in zip(batched(ARRIVALS, 80), batch_timestamps)
    ]
    run_job("customer_visits", batches)
    sales = [row for rows in batches for row in rows]
    assert sum(visit[1] == "Avon" for visit in expected_visits(sales)) == 4
    assert_rows_equal(spark.table("live.customer_visits"), expected_visits(sales))
    assert_rows_equal(customer_visits(make_df(spark, sales)), expected_visits(sales))


def test_csv_ingestion_loads_valid_records_and_quarantines_invalid(
    warehouse, run_job, tmp_path
):
    # The last record is deliberately malformed.
    records = [make_raw_sale(), make_raw_sale(), make_raw_sale(total_cost="12,50")]
    column_layouts = [SALE_COLUMNS, SALE_COLUMNS[::-1], SALE_COLUMNS[:-1]]

    def write_batch(batch_id, columns):
        write_csv(tmp_path / f"till {batch_id}%.csv", records, columns)

    run_job("csv_files", column_layouts, "quarantine/pending/", write_batch)
    report = build_landing_report(
        warehouse.fact_table(), warehouse.quarantine()
    ).collect()
    expected = [("till 0%.csv", 2, 1, 20.0), ("till 1%.csv", 2, 1, 20.0)]
    assert_rows_equal(
        [(Path(path).name, *metrics) for path, *metrics in report], expected
    )
    quarantined_df = warehouse.quarantine().read().select("total_cost", "bad_fields")
    assert_rows_equal(quarantined_df, [("12,50", ["total_cost"])] * 2)


def test_small_and_split_files_are_ingested_together(warehouse, settings, tmp_path):
    settings(
        {
            "spark.sql.files.openCostInBytes": "2000",
            "spark.sql.files.minPartitionNum": "7",
        }
    )
    write_csv(tmp_path / "large.csv", [make_raw_sale(city="a note\n" * 90)] * 100)
    # The last record is deliberately malformed.
    write_csv(
        tmp_path / "small.csv", [make_raw_sale(), make_raw_sale(total_cost="12,50")]
    )
    start_job("csv_files", warehouse, str(tmp_path)).awaitTermination()
    report = build_landing_report(
        warehouse.fact_table(), warehouse.quarantine()
    ).collect()
    expected = [("large.csv", 100, 0, 1000.0), ("small.csv", 1, 1, 10.0)]
    assert_rows_equal(
        [(Path(path).name, *metrics) for path, *metrics in report], expected
    )


@pytest.mark.parametrize("cores", ["4", "12"], ids=["lost", "added"])
def test_large_files_are_ingested_during_cluster_resize(
    warehouse, settings, monkeypatch, tmp_path, cores
):
    parallelism_key = "spark.sql.leafNodeDefaultParallelism"
    first_pass = csv_splits._beginnings

    def first_pass_then_resize(lines):
        split_starts = first_pass(lines)
        settings({parallelism_key: cores})
        return split_starts

    settings({"spark.sql.files.openCostInBytes": "2000", parallelism_key: "7"})
    monkeypatch.setattr(csv_splits, "_beginnings", first_pass_then_resize)
    # The last record is deliberately malformed.
    records = [
        *[make_raw_sale(city="a note\n" * 90)] * 100,
        make_raw_sale(total_cost="12,50"),
    ]
    write_csv(tmp_path / "large.csv", records)
    start_job("csv_files", warehouse, str(tmp_path)).awaitTermination()
    report_df = build_landing_report(warehouse.fact_table(), warehouse.quarantine())
    assert_rows_equal(report_df.drop("source_file"), [(100, 1, 1000.0)])
