"""Test fact table upserts, deduplication and compaction."""

from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from tests.faults import OutageError, failing_moves
from tests.support import (
    CLUSTER_LIKE_CONF,
    make_arrival,
    as_tuple,
    assert_rows_equal,
    edge_case_sales,
    make_df,
    sale,
)
from tillroll.plans.maintenance import (
    compact,
    deduplicate_table,
    upsert_arrivals,
    monthly_layout,
)
from tillroll.schema import ARRIVAL_SCHEMA
from tillroll.sources.fact_table import FactTable
from tillroll.sources.tables import ReconciliationError

EXPECTED_MERGED = [(1, 10, "kept")] * 2 + [
    (2, 22, "updated"),
    (3, 10, "kept"),
    (4, 40, "inserted"),
]


@pytest.fixture
def table(spark, warehouse) -> FactTable:
    table = FactTable(spark, f"{warehouse.root}/the facts", "raw.pos_transactions")
    for batch in ([sale(1), sale(1)], [sale(2), sale(2, cost="11"), sale(3)]):
        table.append(make_df(spark, batch).coalesce(1))
    return table


@pytest.fixture
def arrivals(spark):
    rows = [
        make_arrival(9, "2025-01-01", sale(2, cost="20")),
        make_arrival(2, "2025-01-02", sale(2, cost="22")),
        make_arrival(1, "2025-01-02", sale(2, cost="21")),
        make_arrival(3, "2025-01-01", sale(4, cost="40")),
    ]
    return make_df(spark, rows, ARRIVAL_SCHEMA)


def select_outcomes(df):
    return df.selectExpr("transaction_id", "int(total_cost)", "outcome")


def test_upsert_rewrites_only_files_with_matching_ids(table, arrivals):
    def list_files() -> set[str]:
        return {
            path for (path,) in table.read().select("_metadata.file_name").collect()
        }

    files_before = list_files()
    snapshot_df = table.read()
    assert_rows_equal(
        select_outcomes(upsert_arrivals(table, arrivals)), EXPECTED_MERGED
    )
    assert len(files_before & list_files()) == 1
    assert {
        path.rpartition("/")[2] for path in table.superseded()
    } == files_before - list_files()
    assert sorted(row.total_cost for row in snapshot_df.collect()) == [
        10,
        10,
        10,
        10,
        11,
    ]

    merged_rows = table.read().collect()
    rerun_df = upsert_arrivals(table, arrivals.filter("transaction_id = 4"))
    assert_rows_equal(table.read(), merged_rows)
    assert Counter(row.outcome for row in rerun_df.collect()) == {
        "kept": 4,
        "updated": 1,
    }


@pytest.mark.parametrize("step", ["/pending/", "/v000001/", "/receipts/"])
def test_interrupted_upsert_is_atomic(spark, table, arrivals, step):
    def collect_costs(df) -> list[tuple]:
        return sorted((row.transaction_id, row.total_cost) for row in df.collect())

    expected = (
        [row[:2] for row in EXPECTED_MERGED]
        if step == "/receipts/"
        else collect_costs(table.read())
    )
    with failing_moves(lambda path: step in path), pytest.raises(OutageError):
        upsert_arrivals(table, arrivals, "tuesday")
    assert (
        collect_costs(table.read())
        == collect_costs(spark.table(table.name))
        == expected
    )
    assert_rows_equal(
        select_outcomes(upsert_arrivals(table, arrivals, "tuesday")), EXPECTED_MERGED
    )


def test_deduplication_removes_only_exact_duplicates(table):
    deduplicate_table(table)
    assert_rows_equal(
        table.read(), map(as_tuple, [sale(1), sale(2), sale(2, cost="11"), sale(3)])
    )


def test_compaction_keeps_every_row_in_sorted_monthly_files(spark, settings, tmp_path):
    settings(CLUSTER_LIKE_CONF)
    table = FactTable(spark, tmp_path)
    sales = edge_case_sales()
    table.append(make_df(spark, sales))
    compact(table)
    assert_rows_equal(table.read(), map(as_tuple, sales))
    for month in monthly_layout(table).collect():
        files = list(tmp_path.glob(f"v000002/sale_month={month.sale_month}/part-*"))
        ids_per_file = [
            pq.read_table(path)["transaction_id"].to_pylist() for path in files
        ]
        assert (len(files), sum(map(len, ids_per_file))) == (
            month.file_count,
            month.row_count,
        )
        assert all(ids == sorted(ids) for ids in ids_per_file)


def test_monthly_layout_reuses_compaction_stats_without_rescanning(spark, tmp_path):
    sales = [sale(1), sale(1), sale(None, cost="-4"), sale(2, total_cost=None)]
    sales += [sale(3, txn_ts=None), sale(None, "2024-02-29", total_cost=None)]
    expected = [
        (date(2024, 1, 1), 4, 1, 2, 16.0, 1),
        (date(2024, 2, 1), 1, None, None, None, 1),
        (None, 1, 3, 3, 10.0, 1),
    ]
    table = FactTable(spark, tmp_path)
    table.append(make_df(spark, sales))
    layout = monthly_layout(table, measured=compact(table))
    assert set(layout.inputFiles()).isdisjoint(table.read().inputFiles())
    assert layout.dtypes == monthly_layout(table).dtypes
    assert_rows_equal(layout, expected)
    assert_rows_equal(monthly_layout(table), expected)


def test_compacted_empty_table_has_empty_layout(spark, tmp_path):
    table = FactTable(spark, tmp_path)
    table.create_if_absent()
    assert monthly_layout(table, measured=compact(table)).isEmpty()


def test_compaction_detects_one_cent_mismatch_in_large_total(spark, table, monkeypatch):
    table.append(make_df(spark, [sale(4, cost="9000000000000000")]))
    original_replace = table.replace

    def replace_with_altered_cost(df, **options):
        cost = expr("if(transaction_id = 3, 9.99, total_cost)")
        original_replace(df.withColumn("total_cost", cost), **options)

    monkeypatch.setattr(table, "replace", replace_with_altered_cost)
    with pytest.raises(ReconciliationError):
        compact(table)


def test_compaction_does_not_commit_when_rows_are_missing(table, monkeypatch):
    rows = table.read().collect()
    original_replace = table.replace

    def replace_with_missing_rows(df, **options):
        original_replace(df.filter("transaction_id != 3"), **options)

    monkeypatch.setattr(table, "replace", replace_with_missing_rows)
    with pytest.raises(ReconciliationError):
        compact(table)
    assert_rows_equal(table.read(), rows)


def test_interrupted_compaction_leaves_previous_version_readable(table):
    rows = table.read().collect()
    with failing_moves(lambda path: path.endswith("v000002")), pytest.raises(
        OutageError
    ):
        compact(table)
    assert_rows_equal(table.read(), rows)
