"""Test the batch load. All malformed records are synthetic."""

from itertools import count
from pathlib import Path

import pytest

from tests.faults import OutageError, failing_moves
from tests.plain_python import convert_record
from tests.support import (
    as_tuple,
    assert_rows_equal,
    make_df,
    sale,
    make_raw_sale,
    write_csv,
)
from tillroll.plans.daily_run import load_and_report
from tillroll.plans.load import build_load_audit, load_files, get_latest_file_outcomes
from tillroll.plans.retries import RetryPolicy
from tillroll.schema import SALE_COLUMNS
from tillroll.sources.locks import AlreadyRunningError

VALID_RECORDS = [
    make_raw_sale(transaction_id="2", total_cost="0.005"),
    make_raw_sale(),
    make_raw_sale(),
]
IMMEDIATE_RETRY = RetryPolicy(pause_seconds=0)
NO_RETRY = RetryPolicy(retries=0)
EXPECTED_AUDIT = [
    ("a.csv", "loaded", 3, 0, 3, 20.01),
    ("absent.csv", "missing", 0, None, 0, 0.0),
    ("bad.csv", "bad_rows", 4, 1, 0, 0.0),
    ("copy.csv", "loaded", 3, 0, 3, 20.01),
    ("narrow.csv", "bad_header", 3, None, 0, 0.0),
    ("none.csv", "loaded", 0, 0, 0, 0.0),
]


@pytest.fixture
def inputs(tmp_path) -> list[str]:
    write_csv(tmp_path / "a.csv", VALID_RECORDS)
    write_csv(
        tmp_path / "bad.csv",
        [*VALID_RECORDS, make_raw_sale(txn_ts="2024-02-30 00:00:00", product="")],
    )
    write_csv(tmp_path / "copy.csv", VALID_RECORDS, SALE_COLUMNS[::-1])
    write_csv(tmp_path / "narrow.csv", VALID_RECORDS, SALE_COLUMNS[:-1])
    write_csv(tmp_path / "none.csv", [])
    return [str(tmp_path), str(tmp_path / "absent.csv")]


def collect_audit(table) -> list[tuple]:
    return [
        (Path(path).name, *rest) for path, *rest in build_load_audit(table).collect()
    ]


def test_each_file_loads_atomically(spark, warehouse, inputs, caplog):
    assert get_latest_file_outcomes(warehouse.fact_table()).isEmpty()
    outcomes = load_files(inputs, warehouse.fact_table())
    assert [outcome.status for outcome in outcomes] == [
        row[1] for row in EXPECTED_AUDIT
    ]
    assert_rows_equal(
        spark.table("raw.pos_transactions"),
        [as_tuple(convert_record(row)) for row in VALID_RECORDS * 2],
    )
    assert_rows_equal(collect_audit(warehouse.fact_table()), EXPECTED_AUDIT)
    assert sum(record.levelname == "ERROR" for record in caplog.records) == 3


def test_rerun_loads_only_repaired_files_unless_reload_is_set(
    warehouse, inputs, tmp_path
):
    table = warehouse.fact_table()
    load_files(inputs, table)
    write_csv(tmp_path / "bad.csv", VALID_RECORDS)
    load_files(inputs, table)
    assert table.read().count() == 9
    assert ("bad.csv", "loaded", 3, 0, 3, 20.01) in collect_audit(table)
    load_files(inputs, table, reload=True)
    assert table.read().count() == 18


def test_modified_file_is_reprocessed(warehouse, tmp_path):
    table = warehouse.fact_table()
    path = tmp_path / "sales.csv"
    for records, status in [
        (VALID_RECORDS, "loaded"),
        (VALID_RECORDS[:2], "loaded"),
        ([{"city": "x"}], "bad_rows"),
    ]:
        assert [
            outcome.status for outcome in load_files(write_csv(path, records), table)
        ] == [status]
    assert_rows_equal(collect_audit(table), [("sales.csv", "bad_rows", 1, 1, 5, 30.02)])


def test_explicit_file_hidden_from_spark_is_reported_as_bad_name(warehouse, tmp_path):
    outcomes = load_files(
        write_csv(tmp_path / "_till.csv", VALID_RECORDS), warehouse.fact_table()
    )
    assert [outcome.status for outcome in outcomes] == ["bad_name"]


def test_retry_after_publish_reports_same_outcomes(warehouse, inputs):
    attempts = count(1)
    with failing_moves(lambda path: "/receipts/" in path and next(attempts) == 1):
        outcomes = load_files(inputs, warehouse.fact_table(), retries=IMMEDIATE_RETRY)
    assert [outcome.status for outcome in outcomes] == [
        row[1] for row in EXPECTED_AUDIT
    ]
    assert warehouse.fact_table().read().count() == 6


@pytest.mark.parametrize("step", ["/pending/", "/v000001/", "/receipts/"])
def test_restart_matches_uninterrupted_run(warehouse, inputs, step):
    batch_numbers = count(1)
    with failing_moves(lambda path: step in path and next(batch_numbers) == 2):
        with pytest.raises(OutageError):
            load_files(
                inputs, warehouse.fact_table(), files_per_batch=2, retries=NO_RETRY
            )
    assert warehouse.fact_table().read().count() in (3, 6)
    load_files(inputs, warehouse.fact_table())
    assert_rows_equal(collect_audit(warehouse.fact_table()), EXPECTED_AUDIT)


def test_failed_step_is_retried_up_to_three_times(warehouse, inputs):
    table, attempts = warehouse.fact_table(), count(1)
    with failing_moves(lambda path: "/pending/" in path and next(attempts) <= 7):
        with pytest.raises(OutageError):
            load_files(inputs, table, retries=IMMEDIATE_RETRY)
        assert table.read().isEmpty()
        load_files(inputs, table, retries=IMMEDIATE_RETRY)
    assert_rows_equal(collect_audit(table), EXPECTED_AUDIT)


def test_concurrent_load_is_rejected(warehouse, inputs):
    with warehouse.fact_table().writing(), pytest.raises(AlreadyRunningError):
        load_files(inputs, warehouse.fact_table())


def test_daily_run_reports_existing_and_new_sales(spark, warehouse, inputs):
    warehouse.fact_table().append(
        make_df(spark, [sale(at="2023-06-01", cost="100.01")])
    )
    run = load_and_report(inputs, warehouse)
    assert len(run.files) == len(EXPECTED_AUDIT)
    assert_rows_equal(run.city_report, [("Avon", 7, 140.03, 2, 53.34)])
    assert spark.table("summary.payment_behavior").count() == 2
