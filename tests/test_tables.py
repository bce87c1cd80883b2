"""Test table storage: atomic writes, catalog names, patches, locks and scratch space."""

import os
import time
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, create_map, explode, lit, raise_error

from tests.faults import OutageError, failing_moves
from tests.support import assert_rows_equal, make_df, sale
from tillroll.plans.maintenance import compact
from tillroll.scaling.scratch import materialize, new_scratch_path, scratch_scope
from tillroll.schema import SALE_COLUMNS
from tillroll.sources.catalog import NameConflictError
from tillroll.sources.fact_table import FactTable
from tillroll.sources.keyed_table import KeyedTable
from tillroll.sources.locks import (
    LEASE_SECONDS,
    AlreadyRunningError,
    LostLockError,
    exclusive_run,
)
from tillroll.sources.tables import MissingTableError, SchemaMismatchError, Table


def sales(spark, *txn_ids):
    return make_df(spark, map(sale, txn_ids)).coalesce(1)


def ids(df) -> list[int]:
    return sorted(row.transaction_id for row in df.collect())


def make_key_value_df(spark, **values):
    return spark.range(1).select(
        explode(create_map(*map(lit, sum(values.items(), ()))))
    )


def test_append_preserves_duplicates_and_sorts_each_file(spark, tmp_path):
    table = FactTable(spark, tmp_path, "appends.sales")
    with pytest.raises(MissingTableError):
        table.read()
    table.create_if_absent()
    assert spark.table("appends.sales").isEmpty()
    for _ in range(2):
        table.append(sales(spark, 3, 1, 2).withColumn("source_file", lit("a.csv")))
        table.create_if_absent()
    assert spark.table("appends.sales").columns == list(SALE_COLUMNS)
    assert ids(spark.table("appends.sales")) == ids(table.read()) == [1, 1, 2, 2, 3, 3]
    ids_per_file = [
        pq.read_table(path)["transaction_id"]
        for path in tmp_path.rglob("part-*.parquet")
    ]
    assert [column.to_pylist() for column in ids_per_file] == [[1, 2, 3]] * 2


@pytest.mark.parametrize(
    "change",
    [
        lambda df: df.drop("season"),
        lambda df: df.withColumn("till", lit(1)),
        lambda df: df.withColumn("total_cost", lit(1.0)),
    ],
    ids=["missing", "extra", "other type"],
)
def test_append_rejects_schema_mismatch(spark, tmp_path, change):
    table = FactTable(spark, tmp_path)
    with pytest.raises(SchemaMismatchError):
        table.append(change(sales(spark, 1)))
    assert not table.exists()


@pytest.mark.parametrize("step", ["/pending/", "/v000001/", "/receipts/"])
def test_named_batch_append_is_idempotent_after_failure_at_any_step(
    spark, tmp_path, step
):
    FactTable(spark, tmp_path).append(sales(spark, 1))
    with failing_moves(lambda path: step in path), pytest.raises(OutageError):
        FactTable(spark, tmp_path).append(sales(spark, 2, 3), "monday")
    table = FactTable(spark, tmp_path)
    assert ids(table.read()) in ([1], [1, 2, 3])
    for _ in range(2):
        table.append(sales(spark, 2, 3), "monday")
    assert ids(table.read()) == [1, 2, 3]
    assert table.superseded() == [
        f"file:{orphan}" for orphan in (tmp_path / "staging").iterdir()
    ]


def test_failed_write_preserves_table_and_cleans_up_staging(spark, tmp_path):
    table = FactTable(spark, tmp_path)
    table.append(sales(spark, 1))
    failing_df = table.read().withColumn(
        "city", raise_error("made-up failure").cast("string")
    )
    for write in (table.append, table.replace):
        with pytest.raises(Exception, match="made-up failure"):
            write(failing_df)
    assert ids(table.read()) == [1]
    assert not list((tmp_path / "staging").iterdir())


def test_replace_keeps_old_version_readable_and_lists_it_as_superseded(spark, tmp_path):
    table = FactTable(spark, tmp_path)
    table.append(sales(spark, 1))
    snapshot_df = table.read()
    table.replace(sales(spark, 2))
    assert (ids(snapshot_df), ids(table.read())) == ([1], [2])
    assert table.superseded() == [f"file:{tmp_path}/v000001"]


def test_files_outside_table_cannot_be_retired(spark, tmp_path):
    with pytest.raises(ValueError):
        FactTable(spark, tmp_path / "table").append(
            sales(spark, 1), retire=[f"file:{tmp_path}/x"]
        )


def test_catalog_entry_is_not_overwritten_by_another_table(spark, tmp_path):
    Table(spark, tmp_path / "first", ["key"], "owned.numbers").replace(
        make_key_value_df(spark, a=1)
    )
    with pytest.raises(NameConflictError):
        Table(spark, tmp_path / "second", ["key"], "owned.numbers").replace(
            make_key_value_df(spark, a=2)
        )
    scratch_table = Table(
        spark, new_scratch_path(spark, "table"), ["key"], "owned.numbers"
    )
    scratch_table.replace(make_key_value_df(spark, a=3))
    assert_rows_equal(scratch_table.read(), [("a", 3)])
    assert_rows_equal(spark.table("owned.numbers"), [("a", 1)])


def test_replace_updates_catalog_entry_across_schema_changes(spark, tmp_path):
    table = Table(spark, tmp_path / "a b", ["key"], "reshaped.numbers")
    for value in (1, 2, "three"):
        table.replace(make_key_value_df(spark, a=value))
        assert_rows_equal(spark.table("reshaped.numbers"), [("a", value)])


def test_read_covering_prunes_month_partitions(spark, tmp_path):
    table = FactTable(spark, tmp_path)
    table.append(make_df(spark, [sale(1, "2024-01-31"), sale(2, "2024-02-01")]))
    compact(table)
    table.append(make_df(spark, [sale(3, "2024-02-02")]))
    (january_file,) = tmp_path.glob("v000002/sale_month=2024-01-01/part-*")
    # Corrupt the file so that the read fails unless its partition is pruned.
    january_file.write_bytes(b"not parquet")
    assert ids(table.read_covering([date(2024, 2, 14)])) == [2, 3]


def test_patches_apply_upserts_and_deletes_and_are_compacted(spark, tmp_path):
    def open_table():
        return KeyedTable(spark, tmp_path, ["key"], "patched.numbers", max_patches=3)

    def assert_table_equals(**expected):
        assert_rows_equal(open_table().read(), expected.items())
        assert_rows_equal(spark.table("patched.numbers"), expected.items())

    open_table().upsert(make_key_value_df(spark, a=1, b=1, c=1), "first")
    open_table().upsert(
        make_key_value_df(spark, a=2, b=0, d=2), "second", remove=col("value") == 0
    )
    assert_table_equals(a=2, c=1, d=2)
    open_table().swap(
        make_key_value_df(spark, c=1, d=2), make_key_value_df(spark, b=3, d=3)
    )
    assert_table_equals(a=2, b=3, d=3)
    open_table().upsert(make_key_value_df(spark, a=4))
    open_table().upsert(make_key_value_df(spark, a=2), "second")
    with pytest.raises(SchemaMismatchError):
        open_table().upsert(make_key_value_df(spark, a="five"))
    assert_table_equals(a=4, b=3, d=3)
    assert [Path(path).name for path in open_table().superseded()] == [
        "v000001",
        "v000001-patches",
    ]


def test_lock_prevents_concurrent_runs(spark, tmp_path):
    with exclusive_run(spark, str(tmp_path), lease_seconds=1.5):
        time.sleep(2)
        with pytest.raises(AlreadyRunningError), exclusive_run(
            spark, str(tmp_path), 1.5
        ):
            pass
    with exclusive_run(spark, str(tmp_path)):
        pass
    assert not list(tmp_path.iterdir())


def test_waiting_run_acquires_lock_once_available(spark, tmp_path):
    (tmp_path / "claim-of-another-run").touch()
    start = time.monotonic()
    with exclusive_run(spark, str(tmp_path), lease_seconds=1, wait=True):
        assert time.monotonic() - start > 0.9


def test_writer_with_expired_lease_cannot_commit(spark, tmp_path, monkeypatch):
    table = FactTable(spark, tmp_path)
    with table.writing():
        table.append(sales(spark, 1))
        future_clock = SimpleNamespace(time=lambda: time.time() + LEASE_SECONDS + 1)
        monkeypatch.setattr("tillroll.sources.locks.time", future_clock)
        with pytest.raises(LostLockError):
            table.append(sales(spark, 2))
    assert ids(table.read()) == [1]


def test_stale_lock_from_killed_run_expires(spark, tmp_path):
    stale_lock = tmp_path / "claim-of-a-killed-run"
    stale_lock.touch()
    os.utime(stale_lock, (0, 0))
    with exclusive_run(spark, str(tmp_path)):
        assert stale_lock.exists()


def test_scratch_files_use_configured_checkpoint_dir(spark):
    (path,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in path


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=fake_context), "rows")


def test_scratch_scope_deletes_only_its_own_files(spark):
    def get_input_file(df) -> Path:
        return Path(df.inputFiles()[0].removeprefix("file:"))

    unscoped_file = get_input_file(materialize(spark.range(1)))
    with scratch_scope(spark):
        scoped_file = get_input_file(materialize(spark.range(1)))
        assert scoped_file.exists()
    assert unscoped_file.exists() and not scoped_file.exists()
