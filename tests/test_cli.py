"""End-to-end CLI tests for the warehouse lifecycle."""

import pytest

from tests.support import make_arrival, sale, make_raw_sale, write_csv, write_parquet
from tillroll.cli import EXIT_FAILURE, EXIT_FILES_REJECTED, main
from tillroll.schema import ARRIVAL_SCHEMA


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args, status=0) -> str:
        assert main(list(map(str, args))) == status
        return capsys.readouterr().out.replace(" ", "")

    return run_cli


def test_pipeline_from_ingest_to_reports(run, warehouse, tmp_path):
    root = warehouse.root
    export_dir = tmp_path / "export"
    arrivals_dir = tmp_path / "arrivals"
    csv_path = write_csv(
        tmp_path / "monday.csv", [make_raw_sale(), make_raw_sale(transaction_id="2")]
    )
    assert "|Avon|2|20.0|1|10.0|" in run("daily", root, csv_path)
    assert "1missing" in run(
        "load", root, csv_path, tmp_path / "x", "--reload", status=EXIT_FILES_REJECTED
    )
    assert "monday.csv|loaded|2|0|4|40.0|" in run("files", root)

    correction = make_arrival(1, "2025-01-01", sale(2, cost="30"))
    write_parquet(arrivals_dir / "first.parquet", [correction], ARRIVAL_SCHEMA)
    run("dedupe", root)
    run("merge", root, arrivals_dir)
    run("stream", root, "new_sales", arrivals_dir)
    run("compact", root)
    run("refresh", root, "2024-01-05")
    assert "|Cash|2|40.0|20.0|" in run(
        "sql", root, "--text", "FROM summary.payment_behavior"
    )
    assert "raw/pos_transactions/v000001" in run("superseded", root)

    run("export", root, export_dir, "--as-of", "2024-01-06")
    live_output = run("report", root, "loyalty_score", "--as-of", "2024-01-06")
    assert live_output == run(
        "report", tmp_path / "lost", "loyalty_score", "--fallback", export_dir
    )
    run("report", tmp_path / "lost", "loyalty_score", status=EXIT_FAILURE)


def test_named_query_prints_or_writes_results(run, spark, data_dir, tmp_path):
    assert "PortAldervane" in run("query", "distinct_cities", data_dir)
    filtered_output = run(
        "query", "yearly_city_metrics", data_dir, "--where", "city = 'Castrevel'"
    )
    assert (
        "|Castrevel|2024|" in filtered_output and "PortAldervane" not in filtered_output
    )
    run("query", "top_products", data_dir, "--output", tmp_path / "top")
    assert spark.read.parquet(str(tmp_path / "top")).count() == 20
    run("query", "no_such_query", data_dir, status=EXIT_FAILURE)
