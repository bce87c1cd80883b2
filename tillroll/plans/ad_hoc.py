"""Ad hoc Spark SQL queries over the fact and summary tables."""

from collections.abc import Iterable, Mapping
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.summaries import STANDARD_SUMMARIES, Summary
from tillroll.warehouse import FACT_TABLE_NAME, Warehouse

# Directory of bundled SQL files for `run_sql`.
STATEMENTS = Path(__file__).with_name("statements")


def register_warehouse_views(
    warehouse: Warehouse, summaries: Iterable[Summary] = STANDARD_SUMMARIES
) -> None:
    """Register existing warehouse tables under their qualified and unqualified names."""
    tables = {summary.name: warehouse.summary_table(summary) for summary in summaries}
    for view_name, table in {FACT_TABLE_NAME: warehouse.fact_table(), **tables}.items():
        if table.exists():
            table.register()
            table.read().createOrReplaceTempView(view_name)


def register_sales_views(
    sales: DataFrame, summaries: Iterable[Summary] = STANDARD_SUMMARIES
) -> None:
    """Register a sales DataFrame and its summaries as temp views with the unqualified table names.

    Nothing is materialized: a summary is computed only when a query reads it.
    """
    sales.createOrReplaceTempView(FACT_TABLE_NAME)
    for summary in summaries:
        summary.build(sales).createOrReplaceTempView(summary.name)


def run_sql(
    spark: SparkSession,
    statement: str | Path,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run one SQL statement, given as a string or a file `Path`, with ``:name`` parameters.

    Raises `FileNotFoundError` for a missing file and `AnalysisException` for an invalid statement.
    """
    sql = (
        statement.read_text(encoding="utf-8")
        if isinstance(statement, Path)
        else statement
    )
    return spark.sql(sql, dict(parameters) if parameters else None)
