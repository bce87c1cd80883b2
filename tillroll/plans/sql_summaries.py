"""User-defined summary tables, each specified by a name and a file containing one SQL query."""

import logging
import re
from collections.abc import Mapping
from pathlib import Path

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.refresh import refresh_lock
from tillroll.sources.tables import Table
from tillroll.warehouse import FACT_TABLE_NAME, Warehouse

log = logging.getLogger(__name__)


def refresh_sql_summaries(
    warehouse: Warehouse,
    sql_files: Mapping[str, Path],
    *,
    sales: DataFrame | None = None,
) -> dict[str, Exception]:
    """Re-read each SQL file and overwrite its summary table with the query result.

    Queries access ``sales`` (by default, the fact table) as ``pos_transactions``. Each table is
    sorted by its first column. If a file is missing or its query fails, the existing table is left
    unchanged and the others are still refreshed. Returns those errors keyed by summary name.
    """
    errors = {}
    with refresh_lock(warehouse):
        if sales is None:
            warehouse.fact_table().register()
            sales = warehouse.fact_table().read()
        sales.createOrReplaceTempView(FACT_TABLE_NAME)
        for name, sql_file in sql_files.items():
            try:
                summary_df = _query(warehouse.spark, sql_file)
                table = sql_summary_table(warehouse, name, summary_df.columns[:1])
                with table.writing():
                    table.replace(summary_df)
            except (OSError, ValueError, PySparkException) as error:
                log.error("the summary %s keeps its old table: %s", name, error)
                errors[name] = error
    return errors


def sql_summary_table(
    warehouse: Warehouse, name: str, sort_by: list[str] | None = None
) -> Table:
    """Validate the summary name and return the table that stores the summary."""
    if not re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII):
        raise ValueError(
            f"a summary's name is a letter, then letters, digits or '_': {name!r}"
        )
    folder = f"{warehouse.root}/summary/{name}"
    return Table(
        warehouse.spark, folder, sort_by or [], f"{warehouse.summary_namespace}.{name}"
    )


def _query(spark: SparkSession, sql_file: Path) -> DataFrame:
    query = re.sub(r";(\s|--.*)*\Z", "", sql_file.read_text(encoding="utf-8"))
    # The parentheses make any non-query statement fail with a syntax error instead of executing.
    return spark.sql(f"(\n{query}\n)")
