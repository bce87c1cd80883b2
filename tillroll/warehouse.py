"""Warehouse layout for a retail chain: one root, with a subdirectory per catalog namespace."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tillroll.operators.summaries import Summary
from tillroll.scaling.scratch import new_scratch_path
from tillroll.sources.fact_table import FactTable
from tillroll.sources.keyed_table import KeyedTable
from tillroll.sources.tables import Table
from tillroll.storage import Storage

FACT_TABLE_NAME = "pos_transactions"


@dataclass(frozen=True)
class Warehouse:
    """Provides access to the fact table, daily summaries and streaming tables under ``root``."""

    spark: SparkSession
    root: str
    raw_namespace: str = "raw"
    summary_namespace: str = "summary"
    live_namespace: str = "live"

    def fact_table(self) -> FactTable:
        qualified_name = f"{self.raw_namespace}.{FACT_TABLE_NAME}"
        return FactTable(
            self.spark, f"{self.root}/raw/{FACT_TABLE_NAME}", qualified_name
        )

    def quarantine(self) -> Table:
        """Return the table of records that failed conversion during a streaming load."""
        qualified_name = f"{self.raw_namespace}.quarantine"
        return Table(
            self.spark, f"{self.root}/raw/quarantine", ["source_file"], qualified_name
        )

    def summary_table(self, summary: Summary) -> KeyedTable:
        qualified_name = f"{self.summary_namespace}.{summary.name}"
        return KeyedTable(
            self.spark,
            f"{self.root}/summary/{summary.name}",
            summary.key,
            qualified_name,
        )

    def live_table(self, name: str, key: Sequence[str]) -> KeyedTable:
        """Return a table maintained by a streaming job."""
        qualified_name = f"{self.live_namespace}.{name}"
        return KeyedTable(self.spark, f"{self.root}/live/{name}", key, qualified_name)

    def superseded(self) -> list[str]:
        """List the directories and files no longer referenced, for a retention job to delete."""
        table_dirs = Storage(self.spark).matches(f"{self.root}/{{raw,summary,live}}/*")
        return [
            path
            for table_dir in table_dirs
            for path in Table(self.spark, table_dir.path, ()).superseded()
        ]


def create_temp_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty temporary warehouse that lasts until the application ends."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))
