"""End-to-end daily pipeline, from CSV ingestion to the city report."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillroll.operators.reports.cities import city_metrics
from tillroll.operators.summaries import CITY_SUMMARY
from tillroll.plans.load import FileOutcome, load_files
from tillroll.plans.refresh import refresh_summaries
from tillroll.sources.csv_files import Inputs
from tillroll.warehouse import Warehouse


@dataclass(frozen=True)
class DailyRunResult:
    """Per-file load outcomes and the resulting city report."""

    files: list[FileOutcome]
    city_report: DataFrame


def load_and_report(
    inputs: Inputs, warehouse: Warehouse, *, reload: bool = False
) -> DailyRunResult:
    """Load new files, refresh the summaries and build the report from the city summary table."""
    outcomes = load_files(inputs, warehouse.fact_table(), reload=reload)
    refresh_summaries(warehouse)
    city_summary_df = warehouse.summary_table(CITY_SUMMARY).read()
    return DailyRunResult(outcomes, city_metrics(city_summary_df, with_days=True))
