"""Incremental updates to the fact table and its summaries, replacing a daily rebuild."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.summaries import STANDARD_SUMMARIES, Summary
from tillroll.plans.refresh import (
    backfill_summaries,
    get_affected_dates,
    refresh_summaries,
)
from tillroll.schema import SALE_COLUMNS
from tillroll.streaming.increments import (
    DEFAULT_STREAM_CONFIG,
    Pace,
    read_sales_stream,
    start_foreach_batch,
)
from tillroll.warehouse import Warehouse


def keep_warehouse_current(
    warehouse: Warehouse,
    source: str,
    checkpoint_dir: str,
    config: Pace = DEFAULT_STREAM_CONFIG,
    *,
    summaries: Iterable[Summary] = STANDARD_SUMMARIES,
) -> StreamingQuery:
    """Append each micro-batch to the fact table and recompute summaries for the affected dates.

    Missing summaries are built in full first. Dates are recomputed from the fact table, so they
    include sales loaded by other jobs, and measures do not need to be additive.
    """
    summaries, fact_table = list(summaries), warehouse.fact_table()

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        with fact_table.writing(wait=True):
            fact_table.append(batch_df.select(*SALE_COLUMNS), batch_id)
            backfill_summaries(
                warehouse, get_affected_dates(batch_df), summaries, wait=True
            )

    with fact_table.writing(wait=True):
        fact_table.create_if_absent()
        missing_summaries = [
            summary
            for summary in summaries
            if not warehouse.summary_table(summary).exists()
        ]
        refresh_summaries(warehouse, missing_summaries, wait=True)
    return start_foreach_batch(
        read_sales_stream(warehouse.spark, source, config),
        process_batch,
        checkpoint_dir,
        config,
    )
