"""Daily revenue per city, where a correction replaces the earlier version of the sale."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.dates import sale_day
from tillroll.operators.quality.arrivals import latest_versions
from tillroll.scaling.joins import Lookup
from tillroll.schema import MONEY_TOTAL
from tillroll.sources.keyed_table import KeyedTable
from tillroll.streaming.increments import (
    DEFAULT_STREAM_CONFIG,
    Pace,
    read_sales_stream,
    start_foreach_batch,
)

REVENUE_KEY = ("metric_date", "city")
VERSION_KEY = ("transaction_id",)


def start_corrected_revenue_stream(
    source: str,
    target: KeyedTable,
    versions_table: KeyedTable,
    checkpoint_dir: str,
    config: Pace = DEFAULT_STREAM_CONFIG,
) -> StreamingQuery:
    """Maintain counts and exact revenue in ``target``, using each transaction's latest version.

    ``versions_table`` stores those versions. Each micro-batch adds its new versions and retracts
    the ones they replace, so only the affected dates and cities are written.
    """

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        with target.writing(wait=True), versions_table.writing(wait=True):
            if versions_table.has_batch(batch_id):
                return
            latest_df = _get_latest_versions(batch_df, versions_table).persist()
            try:
                # Upsert the versions last, so a retry between the two writes computes the same updates.
                _adjust_totals(target, latest_df, batch_id)
                versions_table.upsert(latest_df.drop("replaced"), batch_id)
            finally:
                latest_df.unpersist()

    return start_foreach_batch(
        read_sales_stream(target.spark, source, config),
        process_batch,
        checkpoint_dir,
        config,
    )


def _get_latest_versions(batch_df: DataFrame, versions_table: KeyedTable) -> DataFrame:
    """Return the incoming rows that become current, with any previous version in ``replaced``."""
    columns = ["transaction_id", "arrived_at", "arrival_id", *REVENUE_KEY, "total_cost"]
    incoming_df = batch_df.withColumn("metric_date", sale_day()).select(*columns)
    if not versions_table.exists():
        return latest_versions(incoming_df).withColumn(
            "replaced", lit(None).cast(incoming_df.schema)
        )
    candidates = Lookup.of(latest_versions(incoming_df))
    current_df = (
        versions_table.read()
        .filter(candidates.covering_ranges("transaction_id"))
        .join(candidates.hinted(), "transaction_id", "semi")
        .select("transaction_id", struct(*columns).alias("replaced"))
    )
    return candidates.rows.join(current_df, "transaction_id", "left").filter(
        "replaced IS NULL OR (arrived_at, arrival_id) > (replaced.arrived_at, replaced.arrival_id)"
    )


def _adjust_totals(target: KeyedTable, latest_df: DataFrame, batch_id: str) -> None:
    additions_df = latest_df.selectExpr(
        *REVENUE_KEY, "1L AS total_transactions", "total_cost AS total_revenue"
    )
    retractions_df = latest_df.filter("replaced IS NOT NULL").select("replaced.*")
    changes_df = additions_df.union(
        retractions_df.selectExpr(*REVENUE_KEY, "-1", "-total_cost")
    )
    if target.exists():
        affected_keys_df = changes_df.select(*REVENUE_KEY).distinct()
        changes_df = changes_df.union(
            target.read().join(affected_keys_df, list(REVENUE_KEY), "semi")
        )
    updated_totals_df = changes_df.groupBy(*REVENUE_KEY).agg(
        F.sum("total_transactions").alias("total_transactions"),
        F.sum("total_revenue").cast(MONEY_TOTAL).alias("total_revenue"),
    )
    target.upsert(updated_totals_df, batch_id, remove=col("total_transactions") == 0)
