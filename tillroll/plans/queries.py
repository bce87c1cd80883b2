"""Entry points that run batch jobs on a data directory and return their output.

All writes go to scratch storage.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillroll.operators import summaries
from tillroll.operators.ingest.conversion import explode_invalid_values
from tillroll.operators.quality.duplicates import deduplicate_with_counts
from tillroll.plans import ad_hoc, maintenance, refresh, reporting, sql_summaries
from tillroll.plans.quarantine import quarantine_invalid_rows
from tillroll.scaling.scratch import new_scratch_path
from tillroll.schema import MONEY_TOTAL, SALE_COLUMNS
from tillroll.sources.datasets import (
    REPORT_DATE,
    read_arrivals,
    read_sales,
    read_staged_rows,
)
from tillroll.sources.tables import Table
from tillroll.warehouse import create_temp_warehouse


def daily_city_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the summary table of count, revenue and average ticket per day and city."""
    return _build_stored_summary(spark, data_dir, summaries.CITY_SUMMARY)


def daily_payment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the summary table of count, revenue and average ticket per day and payment method."""
    return _build_stored_summary(spark, data_dir, summaries.PAYMENT_SUMMARY)


def daily_segment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the summary table of sales, basket size and discounts per day and customer category."""
    return _build_stored_summary(spark, data_dir, summaries.SEGMENT_SUMMARY)


def daily_promo_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the summary table of promoted sales per day and promotion."""
    return _build_stored_summary(spark, data_dir, summaries.PROMOTION_SUMMARY)


def refresh_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and union all four summary tables. Measures missing from a ``dataset`` are null."""
    warehouse = create_temp_warehouse(spark)
    registry = summaries.standard_registry()
    refresh.refresh_summaries(warehouse, registry, sales=read_sales(spark, data_dir))
    summary_dfs = (
        warehouse.summary_table(summary)
        .read()
        .withColumnRenamed(summary.dimension, "dimension_value")
        .select(lit(summary.name).alias("dataset"), "*")
        for summary in registry
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), summary_dfs)


def summary_table_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a custom store type summary from incoming records, then overwrite it from the sales."""
    measures = summaries.COUNT_AND_REVENUE | summaries.MEAN_TICKET
    store_summary = summaries.Summary("daily_store_metrics", "store_type", measures)
    warehouse = create_temp_warehouse(spark)
    registry = summaries.SummaryRegistry()
    registry.register(store_summary)
    for reader in (read_arrivals, read_sales):
        refresh.refresh_summaries(warehouse, registry, sales=reader(spark, data_dir))
    return warehouse.summary_table(store_summary).read()


def sql_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and union two summary tables defined entirely in SQL files."""
    warehouse = create_temp_warehouse(spark)
    names = ("monthly_store_payments", "store_discounts")
    sql_files = {name: ad_hoc.STATEMENTS / f"{name}.sql" for name in names}
    sql_summaries.refresh_sql_summaries(
        warehouse, sql_files, sales=read_sales(spark, data_dir)
    )
    summary_dfs = (
        sql_summaries.sql_summary_table(warehouse, name)
        .read()
        .withColumn("dataset", lit(name))
        for name in names
    )
    keys = ["dataset", "sale_month", "store_type", "payment_method", "promotion"]
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), summary_dfs
    )
    return combined_df.select(
        *keys, "total_transactions", "total_revenue", "customer_count"
    )


def summary_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming records and backfill the city summary, flagging the ``rewritten`` dates."""
    warehouse = create_temp_warehouse(spark)
    summary = summaries.CITY_SUMMARY
    warehouse.fact_table().append(read_sales(spark, data_dir))
    refresh.refresh_summaries(warehouse, [summary])
    arrivals = read_arrivals(spark, data_dir).select(*SALE_COLUMNS)
    warehouse.fact_table().append(arrivals)
    affected_dates_df = refresh.get_affected_dates(arrivals)
    refresh.backfill_summaries(warehouse, affected_dates_df, [summary])
    return (
        warehouse.summary_table(summary)
        .read()
        .join(
            affected_dates_df.withColumn("rewritten", lit(True)), "metric_date", "left"
        )
        .fillna(False, ["rewritten"])
    )


def dedupe_reloaded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table without exact duplicates, with each row's occurrence count."""
    table = create_temp_warehouse(spark).fact_table()
    table.replace(deduplicate_with_counts(read_sales(spark, data_dir)))
    return table.read_with_origin().select(*SALE_COLUMNS, "copies")


def transaction_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming records into the fact table and return it with each row's merge outcome."""
    table = create_temp_warehouse(spark).fact_table()
    table.append(read_sales(spark, data_dir))
    return maintenance.upsert_arrivals(table, read_arrivals(spark, data_dir))


def ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid staged rows and return each invalid value from the quarantine table."""
    quarantine = Table(spark, new_scratch_path(spark, "quarantine"), ["row_id"])
    validation_result = quarantine_invalid_rows(
        read_staged_rows(spark, data_dir), quarantine
    )
    return explode_invalid_values(validation_result.quarantined, "row_id")


def report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the reports and compute each one's row count and revenue from its CSV files."""
    export_folder = new_scratch_path(spark, "export")
    reporting.export_reports(read_sales(spark, data_dir), export_folder, REPORT_DATE)

    def summarize_export(name: str) -> DataFrame:
        export_df = reporting.read_export(spark, export_folder, name)
        amount = (
            col("total_revenue") if "total_revenue" in export_df.columns else lit(None)
        )
        return export_df.agg(
            lit(name).alias("dataset"),
            count("*").alias("row_count"),
            F.sum(amount.cast(MONEY_TOTAL)).cast("double").alias("total_revenue"),
        )

    return reduce(DataFrame.union, map(summarize_export, reporting.REPORTS))


def stored_result_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve the yearly city report with live sales, with only its export, and with neither."""
    name = "yoy_city"
    export_folder = new_scratch_path(spark, "export")
    read_available = partial(read_sales, spark, data_dir)
    read_unavailable = create_temp_warehouse(spark).fact_table().read
    reporting.export_reports(read_available(), export_folder, names=[name])
    results = [
        reporting.serve_report(spark, name, read_available, export_folder),
        reporting.serve_report(spark, name, read_unavailable, export_folder),
        reporting.serve_report(
            spark, name, read_unavailable, new_scratch_path(spark, "no-export")
        ),
    ]
    labelled_dfs = (
        result.rows.select(lit(result.served_from).alias("served_from"), "*")
        for result in results
    )
    return reduce(DataFrame.union, labelled_dfs)


def sql_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily promotion share using a SQL file that queries the sales and a summary."""
    ad_hoc.register_sales_views(read_sales(spark, data_dir))
    return ad_hoc.run_sql(spark, ad_hoc.STATEMENTS / "daily_promo_share.sql")


def _build_stored_summary(
    spark: SparkSession, data_dir: str, summary: summaries.Summary
) -> DataFrame:
    warehouse = create_temp_warehouse(spark)
    refresh.refresh_summaries(warehouse, [summary], sales=read_sales(spark, data_dir))
    return warehouse.summary_table(summary).read()
