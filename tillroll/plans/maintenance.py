"""Fact table maintenance jobs: upserts, deduplication and compaction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, when

from tillroll.functions.dates import sale_month
from tillroll.functions.measures import as_double, count_and_exact_revenue
from tillroll.operators.quality.arrivals import latest_versions
from tillroll.operators.quality.duplicates import deduplicate_with_counts
from tillroll.scaling.joins import Lookup, join_lookup
from tillroll.scaling.scratch import materialize
from tillroll.schema import SALE_COLUMNS
from tillroll.sources.fact_table import MONTH_PARTITION_COLUMN, FactTable
from tillroll.sources.tables import ReconciliationError, generate_batch_name


def upsert_arrivals(
    table: FactTable, arrivals: DataFrame, batch: str | None = None
) -> DataFrame:
    """Upsert the latest incoming record per transaction ID, replacing all rows with that ID.

    Only files containing a matching ID are rewritten, and they are replaced atomically. After an
    interruption, rerun with the same ``batch`` to complete the upsert.
    Returns the full table with each row's ``outcome``: 'updated', 'inserted' or 'kept'.
    """
    batch = batch or generate_batch_name("merge")
    with table.writing():
        table.create_if_absent()
        if not table.has_batch(batch):
            _upsert_batch(table, arrivals, batch)
        outcome = when(table.written_by(batch), col("merge_outcome")).otherwise("kept")
        return table.read_with_origin().select(*SALE_COLUMNS, outcome.alias("outcome"))


def deduplicate_table(table: FactTable) -> None:
    """Remove exact duplicates, recording each row's occurrence count in ``copies``."""
    with table.writing():
        table.replace(
            deduplicate_with_counts(table.read_with_origin(), keep=["source_file"])
        )


def compact(table: FactTable) -> DataFrame:
    """Compact the table into monthly partitions, each with a few files of disjoint ID ranges.

    Files are split by size rather than by month, so a large month is spread over many tasks. The
    rewrite is committed only if every month's row count and revenue are unchanged. Returns the
    monthly statistics that this check computed on the new files, for reuse by `monthly_layout`.
    """
    with table.writing():
        sales, measured = table.read_with_origin(), None

        def reconcile_totals(written_df: DataFrame) -> None:
            nonlocal measured
            measured = materialize(_compute_monthly_stats(written_df).coalesce(1))
            totals = measured.select(
                "sale_month", "total_transactions", "total_revenue"
            ).collect()
            if mismatches := set(map(tuple, totals)) ^ _collect_monthly_totals(sales):
                raise ReconciliationError(
                    f"compaction changed these totals: {sorted(mismatches)}"
                )

        sales_with_month = sales.withColumn(MONTH_PARTITION_COLUMN, sale_month())
        table.replace(
            sales_with_month,
            folders_by=[MONTH_PARTITION_COLUMN],
            check=reconcile_totals,
        )
    return measured


def monthly_layout(table: FactTable, *, measured: DataFrame | None = None) -> DataFrame:
    """Return the row count, ID range, revenue and file count for each month.

    Pass the result of `compact` as ``measured`` to get the compacted layout without a table scan.
    """
    stats_df = _compute_monthly_stats(table.read()) if measured is None else measured
    return stats_df.select(
        "sale_month",
        col("total_transactions").alias("row_count"),
        "min_id",
        "max_id",
        as_double("total_revenue"),
        "file_count",
    )


def _upsert_batch(table: FactTable, arrivals: DataFrame, batch: str) -> None:
    join_keys = ["transaction_id"]
    incoming_ids = Lookup.of(arrivals.select(*join_keys).distinct())
    existing_ids_df = (
        table.read()
        .filter(incoming_ids.covering_ranges(*join_keys))
        .select(*join_keys, "_metadata.file_path")
    )
    matched_df = materialize(
        join_lookup(existing_ids_df, incoming_ids, join_keys, "semi").distinct()
    )
    affected_files = [
        uri for (uri,) in matched_df.select("file_path").distinct().collect()
    ]

    updated_ids = Lookup.of(
        matched_df.select(*join_keys, lit("updated").alias("merge_outcome")).distinct()
    )
    upserts_df = (
        latest_versions(arrivals)
        .select(*SALE_COLUMNS)
        .join(updated_ids.hinted(), join_keys, "left")
    )
    unchanged_df = join_lookup(
        table.read_files(affected_files), updated_ids, join_keys, "anti"
    )
    merged_df = unchanged_df.withColumn("merge_outcome", lit("kept")).unionByName(
        upserts_df.fillna("inserted", ["merge_outcome"]), allowMissingColumns=True
    )
    table.append(merged_df, batch, retire=affected_files)


def _compute_monthly_stats(table_df: DataFrame) -> DataFrame:
    return table_df.groupBy(sale_month().alias("sale_month")).agg(
        *count_and_exact_revenue(),
        F.min("transaction_id").alias("min_id"),
        F.max("transaction_id").alias("max_id"),
        count_distinct("_metadata.file_path").cast("int").alias("file_count"),
    )


def _collect_monthly_totals(sales: DataFrame) -> set[tuple]:
    return set(
        map(
            tuple, sales.groupBy(sale_month()).agg(*count_and_exact_revenue()).collect()
        )
    )
