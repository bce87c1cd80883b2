"""Full refresh and incremental backfill of the daily summary tables."""

from collections.abc import Callable, Iterable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import trunc

from tillroll.functions.dates import sale_day
from tillroll.operators.summaries import STANDARD_SUMMARIES, Summary, build_summaries
from tillroll.plans.concurrency import run_concurrently
from tillroll.plans.retries import DEFAULT_RETRIES, RetryPolicy
from tillroll.scaling.joins import Lookup, join_lookup
from tillroll.sources.fact_table import FactTable
from tillroll.sources.locks import exclusive_run
from tillroll.warehouse import Warehouse


def refresh_lock(
    warehouse: Warehouse, wait: bool = False
) -> AbstractContextManager[Callable[[], None]]:
    """Return a context manager for the exclusive refresh lock.

    Hold it from the first read to the last write so a stale refresh cannot overwrite a newer one.
    """
    return exclusive_run(warehouse.spark, f"{warehouse.root}/locks/refresh", wait=wait)


def refresh_summaries(
    warehouse: Warehouse,
    summaries: Iterable[Summary] = STANDARD_SUMMARIES,
    *,
    sales: DataFrame | None = None,
    retries: RetryPolicy = DEFAULT_RETRIES,
    wait: bool = False,
) -> None:
    """Fully rebuild the summary tables from a single scan of ``sales`` (default: the fact table).

    Each table is replaced atomically, so an interruption leaves either its old or new version.
    Raises if another refresh is running, unless ``wait`` is set.
    """
    summaries = list(summaries)

    def publish(summary: Summary) -> None:
        table = warehouse.summary_table(summary)
        with table.writing():
            check_lock()
            retries.run(
                f"replacing {summary.name}",
                lambda: table.replace(summary_dfs[summary.name]),
            )

    with refresh_lock(warehouse, wait) as check_lock:
        sales = warehouse.fact_table().read() if sales is None else sales
        summary_dfs = retries.run(
            "summing up the sales", lambda: build_summaries(sales, summaries)
        )
        run_concurrently(warehouse.spark, publish, summaries)


def get_affected_dates(new_sales: DataFrame) -> DataFrame:
    """Return each distinct ``metric_date`` whose summaries are affected by ``new_sales``."""
    return new_sales.select(sale_day().alias("metric_date")).distinct()


def read_sales_for_dates(table: FactTable, date_lookup: Lookup) -> DataFrame:
    """Read the sales for the given dates, adding a ``metric_date`` column.

    Partition pruning skips other months, and predicate pushdown skips Parquet row groups outside
    the date ranges.
    """
    dates_by_month = date_lookup.rows.groupBy(trunc("metric_date", "month"))
    date_ranges = dates_by_month.agg(
        F.min("metric_date"), F.max("metric_date")
    ).collect()
    predicates = (
        f"txn_ts BETWEEN TIMESTAMP_NTZ '{start}' AND TIMESTAMP_NTZ '{end} 23:59:59.999999'"
        for _, start, end in date_ranges
    )
    sales = table.read_covering([month for month, _, _ in date_ranges])
    filtered_df = sales.filter(" OR ".join(predicates) or "false").withColumn(
        "metric_date", sale_day()
    )
    return join_lookup(filtered_df, date_lookup, ["metric_date"], "semi")


def backfill_summaries(
    warehouse: Warehouse,
    dates_df: DataFrame,
    summaries: Iterable[Summary] = STANDARD_SUMMARIES,
    *,
    wait: bool = False,
) -> None:
    """Recompute the summaries for the given dates from the fact table, writing only those dates.

    Existing rows for those dates are replaced, so the backfill is idempotent.
    """
    summaries = list(summaries)
    date_lookup = Lookup.of(dates_df.select("metric_date").distinct())

    def publish(summary: Summary) -> None:
        table = warehouse.summary_table(summary)
        with table.writing():
            check_lock()
            existing_df = table.read().join(date_lookup.hinted(), "metric_date", "semi")
            table.swap(existing_df, summary_dfs[summary.name])

    with refresh_lock(warehouse, wait) as check_lock:
        summary_dfs = build_summaries(
            read_sales_for_dates(warehouse.fact_table(), date_lookup), summaries
        )
        run_concurrently(warehouse.spark, publish, summaries)
