"""Customer totals, bootstrapped from the fact table and updated from the sales stream."""

from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.measures import as_double
from tillroll.operators.reports.customers import customer_totals, with_loyalty
from tillroll.scaling.joins import Lookup
from tillroll.schema import MONEY_TOTAL
from tillroll.sources.keyed_table import KeyedTable
from tillroll.streaming.increments import (
    DEFAULT_STREAM_CONFIG,
    Pace,
    read_sales_stream,
    start_foreach_batch,
)

CUSTOMER_KEY = ("customer_name",)

# Push up to this many names down to Parquet as equality predicates; above that, use a range filter.
_MAX_IN_LIST_SIZE = 64


def start_customer_totals_stream(
    source: str,
    history_df: DataFrame,
    target: KeyedTable,
    checkpoint_dir: str,
    config: Pace = DEFAULT_STREAM_CONFIG,
) -> StreamingQuery:
    """Maintain per-customer totals over ``history_df`` and all streamed sales in ``target``.

    The history is read once, when the table is created. After that, each micro-batch upserts only
    the customers that appear in it.
    """

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        with target.writing(wait=True):
            if not target.has_batch(batch_id):
                batch_totals = Lookup.of(_aggregate_sales(batch_df))
                existing_totals_df = lookup_customer_totals(target.read(), batch_totals)
                target.upsert(
                    _merge_totals(existing_totals_df.unionByName(batch_totals.rows)),
                    batch_id,
                )

    with target.writing(wait=True):
        target.replace(_aggregate_sales(history_df), "history")
    return start_foreach_batch(
        read_sales_stream(target.spark, source, config),
        process_batch,
        checkpoint_dir,
        config,
    )


def compute_customer_scores(
    totals_table: KeyedTable, as_of: date | None = None
) -> DataFrame:
    """Return the stored totals with a loyalty score, computed on read as it depends on the date."""
    return with_loyalty(totals_table.read(), as_of).select(
        "customer_name",
        "total_transactions",
        "promo_transactions",
        as_double("total_revenue"),
        "last_txn_ts",
        "loyalty_score",
    )


def lookup_customer_totals(totals_df: DataFrame, customers: Lookup) -> DataFrame:
    """Return the totals for the given customers.

    The table is sorted by name, so a small lookup reads only a few files.
    """
    name_col = col("customer_name")
    names = [row.customer_name for row in customers.rows.take(_MAX_IN_LIST_SIZE + 1)]
    if len(names) <= _MAX_IN_LIST_SIZE:
        return totals_df.filter(
            reduce(or_, (name_col == name for name in names), lit(False))
        )
    range_filter = name_col.between(
        *customers.rows.agg(F.min(name_col), F.max(name_col)).first()
    )
    return totals_df.filter(range_filter).join(
        customers.hinted(), "customer_name", "semi"
    )


def _aggregate_sales(sales_df: DataFrame) -> DataFrame:
    totals_df = customer_totals(sales_df)
    return totals_df.withColumn("total_revenue", col("total_revenue").cast(MONEY_TOTAL))


def _merge_totals(totals_df: DataFrame) -> DataFrame:
    return totals_df.groupBy("customer_name").agg(
        F.sum("total_transactions").alias("total_transactions"),
        F.sum("total_revenue").alias("total_revenue"),
        F.sum("promo_transactions").alias("promo_transactions"),
        F.max("last_txn_ts").alias("last_txn_ts"),
    )
