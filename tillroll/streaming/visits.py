"""Sessionization of purchases into shopping visits, per customer and city.

Spark's session windows either drop late rows or re-emit every session on each micro-batch.
Here each micro-batch is merged with only the stored visits for the surrounding dates, so a late
sale can extend a visit or merge two visits at any time.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_from_unix_date,
    explode,
    floor,
    lit,
    sequence,
    to_date,
    unix_date,
)
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.dates import wall_clock_seconds
from tillroll.scaling.joins import Lookup
from tillroll.scaling.ordering import rows_before, cumulative_window
from tillroll.schema import MONEY_TOTAL
from tillroll.sources.keyed_table import KeyedTable
from tillroll.streaming.increments import (
    DEFAULT_STREAM_CONFIG,
    Pace,
    read_sales_stream,
    start_foreach_batch,
)

VISIT_KEY = ("customer_name", "city", "visit_start")

# Maximum gap between consecutive purchases in the same visit.
SESSION_GAP = timedelta(minutes=30)

_VISITOR_KEY = ["customer_name", "city"]


def customer_visits(
    sales_df: DataFrame, session_gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Sessionize sales into visits, each with a start, end, transaction count and exact revenue."""
    return _merge_intervals(
        _aggregate_by_time_bucket(sales_df, session_gap), session_gap
    )


def start_visits_stream(
    source: str,
    target: KeyedTable,
    checkpoint_dir: str,
    config: Pace = DEFAULT_STREAM_CONFIG,
    *,
    session_gap: timedelta = SESSION_GAP,
) -> StreamingQuery:
    """Maintain the `customer_visits` of all streamed sales in ``target``, keyed by `VISIT_KEY`."""

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        with target.writing(wait=True):
            if target.has_batch(batch_id):
                return
            buckets_df = _aggregate_by_time_bucket(batch_df, session_gap)
            if target.exists():
                affected_df = find_affected_visits(target.read(), batch_df, session_gap)
                target.swap(
                    affected_df,
                    _merge_intervals(affected_df.unionByName(buckets_df), session_gap),
                    batch_id,
                )
            else:
                target.upsert(_merge_intervals(buckets_df, session_gap), batch_id)

    return start_foreach_batch(
        read_sales_stream(target.spark, source, config),
        process_batch,
        checkpoint_dir,
        config,
    )


def _aggregate_by_time_bucket(sales_df: DataFrame, session_gap: timedelta) -> DataFrame:
    """Pre-aggregate each visitor's sales into time buckets of length ``session_gap``.

    Sales in one bucket always belong to the same visit. This limits skew: a visitor's row count
    is bounded by the time range, even if they account for most of the sales.
    """
    time_bucket = floor(
        wall_clock_seconds("txn_ts") / (session_gap // timedelta(seconds=1))
    )
    intervals_df = sales_df.select(
        *_VISITOR_KEY,
        time_bucket.alias("part"),
        col("txn_ts").alias("visit_start"),
        col("txn_ts").alias("visit_end"),
        lit(1).alias("total_transactions"),
        col("total_cost").alias("total_revenue"),
    )
    return _aggregate_intervals(intervals_df)


def _merge_intervals(intervals_df: DataFrame, session_gap: timedelta) -> DataFrame:
    """Merge each visitor's intervals that overlap or are at most ``session_gap`` apart."""
    visitor_window = Window.partitionBy(*_VISITOR_KEY).orderBy(
        "visit_start", "visit_end"
    )
    session_cutoff = F.max("visit_end").over(rows_before(visitor_window)) + lit(
        session_gap
    )
    return _aggregate_intervals(
        intervals_df.withColumn(
            "starts_visit", col("visit_start") > session_cutoff
        ).withColumn(
            "part", count_if("starts_visit").over(cumulative_window(visitor_window))
        )
    )


def _aggregate_intervals(intervals_df: DataFrame) -> DataFrame:
    return (
        intervals_df.groupBy(*_VISITOR_KEY, "part")
        .agg(
            F.min("visit_start").alias("visit_start"),
            F.max("visit_end").alias("visit_end"),
            F.sum("total_transactions").alias("total_transactions"),
            F.sum("total_revenue").cast(MONEY_TOTAL).alias("total_revenue"),
        )
        .drop("part")
    )


def find_affected_visits(
    visits_df: DataFrame, sales_df: DataFrame, session_gap: timedelta
) -> DataFrame:
    """Return visits overlapping a date within ``session_gap`` of a new sale by the same visitor."""
    txn_ts, gap = col("txn_ts"), lit(session_gap)
    affected_days = Lookup.of(
        sales_df.select(
            *_VISITOR_KEY, _explode_date_range(txn_ts - gap, txn_ts + gap)
        ).distinct()
    )
    start_day, end_day = affected_days.rows.selectExpr(
        "ifnull(min(day), 0)", "ifnull(max(day), 0) + 1"
    ).first()
    start_ts, end_ts = (
        date_from_unix_date(lit(day)).cast("timestamp_ntz")
        for day in (start_day, end_day)
    )
    return (
        visits_df.filter((col("visit_end") >= start_ts) & (col("visit_start") < end_ts))
        .select("*", _explode_date_range(col("visit_start"), col("visit_end")))
        .join(affected_days.hinted(), [*_VISITOR_KEY, "day"], "semi")
        .drop("day")
        .distinct()
    )


def _explode_date_range(start_ts: Column, end_ts: Column) -> Column:
    start_day, end_day = (unix_date(to_date(ts)) for ts in (start_ts, end_ts))
    return explode(sequence(start_day, end_day)).alias("day")
