"""Stateful streaming aggregations that upsert the changed totals in each micro-batch.

The state holds one row per day or window and dimension value, regardless of sales volume.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import window
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.measures import count_and_revenue
from tillroll.operators.summaries import Summary, standard_registry
from tillroll.sources.keyed_table import KeyedTable
from tillroll.streaming.increments import (
    DEFAULT_STREAM_CONFIG,
    Pace,
    read_sales_stream,
    start_foreach_batch,
)

PAYMENT_WINDOW_KEY = ("window_start", "payment_method")


def start_summary_stream(
    source_dir: str,
    summary: str | Summary,
    target: KeyedTable,
    checkpoint_dir: str,
    config: Pace = DEFAULT_STREAM_CONFIG,
) -> StreamingQuery:
    """Start a stream that maintains a daily summary of all incoming sales in ``target``.

    ``summary`` is either a `Summary` or the name of one in the standard registry.
    """
    if isinstance(summary, str):
        summary = standard_registry()[summary]
    totals_df = summary.build(
        read_sales_stream(_get_stream_session(target.spark, config), source_dir, config)
    )
    return _start_upsert_stream(totals_df, target, checkpoint_dir, config)


def payment_windows(
    sales_df: DataFrame,
    window_duration: str = "1 hour",
    slide_duration: str = "15 minutes",
) -> DataFrame:
    """Aggregate count and revenue by payment method and sliding window, in batch or streaming."""
    return (
        sales_df.groupBy(
            window("txn_ts", window_duration, slide_duration), "payment_method"
        )
        .agg(*count_and_revenue())
        .selectExpr(
            "window.start AS window_start",
            "window.end AS window_end",
            "* EXCEPT (window)",
        )
    )


def start_payment_windows_stream(
    source_dir: str,
    target: KeyedTable,
    checkpoint_dir: str,
    config: Pace = DEFAULT_STREAM_CONFIG,
) -> StreamingQuery:
    """Start a stream that maintains the `payment_windows` of incoming sales in ``target``.

    ``target`` must be keyed by `PAYMENT_WINDOW_KEY`.
    """
    windows_df = payment_windows(
        read_sales_stream(_get_stream_session(target.spark, config), source_dir, config)
    )
    return _start_upsert_stream(windows_df, target, checkpoint_dir, config)


def _start_upsert_stream(
    totals_df: DataFrame, target: KeyedTable, checkpoint_dir: str, config: Pace
) -> StreamingQuery:
    def upsert_batch(updates_df: DataFrame, batch: str) -> None:
        with target.writing(wait=True):
            if target.has_batch(batch):
                # Spark only commits state as rows are consumed, so a replay must consume them too.
                updates_df.write.format("noop").mode("overwrite").save()
            else:
                target.upsert(updates_df, batch)

    return start_foreach_batch(
        totals_df, upsert_batch, checkpoint_dir, config, "update"
    )


def _get_stream_session(spark: SparkSession, config: Pace) -> SparkSession:
    """Return the session, or a clone with ``config.state_partitions`` shuffle partitions if set."""
    if config.state_partitions is None:
        return spark
    stream_session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if stream_session.conf.isModifiable(key):
            stream_session.conf.set(key, value)
    stream_session.conf.set("spark.sql.shuffle.partitions", config.state_partitions)
    return stream_session
