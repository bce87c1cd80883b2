"""Sales patterns by season and by weekday and hour."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    grouping,
    hour,
    try_divide,
    weekday,
    when,
    year,
)

from tillroll.functions.dates import sale_day
from tillroll.functions.measures import count_and_exact_revenue, count_and_revenue


def seasonal_trends(sales: DataFrame) -> DataFrame:
    """Compute revenue per trading day and a seasonal index by store type, year and ``season``.

    The index is relative to the full year's revenue per trading day. A date can have several
    season labels, so distinct days are counted separately for the year and for each season.
    """
    year_keys = ["store_type", "year"]
    annual_baseline = F.max(when(col("whole_year"), col("daily_revenue")))
    return (
        sales.groupBy("store_type", "season", sale_day().alias("day"))
        .agg(*count_and_exact_revenue())
        .withColumn("year", year("day"))
        .groupingSets([[*year_keys, "season"], year_keys], *year_keys, "season")
        .agg(
            F.sum("total_transactions").alias("total_transactions"),
            F.sum("total_revenue").cast("double").alias("total_revenue"),
            count_distinct("day").alias("sale_days"),
            (grouping("season") == 1).alias("whole_year"),
        )
        .withColumn("daily_revenue", col("total_revenue") / col("sale_days"))
        .withColumn(
            "seasonal_index",
            try_divide(
                "daily_revenue", annual_baseline.over(Window.partitionBy(*year_keys))
            ),
        )
        .filter("NOT whole_year")
        .drop("whole_year")
    )


def weekday_hour_traffic(sales: DataFrame) -> DataFrame:
    """Aggregate sales by store type, weekday (1 is Monday) and hour.

    ``traffic_share`` is each group's share of the store type's transactions.
    """
    store_type_total = F.sum("total_transactions").over(
        Window.partitionBy("store_type")
    )
    return (
        sales.groupBy(
            "store_type",
            (weekday("txn_ts") + 1).alias("day_of_week"),
            hour("txn_ts").alias("hour_of_day"),
        )
        .agg(*count_and_revenue())
        .withColumn("traffic_share", col("total_transactions") / store_type_total)
    )
