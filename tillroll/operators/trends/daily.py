"""Daily revenue time series per city.

Sales are aggregated by day before any window function runs, so each city's window partition has
at most one row per calendar day regardless of transaction volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    expr,
    lag,
    last,
    lead,
    lit,
    stddev_samp,
    unix_date,
    zeroifnull,
)

from tillroll.functions.dates import sale_day
from tillroll.functions.measures import as_double
from tillroll.scaling.ordering import cumulative_window


def daily_revenue(sales: DataFrame) -> DataFrame:
    """Compute the exact ``total_revenue`` for each city and ``metric_date`` with sales."""
    return sales.groupBy("city", sale_day().alias("metric_date")).agg(
        F.sum("total_cost").alias("total_revenue")
    )


def rolling_revenue(sales: DataFrame) -> DataFrame:
    """Compute rolling 7-day, 28-day and year-to-date revenue per city and day.

    Missing dates between a city's first and last sale are filled with zero revenue.
    """
    city_window = Window.partitionBy("city").orderBy("metric_date")
    days_covered = datediff(lead("metric_date").over(city_window), "metric_date")
    gap_filled_df = (
        daily_revenue(sales)
        .withColumn("days_covered", coalesce(days_covered, lit(1)))
        .selectExpr("*", "explode(sequence(0, days_covered - 1)) AS step")
        .selectExpr(
            "city",
            "date_add(metric_date, step) AS metric_date",
            "if(step = 0, total_revenue, 0) AS total_revenue",
        )
    )
    running_total = col("so_far")
    year_start_total = expr(
        "if(dayofyear(metric_date) = 1, so_far - total_revenue, NULL)"
    )
    # Each period total is the running total minus its value at the start of the period.
    start_totals = {
        "revenue_7d": lag(running_total, 7).over(city_window),
        "revenue_28d": lag(running_total, 28).over(city_window),
        "revenue_ytd": last(year_start_total, ignorenulls=True).over(
            cumulative_window(city_window)
        ),
    }
    totals = (
        (running_total - zeroifnull(start)).cast("double").alias(name)
        for name, start in start_totals.items()
    )
    cumulative_df = gap_filled_df.withColumn(
        "so_far", F.sum("total_revenue").over(cumulative_window(city_window))
    )
    return cumulative_df.select(
        "city", "metric_date", as_double("total_revenue"), *totals
    )


def revenue_anomalies(
    sales: DataFrame,
    lookback_days: int = 28,
    min_days: int = 14,
    threshold: float = 3.0,
) -> DataFrame:
    """Return the days on which the absolute z-score of a city's revenue exceeds ``threshold``.

    The baseline is the city's days with sales in the preceding ``lookback_days``. It must contain
    at least ``min_days`` days and have a nonzero standard deviation.
    """
    baseline_window = (
        Window.partitionBy("city")
        .orderBy(unix_date("metric_date"))
        .rangeBetween(-lookback_days, -1)
    )
    return (
        daily_revenue(sales)
        .withColumn("total_revenue", as_double("total_revenue"))
        .withColumns(
            {
                "baseline_days": count("*").over(baseline_window).cast("int"),
                "baseline_mean": avg("total_revenue").over(baseline_window),
                "baseline_stddev": stddev_samp("total_revenue").over(baseline_window),
            }
        )
        .selectExpr(
            "*", "try_divide(total_revenue - baseline_mean, baseline_stddev) AS z_score"
        )
        .filter((col("baseline_days") >= min_days) & (F.abs("z_score") > threshold))
    )
