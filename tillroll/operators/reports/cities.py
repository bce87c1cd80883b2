"""All-time and yearly sales metrics by city."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc

from tillroll.functions.dates import sale_year
from tillroll.functions.measures import (
    count_and_revenue,
    round_two_places_with_tolerance,
)
from tillroll.schema import MONEY_TOTAL


def city_metrics(
    daily_city_summary: DataFrame, *, with_days: bool = False
) -> DataFrame:
    """Roll up the daily city summary to one row per city, by descending transaction count.

    ``avg_transaction_value`` is the unweighted mean of the daily means, so every trading day
    counts equally regardless of volume. It is not revenue divided by transaction count.
    ``with_days`` adds the number of trading days as ``sale_days``.
    """
    day_count_exprs = [count("*").alias("sale_days")] if with_days else []
    return (
        daily_city_summary.groupBy("city")
        .agg(
            F.sum("total_transactions").alias("total_transactions"),
            F.sum(col("total_revenue").cast(MONEY_TOTAL))
            .cast("double")
            .alias("total_revenue"),
            *day_count_exprs,
            round_two_places_with_tolerance(avg("avg_transaction_value")).alias(
                "avg_transaction_value"
            ),
        )
        .orderBy(desc("total_transactions"), "city")
    )


def yearly_city_metrics(sales: DataFrame, *, weight: str | None = None) -> DataFrame:
    """Compute transaction count and revenue per city and calendar year, including partial years.

    For pre-aggregated input, ``weight`` names the column that holds each row's transaction count.
    """
    return (
        sales.groupBy("city", sale_year().alias("year"))
        .agg(*count_and_revenue(weight))
        .orderBy("year", "city")
    )


def yearly_city_slice(sales: DataFrame, city: str) -> DataFrame:
    """Compute yearly metrics for one city, reading only that city's sales."""
    return yearly_city_metrics(sales.filter(col("city") == city))
