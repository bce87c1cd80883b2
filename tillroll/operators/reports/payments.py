"""All-time and yearly sales metrics by payment method."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc

from tillroll.functions.dates import sale_year
from tillroll.functions.measures import (
    as_double,
    count_and_exact_revenue,
    count_and_revenue,
    round_two_places,
)


def payment_metrics(sales: DataFrame) -> DataFrame:
    """Compute transaction count, revenue and average basket size per payment method."""
    return sales.groupBy("payment_method").agg(
        *count_and_revenue(),
        round_two_places(avg("total_items")).alias("avg_basket_size")
    )


def avg_ticket_by_payment(sales: DataFrame) -> DataFrame:
    """Compute the average transaction value per payment method, highest first."""
    return _avg_ticket_from_metrics(payment_metrics(sales))


def yearly_payment_metrics(sales: DataFrame, *, weight: str | None = None) -> DataFrame:
    """Compute transaction count and revenue per calendar year and payment method.

    For pre-aggregated input, ``weight`` names the column that holds each row's transaction count.
    """
    return (
        sales.groupBy(sale_year().alias("year"), "payment_method")
        .agg(*count_and_revenue(weight))
        .orderBy("year", "payment_method")
    )


def yearly_payment_slice(sales: DataFrame, payment_method: str) -> DataFrame:
    """Compute yearly metrics for one payment method, reading only that method's sales."""
    return yearly_payment_metrics(sales.filter(col("payment_method") == payment_method))


def yearly_totals(sales: DataFrame, *, weight: str | None = None) -> DataFrame:
    """Compute exact totals per year and payment method for `build_reports_from_totals`."""
    return sales.groupBy(sale_year().alias("year"), "payment_method").agg(
        *count_and_exact_revenue(weight), F.sum("total_items").alias("items")
    )


def build_reports_from_totals(
    totals: DataFrame,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Build `payment_metrics`, `yearly_payment_metrics` and `avg_ticket_by_payment` from totals."""
    txn_count = F.sum("total_transactions")
    overall = totals.groupBy("payment_method").agg(
        txn_count.alias("total_transactions"),
        F.sum("total_revenue").cast("double").alias("total_revenue"),
        round_two_places(F.sum("items") / txn_count).alias("avg_basket_size"),
    )
    keys = ["year", "payment_method"]
    yearly = totals.select(*keys, "total_transactions", as_double("total_revenue"))
    return overall, yearly.orderBy(*keys), _avg_ticket_from_metrics(overall)


def _avg_ticket_from_metrics(metrics: DataFrame) -> DataFrame:
    avg_ticket = round_two_places(col("total_revenue") / col("total_transactions"))
    averages = metrics.select(
        "payment_method", avg_ticket.alias("avg_transaction_value")
    )
    return averages.orderBy(desc("avg_transaction_value"), "payment_method")
