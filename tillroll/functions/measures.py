"""Measures and rounding rules shared by the summaries and reports.

Monetary amounts are summed as decimals, so totals are exact and independent of row order. They
are cast to double only in the final output.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, rint, try_divide, when

from tillroll.schema import NO_PROMOTION

# Absolute tolerance for treating a floating-point mean as an exact half-cent tie.
HALF_CENT_TOLERANCE = 1e-9


def revenue() -> Column:
    """Sum ``total_cost`` exactly and cast the result to double."""
    return F.sum("total_cost").cast("double")


def count_and_revenue(weight_col: str | None = None) -> list[Column]:
    """Return the transaction count and total revenue aggregates.

    For pre-aggregated input, ``weight_col`` names the column with each row's transaction count.
    """
    return [_transaction_count(weight_col), revenue().alias("total_revenue")]


def count_and_exact_revenue(weight_col: str | None = None) -> list[Column]:
    """Like `count_and_revenue`, but keep revenue as a decimal for further aggregation."""
    return [_transaction_count(weight_col), F.sum("total_cost").alias("total_revenue")]


def as_double(col_name: str) -> Column:
    """Cast a column to double, preserving its name."""
    return col(col_name).cast("double").alias(col_name)


def is_promoted() -> Column:
    """Check whether a sale had a promotion, meaning any value other than `NO_PROMOTION`."""
    return col("promotion") != NO_PROMOTION


def round_two_places(value: Column) -> Column:
    """Round to two decimal places by scaling by 100, rounding half to even and scaling back."""
    return rint(value * 100) / 100


def round_two_places_with_tolerance(value: Column) -> Column:
    """Like `round_two_places`, but tolerate floating-point error caused by summation order.

    Values within `HALF_CENT_TOLERANCE` of a half cent are treated as ties, so partitioning cannot
    change the rounding direction.
    """
    cents = value * 100
    nearest_half = rint(cents * 2) / 2
    is_near_half = F.abs(cents - nearest_half) <= HALF_CENT_TOLERANCE * 100
    return rint(when(is_near_half, nearest_half).otherwise(cents)) / 100


def loyalty(purchase_count: Column, recency_days: Column) -> Column:
    """Score loyalty as ``purchase_count / (recency_days + 1)``, or null if the divisor is zero."""
    return round_two_places(try_divide(purchase_count, recency_days + 1))


def _transaction_count(weight_col: str | None) -> Column:
    return (count("*") if weight_col is None else F.sum(weight_col)).alias(
        "total_transactions"
    )
