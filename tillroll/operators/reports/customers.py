"""Customer reports on spend, promotion response and loyalty.

Sales have no customer id, so customers are identified by an exact match on ``customer_name``.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, desc, desc_nulls_last, when

from tillroll.functions.dates import days_since
from tillroll.functions.measures import (
    as_double,
    count_and_exact_revenue,
    is_promoted,
    loyalty,
    round_two_places,
)

TOP_COUNT = 20
MIN_PURCHASES = 5

# Minimum response rates (in percent) for the two upper tiers, and labels for all three.
HIGH_RATE = 75
MODERATE_RATE = 50
HIGH_TIER = "Highly Responsive"
MODERATE_TIER = "Moderately Responsive"
LOW_TIER = "Low Responsive"


def customer_totals(sales: DataFrame) -> DataFrame:
    """Aggregate sales per customer, with exact revenue. Spark prunes any unused columns."""
    return sales.groupBy("customer_name").agg(
        *count_and_exact_revenue(),
        count_if(is_promoted()).alias("promo_transactions"),
        F.max("txn_ts").alias("last_txn_ts"),
    )


def top_customers(sales: DataFrame, count: int = TOP_COUNT) -> DataFrame:
    """Return the top customers by revenue, then name, with their lexicographically first city."""
    sort_cols = [desc("total_revenue"), "customer_name"]
    top_ranked = (
        customer_totals(sales)
        .drop("promo_transactions")
        .orderBy(*sort_cols)
        .limit(count)
    )
    # min() on strings needs a sort aggregate, so run it only on the top customers' distinct cities.
    return (
        sales.select("customer_name", "city")
        .join(broadcast(top_ranked), "customer_name")
        .distinct()
        .groupBy(*top_ranked.columns)
        .agg(F.min("city").alias("city"))
        .orderBy(*sort_cols)
        .limit(count)
        .select(
            "customer_name",
            "city",
            as_double("total_revenue"),
            "total_transactions",
            "last_txn_ts",
        )
    )


def filter_promoted_sales(sales: DataFrame) -> DataFrame:
    """Return the sales that had a promotion."""
    return sales.filter(is_promoted())


def promo_rates(
    sales: DataFrame, min_promoted: int = MIN_PURCHASES, min_total: int = MIN_PURCHASES
) -> DataFrame:
    """Compute the percentage of promoted purchases for customers who meet both minimum counts."""
    promoted = col("promo_transactions")
    total = col("total_transactions")
    rate = round_two_places(100 * promoted / total)
    return (
        customer_totals(sales)
        .filter((promoted >= min_promoted) & (total >= min_total))
        .select("customer_name", promoted, total, rate.alias("promo_response_rate"))
    )


def with_response_tier(
    rates: DataFrame, high_rate: float = HIGH_RATE, moderate_rate: float = MODERATE_RATE
) -> DataFrame:
    """Add a ``category`` column with the tier for each rounded response rate."""
    rate = col("promo_response_rate")
    tier = when(rate >= high_rate, HIGH_TIER).when(rate >= moderate_rate, MODERATE_TIER)
    return rates.withColumn("category", tier.otherwise(LOW_TIER))


def promo_response(
    sales: DataFrame, min_promoted: int = MIN_PURCHASES, min_total: int = MIN_PURCHASES
) -> DataFrame:
    """Return each qualifying customer's promotion response rate and tier, highest rate first."""
    tiers = with_response_tier(promo_rates(sales, min_promoted, min_total))
    return tiers.orderBy(desc("promo_response_rate"), "customer_name")


def promo_response_buckets(
    sales: DataFrame, min_promoted: int = MIN_PURCHASES, min_total: int = MIN_PURCHASES
) -> DataFrame:
    """Count the customers in each non-empty response tier, largest tier first."""
    return tier_counts(with_response_tier(promo_rates(sales, min_promoted, min_total)))


def tier_counts(responses: DataFrame) -> DataFrame:
    """Compute `promo_response_buckets` from the output of `promo_response`."""
    return (
        responses.groupBy("category")
        .agg(F.count("*").alias("customer_count"))
        .orderBy(desc("customer_count"), "category")
    )


def with_loyalty(totals: DataFrame, as_of: date | None = None) -> DataFrame:
    """Add the days since each customer's last purchase and the resulting loyalty score."""
    recency_days = days_since("last_txn_ts", as_of)
    return totals.withColumns(
        {
            "days_since_last_purchase": recency_days,
            "loyalty_score": loyalty(col("total_transactions"), recency_days),
        }
    )


def loyalty_score(
    sales: DataFrame, as_of: date | None = None, count: int = TOP_COUNT
) -> DataFrame:
    """Return the top customers by purchase frequency and recency; ``as_of`` defaults to today."""
    totals = customer_totals(sales).select(
        "customer_name", "total_transactions", "last_txn_ts"
    )
    return (
        with_loyalty(totals, as_of)
        .orderBy(desc_nulls_last("loyalty_score"), "customer_name")
        .limit(count)
    )
