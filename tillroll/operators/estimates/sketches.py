"""Single-scan estimates of distinct customers, ticket percentiles, heavy hitters and city overlap.

Each task aggregates its rows into fixed-size sketches, and only the sketches are shuffled.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    least,
    lit,
    row_number,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    xxhash64,
)

from tillroll.functions.dates import sale_month, sale_year
from tillroll.scaling.joins import Lookup

# Base-2 logarithms of the sketch sizes; both give a standard error of about one percent or less.
_HLL_LG_CONFIG_K = 14
_THETA_LG_NOM_ENTRIES = 13

# Sketches are pre-merged in this many groups, so no task receives one from every input partition.
_MERGE_GROUPS = 64

# A KLL sketch of this size has a rank error below 0.04% with 99% confidence.
_KLL_K = 8192

# A frequent-items sketch with m counters has a count error of at most (this factor / m) * rows.
_COUNTER_ERROR_FACTOR = 3.5


def monthly_customer_sketches(sales: DataFrame) -> DataFrame:
    """Compute the sale count and a HyperLogLog sketch of customers per city and month.

    Sketches of new sales can be appended to existing ones, even for the same month.
    """
    customer_sketch = hll_sketch_agg(_customer_hash(), _HLL_LG_CONFIG_K)
    return (
        sales.withColumn("merge_group", _merge_group())
        .groupBy("city", sale_month().alias("sale_month"), "merge_group")
        .agg(count("*").alias("sales"), customer_sketch.alias("customers"))
        .groupBy("city", "sale_month")
        .agg(
            F.sum("sales").alias("total_transactions"),
            hll_union_agg("customers").alias("customers"),
        )
    )


def distinct_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per city by month, year and all time from monthly sketches."""
    periods = array(
        date_format("sale_month", "yyyy-MM"),
        date_format("sale_month", "yyyy"),
        lit("all"),
    )
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("city", "period")
        .agg(
            F.sum("total_transactions").alias("total_transactions"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
        )
    )


def ticket_percentiles(sales: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of ``total_cost`` per payment method and year."""
    cents = (col("total_cost") * 100).cast("bigint")

    def percentile(percent: int) -> Column:
        quantile = kll_sketch_get_quantile_bigint("costs", lit(percent / 100))
        return (
            (quantile.cast("decimal(20, 0)") / 100)
            .cast("decimal(18, 2)")
            .alias(f"p{percent}")
        )

    return (
        sales.withColumn("merge_group", _merge_group())
        .groupBy("payment_method", sale_year().alias("year"), "merge_group")
        .agg(
            count("*").alias("sales"),
            kll_sketch_agg_bigint(cents, _KLL_K).alias("costs"),
        )
        .groupBy("payment_method", "year")
        .agg(
            F.sum("sales").alias("total_transactions"),
            kll_merge_agg_bigint("costs", _KLL_K).alias("costs"),
        )
        .select(
            "payment_method",
            "year",
            "total_transactions",
            *map(percentile, (50, 90, 99)),
        )
    )


def frequent_customers(
    sales: DataFrame, min_share: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Find customers with at least ``min_share`` of a city's transactions, e.g. shared accounts.

    The count error is at most ``max_error`` times the city's transaction count. There are no false
    negatives, but customers up to ``2 * max_error`` below the threshold may be included.
    """
    share_threshold = min_share - max_error
    top_k = math.ceil(1 / (share_threshold - max_error))
    num_counters = math.ceil(_COUNTER_ERROR_FACTOR / max_error)
    heavy_hitters = expr(f"approx_top_k_estimate(counters, {top_k})")
    return (
        sales.withColumn("merge_group", _merge_group())
        .groupBy("city", "merge_group")
        .agg(
            count("*").alias("sales"),
            expr(f"approx_top_k_accumulate(customer_name, {num_counters}) AS counters"),
        )
        .groupBy("city")
        .agg(
            F.sum("sales").alias("city_transactions"),
            expr(f"approx_top_k_combine(counters, {num_counters}) AS counters"),
        )
        .select(
            "*", inline(heavy_hitters).alias("customer_name", "approx_transactions")
        )
        .filter(
            col("approx_transactions") >= share_threshold * col("city_transactions")
        )
        .select("city", "customer_name", "city_transactions", "approx_transactions")
    )


def city_overlap(sales: DataFrame) -> DataFrame:
    """Estimate customer intersection and union sizes for each city pair using theta sketches.

    This avoids a self-join on customers: each output row needs one lookup of two sketches.
    """
    city_sketches = Lookup.of(
        sales.withColumn("merge_group", _merge_group())
        .groupBy("city", "merge_group")
        .agg(
            theta_sketch_agg(_customer_hash(), _THETA_LG_NOM_ENTRIES).alias("customers")
        )
        .groupBy("city")
        .agg(theta_union_agg("customers", _THETA_LG_NOM_ENTRIES).alias("customers"))
        .withColumn("place", row_number().over(Window.orderBy("city")))
    )
    city_pairs = city_sketches.rows.filter("place > 1").selectExpr(
        "city AS city_b",
        "customers AS others",
        "explode(sequence(1, place - 1)) AS place",
    )
    shared = theta_sketch_estimate(theta_intersection("customers", "others"))
    combined = theta_sketch_estimate(
        theta_union("customers", "others", _THETA_LG_NOM_ENTRIES)
    )
    return city_pairs.join(city_sketches.hinted(), "place").select(
        col("city").alias("city_a"),
        "city_b",
        least(shared, combined).alias("approx_shared"),
        combined.alias("approx_combined"),
    )


def _merge_group() -> Column:
    return spark_partition_id() % _MERGE_GROUPS


def _customer_hash() -> Column:
    """Hash the customer name so empty names are counted, since sketches ignore empty strings."""
    return xxhash64("customer_name")
