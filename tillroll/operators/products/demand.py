"""Product demand metrics: seasonality, repurchase intervals and return rates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    expr,
    month,
    octet_length,
    row_number,
    sort_array,
    try_divide,
    unix_date,
    xxhash64,
)

from tillroll.functions.baskets import distinct_products
from tillroll.functions.dates import sale_day
from tillroll.operators.products.lines import explode_products, times_listed
from tillroll.scaling.tasks import coalesce_to_target

# Each task sorts one row per line item, which uses many times the memory of the product string.
_PRODUCT_BYTES_PER_TASK = 6_000_000
_MAX_HOT_CUSTOMERS = 1000


def product_seasonality(sales: DataFrame) -> DataFrame:
    """Compute each product's share of line items per calendar month relative to its overall share.

    Years are pooled. Each product gets a row for every month with any sales, and its peak is
    the earliest month with its highest seasonal index.
    """
    by_product = Window.partitionBy("product_name")
    line_count = col("times_listed")
    month_share = line_count / col("month_total")
    overall_share = F.sum(line_count).over(by_product) / F.sum("month_total").over(
        by_product
    )
    month_rank = row_number().over(
        by_product.orderBy(month_share.desc(), "month_of_year")
    )
    return (
        times_listed(sales, month("txn_ts").alias("month_of_year"))
        .groupBy("product_name")
        .agg(
            expr(
                "map_from_entries(collect_list((month_of_year, times_listed))) AS by_month"
            )
        )
        .withColumn("month_of_year", expr("explode(sequence(1, 12))"))
        .withColumn("times_listed", expr("coalesce(by_month[month_of_year], 0)"))
        .withColumn(
            "month_total", F.sum(line_count).over(Window.partitionBy("month_of_year"))
        )
        .filter("month_total > 0")
        .select(
            "product_name",
            "month_of_year",
            line_count,
            (month_share / overall_share).alias("seasonal_index"),
            (month_rank == 1).alias("is_peak"),
        )
    )


def product_repurchase(sales: DataFrame) -> DataFrame:
    """Compute each product's buyers, repeat buyers, repurchase rate and median purchase gap.

    A repeat buyer bought the product on at least two days. Baskets are repartitioned by customer
    to a target partition size before being exploded. Hot customers, who would skew a partition,
    are instead pre-aggregated to distinct days before the shuffle. The date range bounds both the
    state per buyer and the gap histogram used for the exact median.
    """
    baskets = sales.select(
        "customer_name", "product", unix_date(sale_day()).alias("day")
    )
    num_partitions, is_hot = _plan_customer_partitions(baskets)
    return (
        _collect_purchase_days(
            baskets.filter(~is_hot).repartition(num_partitions, "customer_name")
        )
        .union(_collect_purchase_days(baskets.filter(is_hot)))
        .selectExpr("*", "posexplode(days) AS (earlier_days, day)")
        .groupBy("product_name", expr("day - get(days, earlier_days - 1) AS gap"))
        .agg(
            expr("count(*) AS purchases"),
            expr("count_if(earlier_days = 0) AS first_purchases"),
            expr("count_if(earlier_days = 1) AS second_purchases"),
        )
        .groupBy("product_name")
        .agg(
            expr("sum(first_purchases) AS buyer_count"),
            expr("sum(second_purchases) AS repeat_buyers"),
            expr("sum(second_purchases) / sum(first_purchases) AS repurchase_rate"),
            expr("percentile(gap, 0.5, purchases) AS median_gap_days"),
        )
    )


def return_rates(sales: DataFrame) -> DataFrame:
    """Compute the refund share of each product's baskets and its ratio to the overall rate."""
    counts = (
        sales.select("total_cost", explode(distinct_products()).alias("product_name"))
        .groupBy("product_name")
        .agg(
            expr("count(*) AS basket_count"),
            expr("count_if(total_cost < 0) AS refund_count"),
        )
    )
    rate = col("refund_count") / col("basket_count")
    base_rate = counts.selectExpr("sum(refund_count) / sum(basket_count)").scalar()
    return counts.withColumns(
        {"return_rate": rate, "return_index": try_divide(rate, base_rate)}
    )


def _collect_purchase_days(baskets: DataFrame) -> DataFrame:
    """Collect the sorted, distinct purchase ``days`` per customer and product."""
    return (
        explode_products(baskets, "customer_name", "day")
        .groupBy("customer_name", "product_name")
        .agg(sort_array(collect_set("day")).alias("days"))
    )


def _plan_customer_partitions(baskets: DataFrame) -> tuple[int, Column]:
    """Return the partition count and a predicate for hot customers (over half a partition each).

    Customers are counted in a fixed-size sketch, by hash so that null names are included.
    Estimation errors affect only where a customer's days are aggregated, never the result.
    """
    name_hash = xxhash64("customer_name")
    sizes = baskets.select(
        name_hash.alias("name_hash"), octet_length("product").alias("bytes")
    )
    top_keys, row_count, product_bytes = (
        coalesce_to_target(sizes)
        .selectExpr(
            f"approx_top_k(name_hash, {_MAX_HOT_CUSTOMERS})", "count(*)", "sum(bytes)"
        )
        .first()
    )
    parallelism = baskets.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(parallelism, (product_bytes or 0) // _PRODUCT_BYTES_PER_TASK + 1)
    return num_tasks, name_hash.isin(
        [key for key, n in top_keys if 2 * n * num_tasks > row_count]
    )
