"""Sales breakdowns by segment: drill-down cube, promotion uplift and refunds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, struct, try_divide, var_samp, when

from tillroll.functions.dates import sale_month, sale_year
from tillroll.functions.measures import (
    as_double,
    count_and_exact_revenue,
    is_promoted,
    revenue,
)

# Cube dimensions, each mapped to the bit it sets in ``rollup_level`` when rolled up.
_CUBE_BITS = {"year": 8, "city": 4, "payment_method": 2, "customer_category": 1}

# A task holds up to 16 rows per sale during the per-customer rollup.
_SALES_PER_TASK = 100_000


def drilldown_cube(sales: DataFrame) -> DataFrame:
    """Compute count, revenue and exact distinct customers for all 16 subsets of four dimensions.

    A plain cube would shuffle 16 rows per sale to count distinct customers. Instead, rows are
    repartitioned by customer once and rolled up locally, which makes customer counts additive.
    A customer has at most one row per cell, however many sales they have. Spark would size the
    partitions before the explode, so the partition count is derived from the number of sales.
    """
    parallelism = sales.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, sales.count() // _SALES_PER_TASK + 1)
    sum_exprs = [
        F.sum(name).alias(name) for name in ("total_transactions", "total_revenue")
    ]
    masked_dimensions = {
        name: expr(f"if(rollup_level & {bit} = 0, {name}, NULL)")
        for name, bit in _CUBE_BITS.items()
    }
    return (
        sales.withColumn("year", sale_year())
        .groupBy("customer_name", *_CUBE_BITS)
        .agg(*count_and_exact_revenue())
        .repartition(num_partitions, "customer_name")
        .withColumn(
            "rollup_level", expr(f"explode(sequence(0, {sum(_CUBE_BITS.values())}))")
        )
        .withColumns(masked_dimensions)
        .groupBy("customer_name", "rollup_level", *_CUBE_BITS)
        .agg(*sum_exprs)
        .groupBy("rollup_level", *_CUBE_BITS)
        .agg(*sum_exprs, count("*").alias("customer_count"))
        .withColumn("total_revenue", as_double("total_revenue"))
    )


def promo_uplift(
    sales: DataFrame, group_cols: Sequence[str] = ("customer_category",)
) -> DataFrame:
    """Compare each promotion's average transaction value with its segment's unpromoted baseline.

    The standard error is that of a difference of two independent means. It is null unless both
    groups have at least two sales.
    """
    baseline = F.max(when(~is_promoted(), struct("sales", "mean", "variance")))
    return (
        sales.groupBy(*group_cols, "promotion")
        .agg(
            count("*").alias("sales"),
            (revenue() / count("*")).alias("mean"),
            var_samp("total_cost").alias("variance"),
        )
        .withColumn("base", baseline.over(Window.partitionBy(*group_cols)))
        .filter(is_promoted())
        .selectExpr(
            *group_cols,
            "promotion",
            "sales AS promo_transactions",
            "coalesce(base.sales, 0) AS base_transactions",
            "mean AS promo_mean",
            "base.mean AS base_mean",
            "mean - base.mean AS uplift",
            "sqrt(variance / sales + base.variance / base.sales) AS standard_error",
        )
    )


def refund_metrics(sales: DataFrame) -> DataFrame:
    """Split each city's monthly revenue into gross sales and refunds (negative totals)."""
    return (
        sales.groupBy(sale_month().alias("sale_month"), "city")
        .agg(
            expr("count(*) AS total_transactions"),
            expr("count_if(total_cost < 0) AS refund_count"),
            expr("double(sum(greatest(total_cost, 0))) AS gross_revenue"),
            expr("double(-sum(least(total_cost, 0))) AS refunded_amount"),
            expr("double(sum(total_cost)) AS net_revenue"),
        )
        .withColumn("refund_rate", try_divide("refunded_amount", "gross_revenue"))
    )
