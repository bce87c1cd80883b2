"""Best-seller rankings by product and by category.

Line items are aggregated before ranking, so a window partition has at most one row per product.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    desc,
    explode,
    expr,
    rank,
    row_number,
    when,
)

from tillroll.functions.baskets import distinct_products
from tillroll.functions.dates import sale_year
from tillroll.operators.products.lines import explode_products, times_listed
from tillroll.scaling.joins import join_lookup
from tillroll.scaling.ordering import cumulative_window, top_per_group

UNCATEGORIZED = "Uncategorized"


def top_products(sales: DataFrame, count: int = 20) -> DataFrame:
    """Return the top products by line item count, with basket and distinct customer counts.

    Counting distinct customers is expensive, so it is done only for the top products.
    """
    top_ranked = (
        times_listed(sales)
        .orderBy(*_best_seller_order())
        .limit(count)
        .withColumn(
            "sales_rank", row_number().over(Window.orderBy(*_best_seller_order()))
        )
    )
    product_name = explode(distinct_products()).alias("product_name")
    return (
        sales.select("customer_name", product_name)
        .join(broadcast(top_ranked), "product_name")
        .groupBy("product_name", "sales_rank", "times_listed")
        .agg(
            F.count("*").alias("basket_count"),
            count_distinct("customer_name").alias("customer_count"),
        )
    )


def top_products_by(
    sales: DataFrame, group_cols: Sequence[str], count: int = 10
) -> DataFrame:
    """Return the top products per group, with their share of the group's line items."""
    total = F.sum("times_listed").over(Window.partitionBy(*group_cols))
    shares = times_listed(sales, *group_cols).withColumn(
        "share", col("times_listed") / total
    )
    return top_per_group(
        shares, group_cols, _best_seller_order(), count, "sales_rank"
    ).select(*group_cols, "product_name", "sales_rank", "times_listed", "share")


def abc_classes(
    sales: DataFrame,
    group_col: str = "store_type",
    a_percent: int = 80,
    b_percent: int = 95,
) -> DataFrame:
    """Classify each group's products as fast (A), medium (B) or slow (C) movers.

    A product gets the first class whose threshold exceeds the cumulative share of the products
    ranked above it.
    """
    window = Window.partitionBy(group_col)
    total = F.sum("times_listed").over(window)
    cumsum = F.sum("times_listed").over(
        cumulative_window(window.orderBy(*_best_seller_order()))
    )
    preceding = (cumsum - col("times_listed")) * 100
    abc_class = when(preceding < total * a_percent, "A").when(
        preceding < total * b_percent, "B"
    )
    return times_listed(sales, group_col).withColumns(
        {"cumulative_share": cumsum / total, "abc_class": abc_class.otherwise("C")}
    )


def with_category(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add each product's lexicographically first ``product_category``, or `UNCATEGORIZED`."""
    categories = catalog.groupBy("product_name").agg(
        F.min("product_category").alias("product_category")
    )
    categorized = join_lookup(df, categories, ["product_name"], "left")
    return categorized.fillna(UNCATEGORIZED, ["product_category"])


def category_ranking(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rank categories by line items per year, with basket count and share. Ties share a rank.

    Identical baskets are aggregated in the only large shuffle. A basket's line items are then
    co-located, so counting it once per category needs no second shuffle.
    """
    by_year = Window.partitionBy("year")
    baskets = sales.groupBy(sale_year().alias("year"), "product").agg(
        F.count("*").alias("baskets")
    )
    return (
        with_category(explode_products(baskets, *baskets.columns), catalog)
        .groupBy(*baskets.columns, "product_category")
        .agg(F.count("*").alias("lines"))
        .groupBy("year", "product_category")
        .agg(
            expr("sum(lines * baskets) AS times_listed"),
            F.sum("baskets").alias("basket_count"),
        )
        .withColumn("share", col("times_listed") / F.sum("times_listed").over(by_year))
        .withColumn("sales_rank", rank().over(by_year.orderBy(desc("times_listed"))))
    )


def _best_seller_order() -> list:
    return [desc("times_listed"), "product_name"]
