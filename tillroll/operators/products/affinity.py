"""Affinity metrics for products that are bought together."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillroll.operators.products.pair_counts import count_product_pairs
from tillroll.scaling.scratch import materialize


def pair_affinity(sales: DataFrame, min_baskets: int = 5) -> DataFrame:
    """Compute support, confidence and lift for pairs found in at least ``min_baskets`` baskets."""
    counts = materialize(
        count_product_pairs(sales).filter(col("basket_count") >= min_baskets)
    )
    product_counts = counts.filter("product_a = product_b").select(
        "product_a", "basket_count"
    )
    return (
        counts.filter("product_a < product_b")
        .join(product_counts.toDF("product_a", "with_a"), "product_a")
        .join(product_counts.toDF("product_b", "with_b"), "product_b")
        .withColumn("all_baskets", sales.selectExpr("double(count(*))").scalar())
        .selectExpr(
            "product_a",
            "product_b",
            "basket_count",
            "basket_count / all_baskets AS support",
            "basket_count / with_a AS confidence_a_to_b",
            "basket_count / with_b AS confidence_b_to_a",
            "basket_count * all_baskets / (double(with_a) * with_b) AS lift",
        )
    )
