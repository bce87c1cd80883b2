"""Product analytics queries over the sales in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.products import (
    affinity,
    centrality,
    demand,
    itemsets,
    rankings,
    returns,
)
from tillroll.sources.datasets import read_catalog, read_sales


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 best-selling products."""
    return rankings.top_products(read_sales(spark, data_dir))


def top_products_by_city_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 best-selling products per city and season."""
    return rankings.top_products_by(read_sales(spark, data_dir), ["city", "season"])


def top_product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank product categories within each year."""
    return rankings.category_ranking(
        read_sales(spark, data_dir), read_catalog(spark, data_dir)
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as fast, medium or slow movers per store type."""
    return rankings.abc_classes(read_sales(spark, data_dir))


def product_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's monthly share of sales with its baseline share."""
    return demand.product_seasonality(read_sales(spark, data_dir))


def product_repurchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repeat buyer counts and time to repurchase for each product."""
    return demand.product_repurchase(read_sales(spark, data_dir))


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-purchased product pairs with support, confidence and lift."""
    return affinity.pair_affinity(read_sales(spark, data_dir))


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find itemsets with at least 0.1% support as bundle candidates."""
    return itemsets.frequent_itemsets(read_sales(spark, data_dir))


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph."""
    return centrality.product_centrality(read_sales(spark, data_dir))


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each returned product to its original sale, if any."""
    return returns.match_refunds(read_sales(spark, data_dir))


def bundle_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return association rules for product bundles, with confidence and lift."""
    return itemsets.bundle_rules(frequent_itemsets(spark, data_dir))


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return rate for each product."""
    return demand.return_rates(read_sales(spark, data_dir))
