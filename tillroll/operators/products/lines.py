"""Explodes baskets into one row per line item."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, explode

from tillroll.functions.baskets import listed_products


def explode_products(sales: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per line item, with the given columns and ``product_name``."""
    return sales.select(*columns, explode(listed_products()).alias("product_name"))


def times_listed(sales: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Count each product's occurrences per group, including duplicates within a basket."""
    line_items = explode_products(sales, *group_cols)
    return line_items.groupBy(*line_items.columns).agg(count("*").alias("times_listed"))
