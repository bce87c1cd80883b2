"""Per-customer features shared by several models."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, lit

from tillroll.functions.dates import sale_day
from tillroll.operators.products.lines import explode_products


def filter_sales_before(sales: DataFrame, cutoff: date) -> DataFrame:
    """Return the sales before ``cutoff``, to train a model that is evaluated from that date on."""
    return sales.filter(sale_day() < lit(cutoff))


def collect_customer_products(sales: DataFrame) -> DataFrame:
    """Collect each customer's distinct ``products``, bounded by the number of products on sale."""
    return (
        explode_products(sales, "customer_name")
        .groupBy("customer_name")
        .agg(collect_set("product_name").alias("products"))
    )
