"""Column expressions for extracting the products in a basket."""

from pyspark.sql import Column
from pyspark.sql.functions import array_distinct, array_remove, split

from tillroll.schema import PRODUCT_SEPARATOR


def listed_products() -> Column:
    """Split ``product`` into an array of names, preserving order and duplicates."""
    return array_remove(split("product", PRODUCT_SEPARATOR), "")


def distinct_products() -> Column:
    """Return the distinct names in ``product``."""
    return array_distinct(listed_products())
