"""Filter options for the yearly reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import row_number


def distinct_values(df: DataFrame, dimension: str) -> DataFrame:
    """Return the distinct values of a column in code point order."""
    return df.select(dimension).distinct().orderBy(dimension)


def report_choices(
    sales: DataFrame, dimensions: Sequence[str] = ("city", "payment_method")
) -> DataFrame:
    """Return each dimension's distinct values and their sort positions, using a single scan."""
    position = row_number().over(Window.partitionBy("dimension").orderBy("choice"))
    return (
        sales.unpivot([], list(dimensions), "dimension", "choice")
        .distinct()
        .withColumn("sort_position", position)
    )
