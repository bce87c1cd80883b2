"""Detect outliers in sale totals, such as amounts entered 100 times too large."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillroll.functions.dates import sale_year
from tillroll.scaling.joins import join_lookup
from tillroll.scaling.ordering import exact_quantiles

_QUARTILES = {"lower_quartile": Fraction(1, 4), "upper_quartile": Fraction(3, 4)}


def find_ticket_outliers(sales: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Find sales over ``iqr_multiplier`` IQRs outside the quartiles for their city and year."""
    group_cols = ["city", "year"]
    sales_with_year = sales.withColumn("year", sale_year())
    cost = col("total_cost")
    q1 = col("lower_quartile")
    q3 = col("upper_quartile")
    margin = (q3 - q1) * iqr_multiplier
    fences = exact_quantiles(
        sales_with_year, group_cols, "total_cost", _QUARTILES
    ).withColumns({"low_fence": q1 - margin, "high_fence": q3 + margin})
    return (
        join_lookup(sales_with_year, fences, group_cols)
        .filter(~cost.between(col("low_fence"), col("high_fence")))
        .select("transaction_id", "txn_ts", "city", cost, q1, q3)
    )
