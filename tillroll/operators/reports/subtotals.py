"""Pre-aggregate sales so the yearly city and payment reports can share a scan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tillroll.functions.dates import sale_year

SALE_COUNT = "sale_count"


def yearly_subtotals(sales: DataFrame) -> DataFrame:
    """Compute exact totals per year, city and payment method, keeping the sales column names.

    ``txn_ts`` is the earliest timestamp in each group. Pass the result to a report in place of
    the raw sales, with `SALE_COUNT` as its ``weight``.
    """
    return (
        sales.groupBy(sale_year().alias("year"), "city", "payment_method")
        .agg(
            F.min("txn_ts").alias("txn_ts"),
            F.sum("total_cost").alias("total_cost"),
            F.sum("total_items").alias("total_items"),
            count("*").alias(SALE_COUNT),
        )
        .drop("year")
    )
