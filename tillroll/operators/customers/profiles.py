"""Per-customer profiles: lifetime metrics, preferences and purchase intervals."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    collect_set,
    count,
    datediff,
    lag,
    median,
    mode,
    size,
)

from tillroll.functions.dates import days_since, sale_day
from tillroll.functions.measures import count_and_revenue

_MODE_COLUMNS = {
    "home_city": "city",
    "usual_payment_method": "payment_method",
    "usual_store_type": "store_type",
}


def customer_profiles(sales: DataFrame) -> DataFrame:
    """Compute each customer's lifetime value, activity and most frequent attribute values.

    Ties for the mode resolve to the smallest value. This is a single aggregation whose state per
    customer is bounded by the number of distinct days, cities, payment methods and store types,
    not by the number of sales.
    """
    return sales.groupBy("customer_name").agg(
        F.min("txn_ts").alias("first_txn_ts"),
        F.max("txn_ts").alias("last_txn_ts"),
        *count_and_revenue(),
        avg("total_items").alias("avg_basket_size"),
        size(collect_set(sale_day())).cast("long").alias("active_days"),
        size(collect_set("city")).cast("long").alias("city_count"),
        *(
            mode(column, deterministic=True).alias(name)
            for name, column in _MODE_COLUMNS.items()
        ),
    )


def purchase_gaps(sales: DataFrame, as_of: date | None = None) -> DataFrame:
    """Summarize the gaps between purchase days for customers who bought on at least two days.

    A customer is overdue when the time since their last purchase exceeds their longest gap.
    """
    customer_window = Window.partitionBy("customer_name").orderBy("day")
    return (
        sales.select("customer_name", sale_day().alias("day"))
        .distinct()
        .withColumn("gap", datediff("day", lag("day").over(customer_window)))
        .filter("gap IS NOT NULL")
        .groupBy("customer_name")
        .agg(
            count("*").alias("gap_count"),
            avg("gap").alias("mean_gap_days"),
            median("gap").alias("median_gap_days"),
            F.max("gap").alias("max_gap_days"),
            (days_since(F.max("day"), as_of) > F.max("gap")).alias("overdue"),
        )
    )
