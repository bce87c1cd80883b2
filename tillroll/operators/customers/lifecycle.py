"""Monthly customer acquisition, retention and churn.

Sales are aggregated to one row per customer and month before any window function is applied.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    lag,
    lead,
    lit,
    months_between,
)

from tillroll.functions.dates import sale_month
from tillroll.functions.measures import as_double
from tillroll.scaling.ordering import cumulative_window


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for each cohort, defined by first purchase month."""
    cohort_window = cumulative_window(
        Window.partitionBy("cohort_month").orderBy("months_since")
    )
    cohort_size = first("active_customers").over(cohort_window)
    cumulative_revenue = F.sum("total_revenue").over(cohort_window).cast("double")
    return (
        sales.groupBy("customer_name", sale_month().alias("month"))
        .agg(F.sum("total_cost").alias("spend"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_name"))
        )
        .groupBy(
            "cohort_month",
            F.expr("int(months_between(month, cohort_month)) AS months_since"),
        )
        .agg(
            count("*").alias("active_customers"), F.sum("spend").alias("total_revenue")
        )
        .select(
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_size"),
            "active_customers",
            (col("active_customers") / cohort_size).alias("retention"),
            as_double("total_revenue"),
            (cumulative_revenue / cohort_size).alias("cumulative_value"),
        )
    )


def monthly_customer_flows(sales: DataFrame) -> DataFrame:
    """Count new, retained, returning and lapsed customers per month, including empty months."""
    customer_window = Window.partitionBy("customer_name").orderBy("sale_month")
    month_window = Window.orderBy("sale_month")
    count_exprs = {
        "active_customers": "count(*)",
        "new_customers": "count_if(last_active IS NULL)",
        "retained_customers": "count_if(last_active = add_months(sale_month, -1))",
        "returning_customers": "count_if(last_active < add_months(sale_month, -1))",
    }
    months_covered = months_between(lead("sale_month").over(month_window), "sale_month")
    prev_month_active = lag("active_customers", default=0).over(month_window)
    return (
        sales.select("customer_name", sale_month().alias("sale_month"))
        .distinct()
        .withColumn("last_active", lag("sale_month").over(customer_window))
        .groupBy("sale_month")
        .agg(*(F.expr(expr).alias(name) for name, expr in count_exprs.items()))
        .withColumn("months_covered", coalesce(months_covered.cast("int"), lit(1)))
        .selectExpr("*", "explode(sequence(0, months_covered - 1)) AS step")
        .selectExpr(
            "add_months(sale_month, step) AS sale_month",
            *(f"if(step = 0, {name}, 0) AS {name}" for name in count_exprs),
        )
        .withColumn("lapsed_customers", prev_month_active - col("retained_customers"))
    )
