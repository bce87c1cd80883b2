"""Sequence analyses over each customer's chronologically ordered sales.

The ordered sales are split into evenly sized slices. Each slice is processed independently, and
a customer's results are then merged across slice boundaries using one row per slice.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lag,
    last,
    lead,
    max_by,
    min_by,
)

from tillroll.scaling.ordering import cumulative_window, with_slices
from tillroll.scaling.scratch import materialize


def payment_switching(sales: DataFrame) -> DataFrame:
    """Compute how often customers move from one payment method to each method on the next sale."""
    sliced_sales, slice_window = _slice_customer_sales(sales, "payment_method")
    prior_slices = _slice_order_window().rangeBetween(Window.unboundedPreceding, -1)
    prev_slice_method = last(expr("if(ends_slice, to_method, NULL)"), True).over(
        prior_slices
    )
    outgoing_total = F.sum("move_count").over(Window.partitionBy("from_method"))
    return (
        sliced_sales.select(
            "customer_name",
            "slice",
            lag("payment_method").over(slice_window).alias("from_method"),
            col("payment_method").alias("to_method"),
            lead("payment_method").over(slice_window).isNull().alias("ends_slice"),
        )
        .groupBy("customer_name", "slice", "from_method", "to_method", "ends_slice")
        .agg(count("*").alias("moves"))
        .withColumn("from_method", coalesce("from_method", prev_slice_method))
        .filter("from_method IS NOT NULL")
        .groupBy("from_method", "to_method")
        .agg(
            F.sum("moves").alias("move_count"),
            count_distinct("customer_name").alias("customer_count"),
        )
        .withColumn("probability", col("move_count") / outgoing_total)
    )


def category_history(sales: DataFrame) -> DataFrame:
    """Build numbered category periods per customer (SCD Type 2), each valid until the next."""
    runs = materialize(_category_runs(sales))
    window = _slice_order_window()
    continues = (
        lag("last_category").over(window).eqNullSafe(col("first_category")).cast("int")
    )
    cumulative_periods = F.sum(col("runs") - col("continues")).over(
        cumulative_window(window)
    )
    slice_offsets = (
        runs.groupBy("customer_name", "slice")
        .agg(
            count("*").alias("runs"),
            F.min("valid_from").alias("starts"),
            min_by("customer_category", "run_no").alias("first_category"),
            max_by("customer_category", "run_no").alias("last_category"),
        )
        .withColumn("continues", continues)
        .select(
            "customer_name",
            "slice",
            (cumulative_periods - col("runs")).alias("periods_before"),
            lead("starts").over(window).alias("next_slice_starts"),
        )
    )
    return (
        runs.join(slice_offsets, ["customer_name", "slice"])
        .withColumn("period_no", expr("int(periods_before + run_no)"))
        .groupBy("customer_name", "period_no", "customer_category")
        .agg(
            F.min("valid_from").alias("valid_from"),
            max_by(coalesce("valid_to", "next_slice_starts"), "slice").alias(
                "valid_to"
            ),
            F.sum("sales").alias("total_transactions"),
        )
    )


def _category_runs(sales: DataFrame) -> DataFrame:
    """Find same-category runs per customer and slice; a slice's last run has null ``valid_to``."""
    sliced_sales, window = _slice_customer_sales(sales, "customer_category")
    is_new_run = (
        ~lag("customer_category").over(window).eqNullSafe(col("customer_category"))
    )
    run_window = Window.partitionBy("customer_name", "slice").orderBy("run_no")
    return (
        sliced_sales.withColumn("changes", is_new_run)
        .withColumn("run_no", count_if("changes").over(window))
        .groupBy("customer_name", "slice", "run_no", "customer_category")
        .agg(F.min("txn_ts").alias("valid_from"), count("*").alias("sales"))
        .withColumn("valid_to", lead("valid_from").over(run_window))
    )


def _slice_customer_sales(
    sales: DataFrame, label_col: str
) -> tuple[DataFrame, WindowSpec]:
    """Return sales sliced in time, id and label order, and a window per customer and slice."""
    order_by = ["txn_ts", "transaction_id", label_col]
    sliced = with_slices(
        sales.select("customer_name", *order_by), ["customer_name", *order_by]
    )
    return sliced, Window.partitionBy("customer_name", "slice").orderBy(*order_by)


def _slice_order_window() -> WindowSpec:
    return Window.partitionBy("customer_name").orderBy("slice")
