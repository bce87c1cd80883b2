"""Detect gaps in the receipt number sequence, which indicate missing exports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lead, row_number

from tillroll.scaling.ordering import with_slices
from tillroll.scaling.scratch import materialize


def find_receipt_gaps(sales: DataFrame, min_missing: int = 1) -> DataFrame:
    """Find gaps of at least ``min_missing`` consecutive ids between existing transaction ids.

    Adjacent ids are compared within range partitions (slices). Only the first and last id of each
    slice are shuffled to a single partition to find the gaps between slices.
    """
    by_slice = Window.partitionBy("slice").orderBy("transaction_id")
    is_gap = col("next_id") - col("transaction_id") > min_missing
    gaps_and_boundaries = materialize(
        with_slices(sales.select("transaction_id"), ["transaction_id"])
        .withColumn("next_id", lead("transaction_id").over(by_slice))
        .withColumn("opens_slice", row_number().over(by_slice) == 1)
        .filter(is_gap | expr("opens_slice OR next_id IS NULL"))
    )
    boundary_pairs = (
        gaps_and_boundaries.groupBy("slice")
        .agg(
            F.min("transaction_id").alias("first_id"),
            F.max("transaction_id").alias("last_id"),
        )
        .select("last_id", lead("first_id").over(Window.orderBy("slice")))
    )
    return (
        gaps_and_boundaries.select("transaction_id", "next_id")
        .union(boundary_pairs)
        .filter(is_gap)
        .selectExpr(
            "transaction_id + 1 AS first_missing",
            "next_id - 1 AS last_missing",
            "next_id - transaction_id - 1 AS missing_count",
        )
    )
