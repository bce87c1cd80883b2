"""Reproducible stratified sampling of receipts for audits."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_distinct,
    lit,
    row_number,
    shiftright,
    xxhash64,
    zeroifnull,
)

from tillroll.functions.measures import revenue
from tillroll.scaling.joins import join_lookup
from tillroll.scaling.ordering import rows_before

_BLOCK_BITS = 12


def draw_audit_sample(sales: DataFrame, one_in: int = 100, seed: int = 0) -> DataFrame:
    """Sample exactly 1 in ``one_in`` transaction ids per city, rounded up, with sample weights.

    The ids with the lowest seeded hashes are selected, so the sample is independent of row order
    and partitioning. Ids are first counted per hash prefix block; only the blocks that overlap
    the sample are read in full and ranked.
    """
    hashed = sales.withColumn(
        "lot", xxhash64("city", "transaction_id", lit(seed))
    ).withColumn("block", shiftright("lot", 64 - _BLOCK_BITS))
    by_city = Window.partitionBy("city")
    sampled_blocks = (
        hashed.groupBy("city", "block")
        .agg(count_distinct("transaction_id").alias("ids"))
        .select(
            "city",
            "block",
            zeroifnull(F.sum("ids").over(rows_before(by_city.orderBy("block")))).alias(
                "ids_before"
            ),
            F.sum("ids").over(by_city).alias("city_ids"),
        )
        .withColumn("quota", ceil(col("city_ids") / one_in))
        .filter("ids_before < quota")
    )
    by_block = Window.partitionBy("city", "block").orderBy("lot", "transaction_id")
    return (
        join_lookup(hashed, sampled_blocks, ["city", "block"])
        .groupBy(*sampled_blocks.columns, "lot", "transaction_id")
        .agg(F.min("txn_ts").alias("first_txn_ts"), revenue().alias("total_revenue"))
        .withColumn("place", col("ids_before") + row_number().over(by_block))
        .filter("place <= quota")
        .withColumn("sample_weight", col("city_ids") / col("quota"))
        .select(
            "city", "transaction_id", "first_txn_ts", "total_revenue", "sample_weight"
        )
    )
