"""Detect duplicate rows from reloads and transaction ids with conflicting versions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, when

from tillroll.scaling.joins import join_lookup
from tillroll.schema import MONEY, SALE_COLUMNS


def deduplicate_with_counts(sales: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Deduplicate sales, adding a ``copies`` count and the minimum of each ``keep`` column."""
    min_exprs = (F.min(name).alias(name) for name in keep)
    return sales.groupBy(*SALE_COLUMNS).agg(count("*").alias("copies"), *min_exprs)


def find_id_conflicts(sales: DataFrame) -> DataFrame:
    """Find transaction ids with conflicting rows and list the columns that differ.

    A scan of only the id column finds the few duplicate ids, and only their rows are compared.
    """
    duplicate_ids = (
        sales.groupBy("transaction_id").count().filter("count > 1").drop("count")
    )
    versions = deduplicate_with_counts(
        join_lookup(sales, duplicate_ids, ["transaction_id"], "semi")
    )
    differing_cols = (
        when(F.min(name) != F.max(name), name) for name in SALE_COLUMNS[1:]
    )
    return (
        versions.groupBy("transaction_id")
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("version_count"),
            concat_ws(",", *differing_cols).alias("differing_columns"),
            (F.max("total_cost") - F.min("total_cost"))
            .cast(MONEY)
            .alias("cost_spread"),
        )
        .filter("version_count > 1")
    )
