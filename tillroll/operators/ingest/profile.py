"""Profiles raw string fields to assess data quality before loading."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, explode, expr, lit

from tillroll.schema import SALE_COLUMNS


def profile_columns(df: DataFrame, columns: Sequence[str] = SALE_COLUMNS) -> DataFrame:
    """Compute each column's null, empty, padded and distinct counts, maximum length and mode.

    All columns are profiled in one scan. Ties for the mode resolve to the smallest value.
    """
    value_counts = (
        df.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(count("*").alias("n"))
    )
    # Ensure every column has an output row even when the input is empty.
    zero_counts = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(columns))), lit(None), lit(0)
    )
    return (
        value_counts.union(zero_counts)
        .groupBy("column_name")
        .agg(
            expr("sum(if(value IS NULL, n, 0)) AS null_count"),
            expr("sum(if(value = '', n, 0)) AS empty_count"),
            expr("sum(if(value LIKE ' %' OR value LIKE '% ', n, 0)) AS padded_count"),
            expr("count(value) AS distinct_count"),
            expr("max(length(value)) AS max_length"),
            expr(
                "min_by(value, (-n, value)) FILTER (WHERE value IS NOT NULL) AS top_value"
            ),
            expr("max(n) FILTER (WHERE value IS NOT NULL) AS top_count"),
        )
    )
