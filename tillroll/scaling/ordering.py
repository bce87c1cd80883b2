"""Ranks, running totals and exact quantiles that never sort a whole group in one task.

Each group is split into ordered blocks. Window functions run within each block, and only the
per-block totals are combined across blocks.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    log1p,
    signum,
    spark_partition_id,
    when,
    zeroifnull,
)

from tillroll.scaling.joins import join_lookup
from tillroll.scaling.scratch import materialize
from tillroll.scaling.tasks import target_partition_count

_BLOCKS_PER_FACTOR_OF_E = 50


def rows_before(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows preceding the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def first_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group; see `top_per_group`."""
    return top_per_group(df, group_by, order_by, 1, "_rank").drop("_rank")


def top_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit in each task before the shuffle, so large groups are not a bottleneck.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def with_prefix_sums(
    df: DataFrame,
    group_by: Sequence[str],
    block: Column,
    order_by: Column | str,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add ``<col>_before`` (exclusive prefix sum per group) and ``<col>_in_group`` (group total).

    ``order_by`` must be unique within a group, and ``block`` must be non-decreasing in that order.
    """
    keys = [*group_by, "_block"]
    blocked_df = df.withColumn("_block", block)
    group_window = Window.partitionBy(*group_by)
    preceding_blocks = rows_before(group_window.orderBy("_block"))
    preceding_in_block = rows_before(Window.partitionBy(*keys).orderBy(order_by))
    offsets_df = (
        blocked_df.groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .select(
            *keys,
            *(
                F.sum(name).over(preceding_blocks).alias(f"{name}_before")
                for name in sum_cols
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_in_group")
                for name in sum_cols
            ),
        )
    )
    prefix_sums = {
        f"{name}_before": zeroifnull(f"{name}_before")
        + zeroifnull(F.sum(name).over(preceding_in_block))
        for name in sum_cols
    }
    return blocked_df.join(offsets_df, keys).withColumns(prefix_sums).drop("_block")


def rank_distinct_values(
    df: DataFrame, group_by: Sequence[str], value_col: str, descending: bool = False
) -> DataFrame:
    """Return each group's distinct numbers with ``rows``, ``rows_before`` and ``rows_in_group``.

    Equal values are counted before the shuffle, so a frequent value collapses to a single row.
    """
    sort_key = -col(value_col) if descending else col(value_col)
    counts_df = materialize(
        df.groupBy(*group_by, value_col).agg(count("*").alias("rows"))
    )
    return with_prefix_sums(
        counts_df, group_by, _magnitude_block(sort_key), sort_key, ["rows"]
    )


def exact_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, Fraction],
) -> DataFrame:
    """Compute exact nearest-rank quantiles per group, with one column per named probability.

    The first pass counts rows per block to locate the block containing each quantile. The second
    pass counts values within those blocks only. Both passes shuffle only counts.
    """
    keys = [*group_by, "_block"]
    blocked_df = df.dropna(subset=value_col).withColumn(
        "_block", _magnitude_block(col(value_col))
    )
    group_window = Window.partitionBy(*group_by)
    offset = F.sum("count").over(rows_before(group_window.orderBy("_block")))
    ranks = {
        name: expr(
            f"(_total * {probability.numerator} - 1) DIV {probability.denominator} + 1"
        )
        for name, probability in probabilities.items()
    }
    block_rank_bounds = expr("_before + 1"), expr("_before + count")
    target_blocks_df = (
        blocked_df.groupBy(*keys)
        .count()
        .withColumns(
            {"_before": zeroifnull(offset), "_total": F.sum("count").over(group_window)}
        )
        .filter(
            reduce(or_, (rank.between(*block_rank_bounds) for rank in ranks.values()))
        )
        .drop("count")
    )
    running_count = F.sum("count").over(
        cumulative_window(Window.partitionBy(*keys).orderBy(value_col))
    )
    quantiles = (
        F.min(when(col("_covered") >= rank, col(value_col))).alias(name)
        for name, rank in ranks.items()
    )
    return (
        join_lookup(blocked_df, target_blocks_df, keys)
        .groupBy(*keys, "_before", "_total", value_col)
        .count()
        .withColumn("_covered", col("_before") + running_count)
        .groupBy(*group_by)
        .agg(*quantiles)
    )


def with_slices(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition by ``order_by`` into similarly sized partitions, numbered in ``slice``.

    A window partitioned by key and slice stays small even for a hot key. Rows that tie on all
    ``order_by`` columns may also be split across slices. The boundaries are non-deterministic, so
    the result must be read only once or materialized first.
    """
    # An explicit count stops AQE from coalescing by size; duplicates compress to almost nothing.
    return (
        df.withColumn("_source_partition", spark_partition_id())
        .repartitionByRange(
            target_partition_count(df.sparkSession), *order_by, "_source_partition"
        )
        .withColumn("slice", spark_partition_id())
        .drop("_source_partition")
    )


def _magnitude_block(value: Column) -> Column:
    """Map a value to one of a small number of log-scale blocks, each about two percent wide."""
    x = value.cast("double")
    return zeroifnull(floor(signum(x) * log1p(F.abs(x)) * _BLOCKS_PER_FACTOR_OF_E))
