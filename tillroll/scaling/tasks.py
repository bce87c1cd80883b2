"""Partition counts that scale with cluster size rather than data volume."""

from pyspark.sql import DataFrame, SparkSession

_TASKS_PER_CORE = 4


def target_partition_count(spark: SparkSession) -> int:
    """Return enough partitions to load all cores evenly, at least the shuffle partition count."""
    core_based_count = _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    return max(core_based_count, int(spark.conf.get("spark.sql.shuffle.partitions")))


def coalesce_to_target(df: DataFrame) -> DataFrame:
    """Coalesce to at most `target_partition_count` partitions, without a shuffle.

    Use for aggregations where each task emits a large partial result, such as a sketch or a matrix.
    With one task per file split, the merge cost would grow with the data and fall on a few tasks.
    """
    return df.coalesce(target_partition_count(df.sparkSession))
