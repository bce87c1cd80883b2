"""Preconfigured Spark sessions. Library functions also work with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# In local mode, fixed per-query overhead dominates run time. These settings reduce it.
_LOCAL_SPARK_CONF = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": (
        "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages "
        "-XX:MetaspaceSize=256m -XX:ReservedCodeCacheSize=512m"
    ),
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_cluster_session() -> SparkSession:
    """Get or create a session configured by ``spark-submit`` or the cluster defaults."""
    return SparkSession.builder.appName("tillroll").getOrCreate()


def get_local_session(
    cores: str = "*", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session."""
    builder = SparkSession.builder.appName("tillroll").master(f"local[{cores}]")
    return builder.config(map={**_LOCAL_SPARK_CONF, **(settings or {})}).getOrCreate()
