"""Concurrent execution of small, independent Spark writes so they share cluster resources."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_THREADS = 8


def run_concurrently[Item](
    spark: SparkSession, func: Callable[[Item], object], items: Iterable[Item]
) -> None:
    """Call ``func`` on each item in a thread pool, raising errors only after all calls finish."""
    with ThreadPoolExecutor(_THREADS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    for future in futures:
        future.result()
