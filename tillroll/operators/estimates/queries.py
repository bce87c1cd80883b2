"""Queries that run the sketch-based estimates on the sales in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.estimates import sketches
from tillroll.scaling.scratch import materialize
from tillroll.sources.datasets import read_sales


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per city by month, year and all time from monthly sketches."""
    monthly_sketches = materialize(
        sketches.monthly_customer_sketches(read_sales(spark, data_dir))
    )
    return sketches.distinct_customers(monthly_sketches)


def approx_ticket_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of sale totals per payment method and year."""
    return sketches.ticket_percentiles(read_sales(spark, data_dir))


def approx_frequent_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which customers account for at least 0.5% of a city's transactions."""
    return sketches.frequent_customers(read_sales(spark, data_dir))


def approx_city_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of customers shared by each pair of cities."""
    return sketches.city_overlap(read_sales(spark, data_dir))
