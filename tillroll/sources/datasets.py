"""Readers for a data directory with one ``<table>.parquet`` file or directory per table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.schema import ARRIVAL_SCHEMA, CATALOG_SCHEMA, SALE_SCHEMA, STAGED_SCHEMA

# Fixed as-of date for the built-in queries, so their results are reproducible.
REPORT_DATE = date(2025, 7, 21)


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sales fact table, which has one row per loaded basket."""
    return _read_dataset(spark, data_dir, "pos_transactions", SALE_SCHEMA)


def read_campaign_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read sales under promotions that targeted specific customers and dates."""
    return _read_dataset(spark, data_dir, "campaign_sales", SALE_SCHEMA)


def read_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read new, late-arriving, duplicate and corrected sales with their arrival timestamps."""
    return _read_dataset(spark, data_dir, "pos_arrivals", ARRIVAL_SCHEMA)


def read_staged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read exported rows that have been split into fields but not yet cast to their types."""
    return _read_dataset(spark, data_dir, "staged_rows", STAGED_SCHEMA)


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manually maintained product category lookup table."""
    return _read_dataset(spark, data_dir, "product_catalog", CATALOG_SCHEMA)


def _read_dataset(
    spark: SparkSession, data_dir: str, table_name: str, schema: StructType
) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir}/{table_name}.parquet")
