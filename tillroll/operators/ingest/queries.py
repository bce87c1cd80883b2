"""Queries that run the ingest operators on the staged rows in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.ingest import conversion, profile
from tillroll.sources.datasets import read_staged_rows


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw field's empty values, padding, length and most frequent value."""
    return profile.profile_columns(read_staged_rows(spark, data_dir))


def typed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the valid staged rows to typed sales."""
    return conversion.to_typed_sales(read_staged_rows(spark, data_dir))


def basket_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each staged row into one line item per product."""
    return conversion.explode_basket_lines(read_staged_rows(spark, data_dir), "row_id")


def product_list_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each staged row's product list to its stored string format, or null if invalid."""
    return _convert_staged_field(spark, data_dir, "product")


def discount_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each staged row's discount string to a 1 or 0 flag."""
    return _convert_staged_field(spark, data_dir, "discount_applied")


def promotion_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged row's promotion, defaulting to '' when missing."""
    return _convert_staged_field(spark, data_dir, "promotion")


def _convert_staged_field(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return conversion.convert_fields(
        read_staged_rows(spark, data_dir).select("row_id", name), name
    )
