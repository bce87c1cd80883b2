"""Data quality queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.quality import (
    duplicates,
    labels,
    outliers,
    receipts,
    sampling,
)
from tillroll.operators.summaries import CITY_SUMMARY
from tillroll.sources.datasets import read_arrivals, read_sales


def transaction_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transaction ids with conflicting rows."""
    return duplicates.find_id_conflicts(read_sales(spark, data_dir))


def ticket_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales whose totals are IQR outliers for their city and year."""
    return outliers.find_ticket_outliers(read_sales(spark, data_dir))


def stratified_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible 1% random sample of transaction ids, stratified by city."""
    return sampling.draw_audit_sample(read_sales(spark, data_dir))


def receipt_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the transaction id sequence."""
    return receipts.find_receipt_gaps(read_sales(spark, data_dir))


def label_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map variants of cities, payment methods and other labels to their most common spelling."""
    return labels.find_spelling_variants(read_sales(spark, data_dir))
