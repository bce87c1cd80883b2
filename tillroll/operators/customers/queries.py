"""Queries that run the customer analyses on the sales in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.customers import lifecycle, names, profiles, sequences, value
from tillroll.sources.datasets import REPORT_DATE, read_sales


def customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's lifetime value, activity and preferences."""
    return profiles.customer_profiles(read_sales(spark, data_dir))


def purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's purchase gap statistics and overdue flag."""
    return profiles.purchase_gaps(read_sales(spark, data_dir), REPORT_DATE)


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's recency, frequency and monetary (RFM) scores, from 1 to 5."""
    return value.rfm_scores(read_sales(spark, data_dir), REPORT_DATE)


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by customer spend percentile."""
    return value.revenue_concentration(read_sales(spark, data_dir))


def loyalty_leaders_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 customers by loyalty score at each month end."""
    return value.loyalty_leaders_by_month(read_sales(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer retention by monthly acquisition cohort."""
    return lifecycle.cohort_retention(read_sales(spark, data_dir))


def monthly_customer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returning and lapsed customers per month."""
    return lifecycle.monthly_customer_flows(read_sales(spark, data_dir))


def payment_switching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment method transitions between consecutive purchases."""
    return sequences.payment_switching(read_sales(spark, data_dir))


def customer_category_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's category history with validity periods."""
    return sequences.category_history(read_sales(spark, data_dir))


def customer_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group spelling variants of the same customer name."""
    return names.group_similar_names(read_sales(spark, data_dir))
