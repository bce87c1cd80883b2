"""Dashboard report queries over the sales in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.reports import choices, cities, customers, payments
from tillroll.operators.summaries import CITY_SUMMARY
from tillroll.sources.datasets import REPORT_DATE, read_sales


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 customers by revenue."""
    return customers.top_customers(read_sales(spark, data_dir))


def promo_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales that had a promotion."""
    return customers.filter_promoted_sales(read_sales(spark, data_dir))


def promo_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each regular promotion user's share of promoted purchases."""
    return customers.promo_response(read_sales(spark, data_dir))


def promo_response_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each regular promotion user's response tier, skipping the report's global sort."""
    return customers.with_response_tier(
        customers.promo_rates(read_sales(spark, data_dir))
    )


def promo_response_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers in each response tier."""
    return customers.promo_response_buckets(read_sales(spark, data_dir))


def loyalty_score(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the top 20 customers by loyalty score."""
    return customers.loyalty_score(read_sales(spark, data_dir), as_of)


def city_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the daily city summary to one row per city."""
    return cities.city_metrics(CITY_SUMMARY.build(read_sales(spark, data_dir)))


def yearly_city_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transaction count and revenue per city and year."""
    return cities.yearly_city_metrics(read_sales(spark, data_dir))


def yearly_city_slice(
    spark: SparkSession, data_dir: str, city: str = "Port Aldervane"
) -> DataFrame:
    """Compute yearly metrics for one city."""
    return cities.yearly_city_slice(read_sales(spark, data_dir), city)


def payment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transaction count, revenue and average basket size per payment method."""
    return payments.payment_metrics(read_sales(spark, data_dir))


def avg_ticket_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average transaction value per payment method."""
    return payments.avg_ticket_by_payment(read_sales(spark, data_dir))


def yearly_payment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transaction count and revenue per year and payment method."""
    return payments.yearly_payment_metrics(read_sales(spark, data_dir))


def yearly_payment_slice(
    spark: SparkSession, data_dir: str, payment_method: str = "Chip Card"
) -> DataFrame:
    """Compute yearly metrics for one payment method."""
    return payments.yearly_payment_slice(read_sales(spark, data_dir), payment_method)


def report_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city and payment method filter options with their sort positions."""
    return choices.report_choices(read_sales(spark, data_dir))


def distinct_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted distinct cities that have sales."""
    return choices.distinct_values(read_sales(spark, data_dir), "city")


def distinct_payment_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted distinct payment methods used in sales."""
    return choices.distinct_values(read_sales(spark, data_dir), "payment_method")
