"""Entry points that run the trend analyses on the sales in a data directory."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.trends import breakdowns, daily, growth, seasons
from tillroll.sources.datasets import REPORT_DATE, read_sales


def yearly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year growth per city and per payment method."""
    return growth.yearly_growth(read_sales(spark, data_dir))


def year_to_date_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's year-to-date sales before the report date with the prior year's."""
    last_full_day = REPORT_DATE - timedelta(days=1)
    return growth.year_to_date_comparison(read_sales(spark, data_dir), last_full_day)


def seasonal_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare seasonal revenue within each store type and year."""
    return seasons.seasonal_trends(read_sales(spark, data_dir))


def weekday_hour_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each store type's transactions by weekday and hour."""
    return seasons.weekday_hour_traffic(read_sales(spark, data_dir))


def rolling_city_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled daily revenue per city with rolling totals."""
    return daily.rolling_revenue(read_sales(spark, data_dir))


def revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a city's revenue is an outlier against its rolling baseline."""
    return daily.revenue_anomalies(read_sales(spark, data_dir))


def drilldown_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals for every combination of year, city, payment method and customer category."""
    return breakdowns.drilldown_cube(read_sales(spark, data_dir))


def promo_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each promotion's average ticket with non-promoted sales, per customer category."""
    return breakdowns.promo_uplift(read_sales(spark, data_dir))


def refund_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gross sales and refunds per month and city."""
    return breakdowns.refund_metrics(read_sales(spark, data_dir))
