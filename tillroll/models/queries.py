"""Entry points that run the models on a data directory.

Prediction cutoffs precede the report date so that later sales can be used for backtesting.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tillroll.models import (
    actions,
    forecasts,
    lapse,
    look_alikes,
    prices,
    propensity,
    segments,
)
from tillroll.models.promotion_effects import estimate_promotion_effects
from tillroll.models.recommender import recommend_products
from tillroll.sources.datasets import (
    REPORT_DATE,
    read_campaign_sales,
    read_catalog,
    read_sales,
)

_A_YEAR_EARLIER = REPORT_DATE.replace(year=REPORT_DATE.year - 1)
_SIX_MONTHS_EARLIER = REPORT_DATE - timedelta(days=181)


def similar_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find an approximate nearest neighbour for each customer with at least five products."""
    return look_alikes.find_similar_customers(read_sales(spark, data_dir))


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five behavioural segments."""
    return segments.customer_clusters(read_sales(spark, data_dir), REPORT_DATE)


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unpurchased products per customer, as of a year before the report date."""
    return recommend_products(read_sales(spark, data_dir), _A_YEAR_EARLIER)


def customer_lapse_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lapse probabilities as of six months before the report date, with actual outcomes."""
    return lapse.lapse_predictions(read_sales(spark, data_dir), _SIX_MONTHS_EARLIER)


def promo_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each customer's promotion propensity, as of a year before the report date."""
    return propensity.promo_propensity(read_sales(spark, data_dir), _A_YEAR_EARLIER)


def city_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily revenue per city for the last four weeks."""
    start = REPORT_DATE - timedelta(weeks=4)
    return forecasts.city_revenue_forecast(read_sales(spark, data_dir), start)


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual weekly demand per product for the last eight weeks."""
    start = REPORT_DATE - timedelta(weeks=8)
    return forecasts.product_demand_forecast(read_sales(spark, data_dir), start)


def product_value_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's price and revenue from basket totals."""
    return prices.estimate_product_values(read_sales(spark, data_dir))


def promo_causal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the incremental revenue caused by each promotion."""
    return estimate_promotion_effects(read_sales(spark, data_dir))


def campaign_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each targeted campaign's revenue effect, alongside the naive difference in means."""
    return estimate_promotion_effects(read_campaign_sales(spark, data_dir))


def business_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend stocking and marketing actions per city and season."""
    return actions.recommend_actions(
        read_sales(spark, data_dir), read_catalog(spark, data_dir)
    )
