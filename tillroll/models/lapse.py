"""Churn model that predicts which customers will make no purchase in the coming months."""

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_if, expr, lit

from tillroll.functions.dates import days_since
from tillroll.models.features import filter_sales_before
from tillroll.scaling.scratch import materialize_with_metrics

# Expected number of purchases since the customer's last one, at their historical purchase rate.
_MISSED_PURCHASES = "idle_days * prior_transactions / (tenure_days - idle_days + 90)"

_FEATURES = (
    "log1p(idle_days)",
    "sqrt(idle_days)",
    "ln(prior_transactions)",
    "log1p(tenure_days)",
    "log1p(last_quarter)",
    "log1p(last_year)",
    f"log1p({_MISSED_PURCHASES})",
    f"least({_MISSED_PURCHASES}, 10)",
)


def lapse_predictions(
    sales: DataFrame, cutoff: date, horizon_days: int = 180
) -> DataFrame:
    """Predict each existing customer's probability of no purchase in the horizon after ``cutoff``.

    A logistic regression is trained on a snapshot taken one horizon earlier, so all labels are
    known by the cutoff. ``lapsed`` is the observed outcome, included for backtesting, and does
    not leak into ``lapse_probability``.
    """
    training_cutoff = cutoff - timedelta(days=horizon_days)
    training_df, metrics = materialize_with_metrics(
        _build_snapshot(
            filter_sales_before(sales, cutoff), training_cutoff, horizon_days
        ),
        customers=count("*"),
        lapsed=count_if("lapsed"),
    )
    scoring_df = _build_snapshot(sales, cutoff, horizon_days)
    if 0 < metrics["lapsed"] < metrics["customers"]:
        labelled = _with_features(training_df).withColumn(
            "label", col("lapsed").cast("double")
        )
        # With so few features, Newton steps need far fewer passes than gradient methods.
        estimator = GeneralizedLinearRegression(
            family="binomial", regParam=1e-2, tol=1e-3
        )
        scoring_df = estimator.fit(labelled).transform(_with_features(scoring_df))
        probability = col("prediction")
    else:
        probability = lit((metrics["lapsed"] + 1) / (metrics["customers"] + 2))
    return scoring_df.select(
        "customer_name",
        "prior_transactions",
        "lapsed",
        probability.alias("lapse_probability"),
    )


def _build_snapshot(sales: DataFrame, as_of: date, horizon_days: int) -> DataFrame:
    """Aggregate each customer's history before ``as_of`` and label whether they then lapsed."""
    return (
        sales.select("customer_name", days_since("txn_ts", as_of).alias("age"))
        .groupBy("customer_name")
        .agg(
            expr("count_if(age > 0) AS prior_transactions"),
            expr("min(age) FILTER (WHERE age > 0) AS idle_days"),
            expr("max(age) AS tenure_days"),
            expr("count_if(age BETWEEN 1 AND 91) AS last_quarter"),
            expr("count_if(age BETWEEN 1 AND 365) AS last_year"),
            expr(f"count_if(age <= 0 AND age > {-horizon_days}) = 0 AS lapsed"),
        )
        .filter("prior_transactions > 0")
    )


def _with_features(snapshot: DataFrame) -> DataFrame:
    return snapshot.withColumn(
        "features", array_to_vector(array(*map(expr, _FEATURES)))
    )
