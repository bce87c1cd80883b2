"""Estimates each customer's propensity to use a promotion, even with sparse purchase history."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillroll.models.features import filter_sales_before
from tillroll.operators.reports.customers import customer_totals
from tillroll.scaling.scratch import materialize_with_metrics

_MIN_CORRELATION = 1e-6


def promo_propensity(sales: DataFrame, cutoff: date, max_weight: int = 20) -> DataFrame:
    """Estimate the probability that a customer's next sale is promoted, as of ``cutoff``.

    This is the posterior mean of a beta-binomial model: the customer's promotion rate, shrunk
    towards the overall rate. The shrinkage is estimated from the within-customer correlation.
    When fitting the prior, each customer's weight is capped at ``max_weight`` sales.
    """
    weight = f"least(prior_transactions, {max_weight})"
    promoted = "double(prior_promo_transactions)"
    total = "double(prior_transactions)"
    sample_variance = (
        f"try_divide({promoted} * ({total} - {promoted}), {total} * ({total} - 1))"
    )
    customers, moments = materialize_with_metrics(
        customer_totals(filter_sales_before(sales, cutoff)).selectExpr(
            "customer_name",
            "total_transactions AS prior_transactions",
            "promo_transactions AS prior_promo_transactions",
        ),
        share=expr(f"sum({weight} * {promoted} / {total}) / sum({weight})"),
        within=expr(
            f"try_divide(sum(({weight} - 1) * {sample_variance}), sum({weight} - 1))"
        ),
    )
    prior_mean = moments["share"] or 0.0
    strength = _prior_strength(prior_mean * (1 - prior_mean), moments["within"])
    probability = (expr(promoted) + strength * prior_mean) / (expr(total) + strength)
    return customers.withColumn("promo_probability", probability)


def _prior_strength(variance: float, variance_within_customers: float | None) -> float:
    """Return the effective sample size of the beta prior, in sales."""
    if not variance or variance_within_customers is None:
        return 1.0
    correlation = max(1 - variance_within_customers / variance, _MIN_CORRELATION)
    return 1 / correlation - 1
