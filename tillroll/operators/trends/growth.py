"""Year-over-year and year-to-date comparisons."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, expr, lit, trunc, try_divide

from tillroll.functions.dates import sale_day, sale_year
from tillroll.functions.measures import as_double, count_and_exact_revenue


def yearly_growth(
    sales: DataFrame, dimensions: Sequence[str] = ("city", "payment_method")
) -> DataFrame:
    """Compute yearly transaction count, revenue and year-over-year growth per dimension value.

    Growth is null if the value has no sales in the prior calendar year or the prior measure is 0.
    """
    series_keys = ["dimension", "dimension_value"]
    prior_year_window = (
        Window.partitionBy(*series_keys).orderBy("year").rangeBetween(-1, -1)
    )

    def growth_rate(measure: str):
        prior = F.max(measure).over(prior_year_window)
        return try_divide((col(measure) - prior).cast("double"), prior.cast("double"))

    return (
        sales.withColumn("year", sale_year())
        .unpivot(["year", "total_cost"], list(dimensions), *series_keys)
        .groupBy(*series_keys, "year")
        .agg(*count_and_exact_revenue())
        .select(
            *series_keys,
            "year",
            "total_transactions",
            as_double("total_revenue"),
            growth_rate("total_transactions").alias("transaction_growth"),
            growth_rate("total_revenue").alias("revenue_growth"),
        )
    )


def year_to_date_comparison(sales: DataFrame, end_date: date) -> DataFrame:
    """Compare each city's year-to-date sales with the same period of the prior year.

    ``end_date`` is inclusive. The revenue change is decomposed into the effects of transaction
    volume (``traffic_effect``) and average transaction value (``ticket_effect``).
    """
    end_dates = {"current": lit(end_date), "prior": add_months(lit(end_date), -12)}
    periods = {
        name: sale_day().between(trunc(day, "year"), day)
        for name, day in end_dates.items()
    }
    has_both_periods = "current_transactions > 0 AND prior_transactions > 0"
    prior_ticket = "(prior_revenue / prior_transactions)"
    traffic_effect = f"(current_transactions - prior_transactions) * {prior_ticket}"
    ticket_effect = f"(current_revenue / current_transactions - {prior_ticket}) * current_transactions"
    return (
        sales.filter(periods["current"] | periods["prior"])
        .withColumns({f"in_{name}": in_period for name, in_period in periods.items()})
        .groupBy("city")
        .agg(
            *(expr(f"count_if(in_{name}) AS {name}_transactions") for name in periods),
            *(
                expr(f"double(sum(if(in_{n}, total_cost, 0))) AS {n}_revenue")
                for n in periods
            ),
        )
        .selectExpr(
            "*",
            f"if({has_both_periods}, {traffic_effect}, NULL) AS traffic_effect",
            f"if({has_both_periods}, {ticket_effect}, NULL) AS ticket_effect",
        )
    )
