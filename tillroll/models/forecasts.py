"""Revenue and demand forecasts: a recent baseline level times chain-wide seasonal factors.

Sales are aggregated by day or week first, so all later steps are bounded by the calendar. Medians
and caps limit the influence of outliers on the fit, but are never applied to the reported actuals.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    date_add,
    datediff,
    dayofweek,
    element_at,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    median,
    month,
    percentile,
    sequence,
    when,
    zeroifnull,
)

from tillroll.functions.dates import days_since
from tillroll.operators.products.lines import times_listed
from tillroll.operators.trends.daily import daily_revenue
from tillroll.scaling.scratch import materialize

_WEEKS_PER_YEAR = 52
_DAYS_PER_YEAR = 7 * _WEEKS_PER_YEAR

# Default cap on a daily or weekly value, as a multiple of its series' 90th percentile.
PEAK_CAP = 2

# Product seasonality is measured over this many weeks on either side of the target week, and
# smoothed towards the chain-wide pattern with a pseudo-count of listings.
_SEASON_RADIUS_WEEKS = 4
_SEASON_PRIOR_LISTINGS = 10


def city_revenue_forecast(
    sales: DataFrame, start: date, days: int = 28, peak_cap: float = PEAK_CAP
) -> DataFrame:
    """Return forecast and actual daily revenue from ``start`` for each city with prior sales.

    A city's baseline level is its trailing-year revenue, adjusted for weekday and month effects.
    The forecast reapplies those effects over the horizon.
    """
    daily = materialize(
        daily_revenue(sales).select(
            "city",
            datediff("metric_date", lit(start)).alias("day"),
            col("total_revenue").cast("double").alias("revenue"),
        )
    )
    metric_date = date_add(lit(start), "day")
    history = daily.filter("day < 0")
    city_window = Window.partitionBy("city")
    past_revenue, past_factor = (
        expr(f"if(day < 0, {x}, NULL)") for x in ("revenue", "factor")
    )
    capped_total = F.sum(when(col("day") < 0, least("revenue", "cap"))).over(
        city_window
    )
    return (
        daily.filter("day < 0")
        .groupBy("city")
        .agg(greatest(F.min("day"), lit(-_DAYS_PER_YEAR)).alias("first_day"))
        .selectExpr("city", f"explode(sequence(first_day, {days - 1})) AS day")
        .join(daily, ["city", "day"], "left")
        .fillna(0, ["revenue"])
        .withColumn("factor", _calendar_factor(history, metric_date))
        .withColumn("cap", peak_cap * _positive_p90(past_revenue, city_window))
        .select(
            "city",
            metric_date.alias("metric_date"),
            col("revenue").alias("actual_revenue"),
            (col("factor") * capped_total / F.sum(past_factor).over(city_window)).alias(
                "forecast_revenue"
            ),
        )
        .filter(col("metric_date") >= lit(start))
    )


def product_demand_forecast(
    sales: DataFrame, start: date, weeks: int = 8, peak_cap: float = PEAK_CAP
) -> DataFrame:
    """Return forecast and actual weekly listings from ``start`` for each product with prior sales.

    The forecast multiplies the product's trailing-year weekly average by the chain's seasonal
    index for that week and by the product's seasonal lift relative to the chain.
    """
    week = floor(-days_since("txn_ts", start) / 7).cast("int").alias("week")
    weekly = materialize(times_listed(sales, week))
    cap = peak_cap * _positive_p90(
        col("times_listed"), Window.partitionBy("product_name")
    )
    history = materialize(
        weekly.filter("week < 0").select(
            "product_name",
            "week",
            least("times_listed", cap).alias("demand"),
        )
    )
    horizon_week = explode(sequence(lit(0), lit(weeks - 1)))
    product_stats = (
        _expand_history_by_horizon(history, horizon_week)
        .groupBy("product_name", "ahead")
        .agg(
            expr(f"sum(if(week >= -{_WEEKS_PER_YEAR}, demand, 0)) AS last_year"),
            expr(f"least(-min(week), {_WEEKS_PER_YEAR}) AS weeks_on_sale"),
            expr("sum(demand) AS overall"),
            expr("sum(if(in_season, demand, 0)) AS in_season"),
        )
    )
    prior = _SEASON_PRIOR_LISTINGS
    seasonal_lift = f"(in_season + {prior}) / (overall * season_share + {prior})"
    return (
        product_stats.join(
            broadcast(_forecast_chain_demand(history, horizon_week)), "ahead"
        )
        .join(
            weekly.withColumnRenamed("week", "ahead"), ["product_name", "ahead"], "left"
        )
        .select(
            "product_name",
            date_add(lit(start), col("ahead") * 7).alias("week_start"),
            zeroifnull("times_listed").alias("actual_demand"),
            expr(
                f"last_year / weeks_on_sale * busyness * {seasonal_lift} AS forecast_demand"
            ),
        )
    )


def _positive_p90(value: Column, window: WindowSpec) -> Column:
    return percentile(when(value > 0, value), 0.9).over(window)


def _calendar_factor(history: DataFrame, metric_date: Column) -> Column:
    """Return a date's chain-wide weekday and month factor, relative to the yearly median."""
    year_window = Window.partitionBy(floor(col("day") / _DAYS_PER_YEAR))
    weekday_factor = median("relative").over(Window.partitionBy("weekday"))
    month_factor = median(expr("relative / weekday_factor")).over(
        Window.partitionBy("month")
    )
    date_parts = {"weekday": dayofweek(metric_date), "month": month(metric_date)}
    factor_rows = (
        history.groupBy("day")
        .agg(F.sum("revenue").alias("revenue"))
        .filter("revenue > 0")
        .withColumns(
            {
                "relative": col("revenue") / median("revenue").over(year_window),
                **date_parts,
            }
        )
        .withColumn("weekday_factor", weekday_factor)
        .select(*date_parts, "weekday_factor", month_factor.alias("month_factor"))
        .distinct()
        .collect()
    )

    def lookup_factor(date_part: str, num_values: int) -> Column:
        factors = {row[date_part]: row[f"{date_part}_factor"] for row in factor_rows}
        factor_array = lit(
            [factors.get(value, 1.0) for value in range(1, num_values + 1)]
        )
        return element_at(factor_array, date_parts[date_part])

    return lookup_factor("weekday", 7) * lookup_factor("month", 12)


def _expand_history_by_horizon(history: DataFrame, horizon_week: Column) -> DataFrame:
    """Pair each past week with each forecast week, adding their cyclic distance as ``apart``."""
    period = _WEEKS_PER_YEAR
    return history.withColumn("ahead", horizon_week).selectExpr(
        "*",
        f"least(pmod(week - ahead, {period}), pmod(ahead - week, {period})) AS apart",
        f"apart <= {_SEASON_RADIUS_WEEKS} AS in_season",
    )


def _forecast_chain_demand(history: DataFrame, horizon_week: Column) -> DataFrame:
    """Return each forecast week's seasonal index and its season's share of total demand."""
    year_window = Window.partitionBy(floor(col("week") / _WEEKS_PER_YEAR))
    chain_demand = (
        history.groupBy("week")
        .agg(F.sum("demand").alias("demand"))
        .withColumn("relative", col("demand") / avg("demand").over(year_window))
    )
    seasonal_index = expr("median(relative) FILTER (WHERE apart <= 1)")
    season_share = expr("sum(demand) FILTER (WHERE in_season) / sum(demand)")
    return (
        _expand_history_by_horizon(chain_demand, horizon_week)
        .groupBy("ahead")
        .agg(
            coalesce(seasonal_index, lit(1)).alias("busyness"),
            zeroifnull(season_share).alias("season_share"),
        )
    )
