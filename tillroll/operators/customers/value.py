"""Customer value rankings that avoid sorting all customers in a single task."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    datediff,
    desc,
    last_day,
    lead,
    lit,
    try_divide,
    when,
)

from tillroll.functions.dates import days_since, sale_day
from tillroll.functions.measures import as_double, loyalty
from tillroll.operators.reports.customers import TOP_COUNT, customer_totals
from tillroll.scaling.joins import Lookup, join_lookup
from tillroll.scaling.ordering import (
    rank_distinct_values,
    cumulative_window,
    top_per_group,
)
from tillroll.scaling.scratch import materialize

# Maps each score column to its metric expression; higher is better for all three.
_RFM_METRICS = {
    "r_score": "-recency_days",
    "f_score": "total_transactions",
    "m_score": "total_revenue",
}


def rfm_scores(
    sales: DataFrame, as_of: date | None = None, num_bins: int = 5
) -> DataFrame:
    """Score each customer's recency, frequency and monetary value (RFM) by percentile rank.

    Tied values get the same score, so each score has a minimum threshold. Only those few
    thresholds are needed to score the customers, without shuffling them again.
    """
    customers = materialize(
        customer_totals(sales).select(
            "customer_name",
            days_since("last_txn_ts", as_of).alias("recency_days"),
            "total_transactions",
            "total_revenue",
        )
    )
    metrics = customers.selectExpr(
        *(f"{expr} AS {name}" for name, expr in _RFM_METRICS.items())
    )
    thresholds = (
        rank_distinct_values(
            metrics.unpivot([], None, "score", "figure"), ["score"], "figure"
        )
        .groupBy(
            "score", F.expr(f"1 + {num_bins} * rows_before DIV rows_in_group AS grade")
        )
        .agg(F.min("figure").alias("figure"))
        .collect()
    )

    def compute_score(name: str) -> Column:
        metric = F.expr(_RFM_METRICS[name])
        scores = (
            when(metric >= row.figure, row.grade)
            for row in thresholds
            if row.score == name
        )
        return array_max(array(lit(1), *scores)).alias(name)

    scored = customers.select("*", *map(compute_score, _RFM_METRICS))
    return scored.withColumn("total_revenue", as_double("total_revenue"))


def revenue_concentration(sales: DataFrame, num_bands: int = 100) -> DataFrame:
    """Compute revenue for equal-sized customer bands, numbered by descending spend.

    Customers with the same spend are interchangeable, so each distinct spend is ranked once and
    its customers are allocated to the bands that their rank range overlaps.
    """

    def band_of(rank: str) -> str:
        return f"int(1 + {num_bands} * ({rank}) DIV rows_in_group)"

    def end_of(band: str) -> str:
        return f"(({band}) * rows_in_group + {num_bands - 1}) DIV {num_bands}"

    start, end = "rows_before", "rows_before + rows"
    band_window = Window.orderBy("band")
    cumulative_revenue = (
        F.sum("total_revenue").over(cumulative_window(band_window)).cast("double")
    )
    overall_revenue = F.sum("total_revenue").over(Window.partitionBy()).cast("double")
    return (
        rank_distinct_values(
            customer_totals(sales), [], "total_revenue", descending=True
        )
        .selectExpr(
            "*", f"explode(sequence({band_of(start)}, {band_of(end + ' - 1')})) AS band"
        )
        .selectExpr(
            "band",
            "total_revenue AS spend",
            f"least({end}, {end_of('band')}) - greatest({start}, {end_of('band - 1')}) AS members",
        )
        .filter("members > 0")
        .groupBy("band")
        .agg(
            F.expr("sum(members) AS customer_count"),
            F.expr("double(min(spend)) AS min_spend"),
            F.expr("sum(spend * members) AS total_revenue"),
        )
        .withColumn("cumulative_share", try_divide(cumulative_revenue, overall_revenue))
        .withColumn("total_revenue", as_double("total_revenue"))
    )


def loyalty_leaders_by_month(sales: DataFrame, top_n: int = TOP_COUNT) -> DataFrame:
    """Return the top customers by loyalty score as of the end of each month with sales.

    A customer's snapshot is carried forward from each active month until their next one. The
    scores of a month's active customers give a lower bound for its top N, which prunes nearly all
    inactive customers before sorting.
    """
    window = Window.partitionBy("customer_name").orderBy("as_of")
    snapshots = materialize(
        sales.groupBy("customer_name", last_day(sale_day()).alias("as_of"))
        .agg(count("*").alias("purchases"), F.max(sale_day()).alias("last_day"))
        .select(
            "customer_name",
            "as_of",
            "last_day",
            F.sum("purchases")
            .over(cumulative_window(window))
            .alias("total_transactions"),
            lead("as_of").over(window).alias("replaced_on"),
        )
    )
    monthly_thresholds = Lookup.of(
        _top_by_loyalty(_with_loyalty_score(snapshots), top_n)
        .groupBy("as_of")
        .agg(
            when(count("*") == top_n, F.min("loyalty_score")).otherwise(0).alias("bar")
        )
        .selectExpr(
            "as_of",
            "collect_list((as_of, bar)) OVER (ORDER BY as_of DESC) AS from_then_on",
        )
    )
    filled = (
        join_lookup(snapshots, monthly_thresholds, ["as_of"])
        .selectExpr("* EXCEPT (as_of, from_then_on)", "inline(from_then_on)")
        .filter("replaced_on IS NULL OR as_of < replaced_on")
    )
    return _top_by_loyalty(
        _with_loyalty_score(filled).filter("loyalty_score >= bar"), top_n
    ).select(
        "as_of",
        "customer_name",
        "loyalty_rank",
        "total_transactions",
        "days_since_last_purchase",
        "loyalty_score",
    )


def _with_loyalty_score(snapshots: DataFrame) -> DataFrame:
    recency_days = datediff("as_of", "last_day")
    return snapshots.withColumns(
        {
            "days_since_last_purchase": recency_days,
            "loyalty_score": loyalty(col("total_transactions"), recency_days),
        }
    )


def _top_by_loyalty(scored: DataFrame, top_n: int) -> DataFrame:
    order_by = [desc("loyalty_score"), "customer_name"]
    return top_per_group(scored, ["as_of"], order_by, top_n, "loyalty_rank")
