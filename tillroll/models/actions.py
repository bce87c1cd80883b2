"""Recommends stocking and marketing actions per city and season, with supporting evidence.

Each action compares an ``observed`` value with the value ``expected`` under no effect, and is
recommended only if the difference is statistically significant, so small markets get few actions.

    stock_up, stock_down  a product's line item count, versus that implied by its chain-wide share
    feature_category      the same for a product category
    bundle                the chain-wide count of baskets with both a local best seller and its most
                          strongly associated product, versus the count expected by chance
    run_promotion         a promotion's revenue, versus baseline sales to the same customer categories
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, least, lit

from tillroll.operators.products.affinity import pair_affinity
from tillroll.operators.products.lines import times_listed
from tillroll.operators.products.rankings import UNCATEGORIZED, with_category
from tillroll.operators.trends.breakdowns import promo_uplift
from tillroll.scaling.ordering import first_per_group, top_per_group
from tillroll.scaling.scratch import materialize_with_metrics

_MARKET_KEYS = ["city", "season"]
_EVIDENCE_COLUMNS = ["subject", "observed", "expected", "z_score"]


def recommend_actions(
    sales: DataFrame, catalog: DataFrame, top_n: int = 3, min_z_score: float = 3.0
) -> DataFrame:
    """Return the ``top_n`` actions of each type per city and season, ranked by z-score."""
    demand, chain_metrics = materialize_with_metrics(
        times_listed(sales, *_MARKET_KEYS), total=F.sum("times_listed")
    )
    category_demand = (
        with_category(demand, catalog)
        .groupBy(*_MARKET_KEYS, "product_category")
        .agg(F.sum("times_listed").alias("times_listed"))
    )
    products = _compare_to_chain(demand, "product_name", chain_metrics["total"])
    categories = _compare_to_chain(
        category_demand, "product_category", chain_metrics["total"]
    )
    candidates = {
        "stock_up": products,
        "stock_down": products.withColumn("z_score", -col("z_score")),
        "feature_category": categories.filter(col("subject") != UNCATEGORIZED),
        "bundle": _recommend_bundles(sales, demand, top_n),
        "run_promotion": _recommend_promotions(sales),
    }
    labelled = (
        df.select(*_MARKET_KEYS, lit(action).alias("action"), *_EVIDENCE_COLUMNS)
        for action, df in candidates.items()
    )
    significant = reduce(DataFrame.union, labelled).filter(
        col("z_score") >= min_z_score
    )
    order_by = [desc("z_score"), "subject"]
    ranked = top_per_group(
        significant, [*_MARKET_KEYS, "action"], order_by, top_n, "action_rank"
    )
    return ranked.select(*_MARKET_KEYS, "action", "action_rank", *_EVIDENCE_COLUMNS)


def _compare_to_chain(
    demand: DataFrame, subject_col: str, chain_total: int | None
) -> DataFrame:
    market_total = F.sum("observed").over(Window.partitionBy(*_MARKET_KEYS))
    subject_total = F.sum("observed").over(Window.partitionBy("subject"))
    return (
        demand.selectExpr(
            *_MARKET_KEYS,
            f"{subject_col} AS subject",
            "double(times_listed) AS observed",
        ).withColumn("expected", market_total * subject_total / lit(chain_total))
        # Square roots stabilize the variance, so one sale of a rare product is not significant.
        .withColumn("z_score", expr("2 * (sqrt(observed) - sqrt(expected))"))
    )


def _recommend_bundles(sales: DataFrame, demand: DataFrame, top_n: int) -> DataFrame:
    pairs = pair_affinity(sales).selectExpr(
        "explode(array(product_a, product_b)) AS product_name",
        "concat(product_a, ' + ', product_b) AS subject",
        "double(basket_count) AS observed",
        "basket_count / lift AS expected",
        "2 * (sqrt(basket_count) - sqrt(basket_count / lift)) AS z_score",
    )
    best_pairs = first_per_group(pairs, ["product_name"], [desc("z_score"), "subject"])
    order_by = [desc("times_listed"), "product_name"]
    best_sellers = top_per_group(demand, _MARKET_KEYS, order_by, top_n, "sales_rank")
    return (
        best_sellers.join(best_pairs, "product_name")
        .select(*_MARKET_KEYS, *_EVIDENCE_COLUMNS)
        .distinct()
    )


def _recommend_promotions(sales: DataFrame, min_sales: int = 5) -> DataFrame:
    return (
        promo_uplift(sales, [*_MARKET_KEYS, "customer_category"])
        .filter(least("promo_transactions", "base_transactions") >= min_sales)
        .groupBy(*_MARKET_KEYS, col("promotion").alias("subject"))
        .agg(
            expr("sum(promo_transactions * promo_mean) AS observed"),
            expr("sum(promo_transactions * base_mean) AS expected"),
            expr("sqrt(sum(pow(promo_transactions * standard_error, 2))) AS noise"),
        )
        .withColumn("z_score", expr("try_divide(observed - expected, noise)"))
    )
