"""Estimates product prices, since sales record only a total per basket.

Prices are fitted by least squares, modelling each total as the sum of its products' prices. One
pass aggregates all baskets into the normal equations, which are solved in Spark by conjugate
gradients, regardless of catalog size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, posexplode

from tillroll.functions.baskets import listed_products
from tillroll.operators.products.pair_counts import count_product_pairs
from tillroll.scaling.linear import SolverProgress, solve
from tillroll.scaling.scratch import materialize, materialize_with_metrics

# Number of recent iterations whose error reduction is used to estimate the remaining improvement.
_CONVERGENCE_WINDOW = 4


def estimate_product_values(sales: DataFrame, tolerance: float = 1e-5) -> DataFrame:
    """Return each product's listing count, estimated price and estimated revenue in paid baskets.

    The solver stops when recent iterations reduce the squared error by at most ``tolerance`` times
    the remaining error, so it converges to an exact fit when one exists.
    """
    paid_sales = sales.filter("total_cost > 0")
    upper_triangle = materialize(count_product_pairs(paid_sales, with_repeats=True))
    lower_triangle = upper_triangle.filter("product_a < product_b").select(
        "product_b", "product_a", "basket_count"
    )
    line_items = paid_sales.select(
        expr("double(total_cost) AS cost"), posexplode(listed_products())
    )
    products, metrics = materialize_with_metrics(
        line_items.groupBy(col("col").alias("unknown")).agg(
            expr("count(*) AS times_listed"),
            expr("sum(cost) AS basket_totals"),
            expr("sum(if(pos = 0, cost * cost, 0)) AS squares"),
        ),
        squares=F.sum("squares"),
    )

    def has_converged(progress: SolverProgress) -> bool:
        squared_error = max(metrics["squares"] - sum(progress.gains), 1)
        recent_gains = progress.gains[-_CONVERGENCE_WINDOW:]
        return (
            len(recent_gains) == _CONVERGENCE_WINDOW
            and sum(recent_gains) <= tolerance * squared_error
        )

    diagonal = upper_triangle.filter("product_a = product_b").withColumnRenamed(
        "product_a", "unknown"
    )
    equations = products.join(diagonal, "unknown").select(
        "unknown", "basket_count", "basket_totals"
    )
    return products.join(
        solve(upper_triangle.union(lower_triangle), equations, has_converged), "unknown"
    ).selectExpr(
        "unknown AS product_name",
        "times_listed",
        "solution AS estimated_price",
        "solution * times_listed AS estimated_revenue",
    )
