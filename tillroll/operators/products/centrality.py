"""Product centrality in the co-purchase graph, using weighted PageRank.

The graph is undirected, so the ranks divided by weighted degree solve a symmetric linear system.
The conjugate gradient method needs at most a few dozen distributed iterations regardless of the
number of products; power iteration could need over a hundred.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit

from tillroll.operators.products.pair_counts import count_product_pairs
from tillroll.scaling.linear import solve
from tillroll.scaling.scratch import materialize, materialize_with_metrics


def product_centrality(
    sales: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute each product's degree and PageRank, with edges weighted by shared basket count.

    The ranks sum to 1, with a total error of at most ``tolerance``.
    """
    # Single-product counts become zero-weight self-loops so that isolated products are retained.
    edges = materialize(count_product_pairs(sales)).selectExpr(
        "stack(2, product_a, product_b, product_b, product_a) AS (unknown, partner)",
        "if(product_a = product_b, 0, basket_count) AS weight",
    )
    products, metrics = materialize_with_metrics(
        edges.groupBy("unknown").agg(
            expr("count_if(weight > 0) AS partner_count"),
            expr("double(greatest(sum(weight), 1)) AS strength"),
        ),
        products=count("*"),
        unlinked=expr("count_if(partner_count = 0)"),
    )
    # Isolated products are reached only by teleportation, so the teleport term has a closed form.
    teleport = (1 - damping) / (
        max(metrics["products"], 1) - damping * metrics["unlinked"]
    )
    off_diagonal = edges.filter("weight > 0").withColumn(
        "weight", -damping * col("weight")
    )
    scaled_ranks = solve(
        off_diagonal.union(products.select("unknown", "unknown", "strength")),
        products.select("unknown", "strength", lit(teleport)),
        lambda progress: progress.residual / (1 - damping) <= tolerance,
    )
    return products.join(scaled_ranks, "unknown").selectExpr(
        "unknown AS product_name", "partner_count", "solution * strength AS centrality"
    )
