"""Connected components using alternating large-star and small-star contractions.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). In practice it
converges in a logarithmic number of iterations, even for long chains, and the number of edges
never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillroll.scaling.joins import Lookup, join_lookup
from tillroll.scaling.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edge list (``a``, ``b``) to the minimum of its ``component``."""
    edges = materialize(_canonicalize_edges(edges.select("a", "b")))
    while True:
        adjacency = edges.selectExpr(
            "stack(2, high, low, low, high) AS (node, neighbour)"
        )
        nodes = Lookup.of(
            adjacency.groupBy("node").agg(
                expr("least(node, min(neighbour)) AS component"),
                expr("min(neighbour) < node AND count(*) > 1 AS unsettled"),
            )
        )
        if nodes.rows.filter("unsettled").isEmpty():
            return nodes.rows.select("node", "component")
        large_star = join_lookup(adjacency.filter("neighbour > node"), nodes, ["node"])
        edges = materialize(
            _small_star(
                _canonicalize_edges(large_star.select("neighbour", "component"))
            )
        )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges as (``high``, ``low``), dropping self-loops and duplicates."""
    return (
        edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    new_edges = edges.join(min_neighbours, "high").selectExpr(
        "if(low = least, high, low)", "least"
    )
    return _canonicalize_edges(new_edges)
