"""Distributed conjugate gradient solver for sparse symmetric linear systems.

Uses the Chronopoulos and Gear (1989) variant with a Jacobi (diagonal) preconditioner. Each
iteration runs one distributed matrix-vector product and collects only three sums to the driver.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tillroll.scaling.scratch import materialize_with_metrics

# Below this fraction of its initial value, the squared residual norm is rounding noise.
_NOISE_FLOOR = 1e-28


@dataclass(frozen=True)
class SolverProgress:
    """The residual's L1 norm and the decrease in x'Ax - 2b'x from each iteration so far."""

    residual: float
    gains: Sequence[float]


def solve(
    matrix: DataFrame, rhs: DataFrame, should_stop: Callable[[SolverProgress], bool]
) -> DataFrame:
    """Solve ``matrix`` * x = ``rhs`` and return the ``solution`` for each ``unknown``.

    ``matrix`` holds the sparse entries (unknown, partner, weight) of both triangles of a positive
    semi-definite matrix. ``rhs`` holds rows of (unknown, positive diagonal entry, right-hand side).
    """
    num_partitions = matrix.sparkSession.sparkContext.defaultParallelism
    entries = matrix.toDF("unknown", "partner", "weight").repartition(
        num_partitions, "partner"
    )
    entries = entries.sortWithinPartitions("partner").persist()
    vectors = rhs.toDF("unknown", "diagonal", "residual").withColumns(
        {name: lit(0.0) for name in ("solution", "direction", "image")}
    )
    try:
        sq_norms, gains, alpha = [], [], 1.0
        while True:
            vectors, metrics = materialize_with_metrics(
                _with_matvec_product(entries, vectors),
                size=expr("sum(residual * residual / diagonal)"),
                curvature=expr("sum(product * residual / diagonal)"),
                residual=expr("sum(abs(residual))"),
            )
            sq_norms.append(metrics["size"] or 0)
            if sq_norms[-1] <= _NOISE_FLOOR * sq_norms[0] or should_stop(
                SolverProgress(metrics["residual"], gains)
            ):
                break
            beta = sq_norms[-1] / sq_norms[-2] if gains else 0.0
            curvature = metrics["curvature"] - beta * sq_norms[-1] / alpha
            if curvature <= 0:
                break
            alpha = sq_norms[-1] / curvature
            gains.append(alpha * sq_norms[-1])
            vectors = _update_vectors(vectors, beta, alpha)
        return vectors.select("unknown", "solution")
    finally:
        entries.unpersist()


def _with_matvec_product(entries: DataFrame, vectors: DataFrame) -> DataFrame:
    """Add a ``product`` column holding the matrix times the preconditioned residual."""
    preconditioned = vectors.selectExpr(
        "unknown AS partner", "residual / diagonal AS scaled"
    )
    terms = entries.join(preconditioned, "partner").selectExpr(
        "unknown", "weight * scaled AS product"
    )
    unioned = vectors.unionByName(terms, allowMissingColumns=True)
    return unioned.groupBy("unknown").agg(
        *(F.sum(name).alias(name) for name in unioned.columns[1:])
    )


def _update_vectors(vectors: DataFrame, beta: float, alpha: float) -> DataFrame:
    direction = col("residual") / col("diagonal") + beta * col("direction")
    direction_matvec = col("product") + beta * col("image")
    return vectors.select(
        "unknown",
        "diagonal",
        (col("residual") - alpha * direction_matvec).alias("residual"),
        (col("solution") + alpha * direction).alias("solution"),
        direction.alias("direction"),
        direction_matvec.alias("image"),
    )
