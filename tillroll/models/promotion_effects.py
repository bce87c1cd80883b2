"""Estimates each promotion's lift per sale, controlling for shopper and day fixed effects.

Promoted and non-promoted (control) sales differ by customer and day, so a difference in means is
confounded. Control sales are fitted as a shopper's baseline ticket plus a day effect, where a
shopper is a customer within one category. The fit imputes each promoted sale's counterfactual total
without the promotion (Borusyak, Jaravel and Spiess, "Revisiting Event-Study Designs", 2024). The
difference is causal to the extent that, conditional on shopper and day, promotion use is
independent of the counterfactual spend.

Shoppers and promotions are used only as grouping keys, so their cardinality is not limited. The
only vector that is collected and broadcast has one value per calendar day.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    greatest,
    grouping_id,
    lit,
    sqrt,
    to_date,
    when,
)

from tillroll.functions.measures import is_promoted, revenue
from tillroll.scaling.joins import join_lookup
from tillroll.scaling.scratch import materialize

_CUSTOMER_KEYS = ["customer_name", "customer_category"]

# Stop when an iteration would cut the squared error by at most this fraction of a squared ticket.
_TOLERANCE = 1e-5

# Half the width of a 95% confidence interval, in standard errors.
_Z_CRITICAL_95 = 1.96


def estimate_promotion_effects(sales: DataFrame) -> DataFrame:
    """Return each promotion's naive difference in mean ticket, adjusted effect and total lift.

    The effect is estimated on the ``compared_transactions``: those whose shopper and day also have
    control sales. It is null if there are none, as when a promotion's users never buy without one.
    Standard errors are clustered by customer and by day, and null if either has only one cluster.
    """
    sales_agg = materialize(
        sales.groupBy(*_CUSTOMER_KEYS, to_date("txn_ts").alias("day"), "promotion").agg(
            count("*").alias("sales"), revenue().alias("revenue")
        )
    )
    control = sales_agg.filter(~is_promoted())
    promoted = sales_agg.filter(is_promoted())
    mean = F.sum("revenue") / F.sum("sales")
    return (
        promoted.groupBy("promotion")
        .agg(F.sum("sales").alias("promo_transactions"), mean.alias("naive_difference"))
        .withColumn(
            "naive_difference", col("naive_difference") - control.agg(mean).scalar()
        )
        .join(_estimate_mean_lifts(_with_lift(promoted, control)), "promotion", "left")
        .fillna(0, ["compared_transactions"])
        .selectExpr(
            "*",
            f"effect_per_sale - {_Z_CRITICAL_95} * standard_error AS effect_low",
            f"effect_per_sale + {_Z_CRITICAL_95} * standard_error AS effect_high",
            "effect_per_sale * promo_transactions AS extra_revenue",
        )
    )


def _with_lift(promoted: DataFrame, control: DataFrame) -> DataFrame:
    """Return the comparable promoted rows with ``lift``: actual minus counterfactual revenue."""
    day_effects = _estimate_day_effects(control)
    baselines = (
        control.join(day_effects, "day")
        .groupBy(*_CUSTOMER_KEYS)
        .agg(expr("sum(revenue - sales * day_effect) / sum(sales) AS usual_ticket"))
    )
    lift = expr("revenue - sales * (usual_ticket + day_effect)")
    return join_lookup(
        promoted.join(day_effects, "day"), baselines, _CUSTOMER_KEYS
    ).withColumn("lift", lift)


def _estimate_mean_lifts(lifts: DataFrame) -> DataFrame:
    """Estimate each promotion's mean lift with two-way clustered errors (Cameron et al., 2011)."""
    clusterings = [["customer_name"], ["day"], ["customer_name", "day"]]
    clusters = lifts.groupingSets(
        [["promotion", *columns] for columns in clusterings],
        "promotion",
        "customer_name",
        "day",
    ).agg(
        grouping_id().alias("clustering"),
        F.sum("sales").cast("double").alias("n"),
        F.sum("lift").alias("lift"),
    )
    clustering_stats = clusters.groupBy("promotion", "clustering").agg(
        expr("count(*) AS clusters"),
        expr("sum(n) AS compared"),
        expr("sum(lift) / sum(n) AS effect"),
        expr("sum(lift * lift) AS lifts"),
        expr("sum(lift * n) AS mixed"),
        expr("sum(n * n) AS sizes"),
    )
    variance = expr(
        "(lifts - 2 * effect * mixed + effect * effect * sizes) / pow(compared, 2)"
    )
    # Grouping ID 0 is the (customer, day) intersection, which the other two double-count.
    two_way_variance = F.sum(
        when(col("clustering") == 0, -variance).otherwise(variance)
    )
    standard_error = sqrt(greatest(two_way_variance, F.max(variance), lit(0.0)))
    return clustering_stats.groupBy("promotion").agg(
        F.max("compared").cast("bigint").alias("compared_transactions"),
        F.max("effect").alias("effect_per_sale"),
        when(F.min("clusters") > 1, standard_error).alias("standard_error"),
    )


def _estimate_day_effects(control: DataFrame) -> DataFrame:
    """Fit each least-squares ``day_effect`` by conjugate gradients, demeaning within shoppers.

    Rows are repartitioned by shopper once, so each iteration shuffles only its daily sums.
    """
    spark = control.sparkSession
    partitioned = (
        control.repartition(*_CUSTOMER_KEYS)
        .sortWithinPartitions(*_CUSTOMER_KEYS)
        .persist()
    )
    try:
        (mean_squared_ticket,) = partitioned.agg(
            expr("avg(pow(revenue / sales, 2))")
        ).first()
        days, sale_counts, residual = _sum_demeaned_by_day(partitioned, col("revenue"))

        def broadcast_by_day(values: np.ndarray) -> DataFrame:
            return broadcast(
                spark.createDataFrame(pa.table({"day": days, "day_effect": values}))
            )

        effects, direction, norm_sq = np.zeros(len(days)), np.zeros(len(days)), np.inf
        while True:
            prev_norm_sq, norm_sq = norm_sq, residual @ (residual / sale_counts)
            if norm_sq <= _TOLERANCE * (mean_squared_ticket or 0):
                return broadcast_by_day(effects)
            direction = residual / sale_counts + norm_sq / prev_norm_sq * direction
            with_direction = partitioned.join(broadcast_by_day(direction), "day")
            *_, matvec = _sum_demeaned_by_day(
                with_direction, expr("sales * day_effect")
            )
            step = norm_sq / (direction @ matvec)
            effects, residual = effects + step * direction, residual - step * matvec
    finally:
        partitioned.unpersist()


def _sum_demeaned_by_day(
    control: DataFrame, amount: Column
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the sorted days, their sale counts and their sums of shopper-demeaned ``amount``."""
    # A shopper has at most one control row per day, regardless of their number of sales.
    shopper_window = Window.partitionBy(*_CUSTOMER_KEYS)
    mean = F.sum(amount).over(shopper_window) / F.sum("sales").over(shopper_window)
    demeaned = control.select(
        "day", "sales", (amount - col("sales") * mean).alias("rest")
    )
    totals = demeaned.groupBy("day").sum("sales", "rest").toArrow().sort_by("day")
    days, sale_counts, demeaned_sums = totals.columns
    return days.combine_chunks(), sale_counts.to_numpy(), demeaned_sums.to_numpy()
