"""Recommends products that a customer has not bought, based on their purchase history.

For each product, a ridge regression over all customers predicts its purchase from purchases of the
other products (Steck, "Embarrassingly Shallow Autoencoders for Sparse Data", 2019). All weights
come from the inverse of the Gram matrix, which counts the buyers of each product pair. It is built,
inverted and applied in tiles on the executors, so the fit is the same for any catalog size.
"""

from collections.abc import Iterator
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_list,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
)

from tillroll.models.arrays import split_batches, multi_hot_encode
from tillroll.models.features import collect_customer_products, filter_sales_before
from tillroll.models.tiles import (
    TILE_SCHEMA,
    explode_range,
    invert_matrix,
    tile_to_rows,
)
from tillroll.operators.products.shelves import ProductBuckets
from tillroll.scaling.joins import Lookup, join_lookup
from tillroll.scaling.ordering import top_per_group
from tillroll.scaling.scratch import materialize, materialize_with_metrics

_BLOCK_ROWS = 2048
_CUSTOMERS_PER_TASK = 8192
_WEIGHTS_PER_TASK = 1 << 23

# No real product has an empty name. Added to every customer as an intercept to capture popularity.
_INTERCEPT_KEY = ""


def recommend_products(
    sales: DataFrame,
    cutoff: date,
    count: int = 10,
    *,
    reg_param: float = 0.3,
    predictors: int = 1024,
    shelf_size: int = 4096,
) -> DataFrame:
    """Return each customer's top ``count`` unpurchased products, using sales before ``cutoff``.

    ``reg_param`` is the L2 penalty per customer, so it need not change as the data grows.
    ``predictors`` is the tile width and ``shelf_size`` is the approximate number of products
    scored per task; neither affects the fit.
    """
    customer_products, metrics = materialize_with_metrics(
        collect_customer_products(filter_sales_before(sales, cutoff)),
        customers=F.count("*"),
    )
    with_intercept = explode(array_append("products", _INTERCEPT_KEY)).alias(
        "product_name"
    )
    purchases = customer_products.select("customer_name", with_intercept)
    index = row_number().over(Window.orderBy("product_name")) - 1
    products = Lookup.of(
        purchases.select("product_name").distinct().withColumn("number", index)
    )
    customers = materialize(
        join_lookup(purchases, products, ["product_name"])
        .groupBy("customer_name")
        .agg(collect_list("number").alias("numbers"))
    )
    num_products = max(products.rows.count(), 1)
    num_blocks = metrics["customers"] // _CUSTOMERS_PER_TASK + 1
    customers = customers.withColumn("block", pmod(F.hash("customer_name"), num_blocks))
    penalty = reg_param * max(metrics["customers"], 1)
    gram_inverse = invert_matrix(
        _build_gram_matrix(customers, num_products, predictors, penalty),
        -(-num_products // predictors),
    )
    weights = (
        gram_inverse.withColumn("number", col("down") * predictors + col("line"))
        .join(products.hinted(), "number")
        .filter(col("product_name") != _INTERCEPT_KEY)
        .withColumn("block", explode_range(num_blocks))
    )
    buckets = ProductBuckets.holding(
        num_products, min(shelf_size, _WEIGHTS_PER_TASK // num_products + 1)
    )
    candidates = _top_products_per_bucket(customers, weights, buckets, count)
    sort_order = [desc("score"), "product_name"]
    ranked = top_per_group(
        candidates, ["customer_name"], sort_order, count, "pick_rank"
    )
    return ranked.select("customer_name", "pick_rank", "product_name", "score")


def _build_gram_matrix(
    customers: DataFrame, num_products: int, tile_size: int, penalty: float
) -> DataFrame:
    """Build the tiled matrix of buyer counts per product pair, adding ``penalty`` to its diagonal."""
    spark = customers.sparkSession

    def count_cooccurrences(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        axes = [
            pa.array(
                range(num_products)[i.as_py() * tile_size :][:tile_size], pa.int32()
            )
            for i in key[:2]
        ]
        tile = np.zeros([len(axis) for axis in axes])
        for block in split_batches(batches, _BLOCK_ROWS):
            left, right = (multi_hot_encode(block["numbers"], axis) for axis in axes)
            tile += left.T @ right
        yield from tile_to_rows(key, tile).to_batches()

    tile_indices = expr(
        f"explode(array_distinct(transform(numbers, n -> int(n div {tile_size}))))"
    )
    partial_counts = (
        customers.select("numbers", "block", tile_indices.alias("down"))
        .withColumn("across", tile_indices)
        .withColumn("block", col("block") % spark.sparkContext.defaultParallelism)
        .groupBy("down", "across", "block")
        .applyInArrow(count_cooccurrences, TILE_SCHEMA)
    )
    start = col("across") * tile_size
    col_indices = sequence(start, least(start + tile_size, lit(num_products)) - 1)
    diagonal = transform(
        col_indices, lambda i: (i == col("id")).cast("double") * penalty
    )
    penalties = (
        spark.range(num_products)
        .withColumn("across", explode_range(-(-num_products // tile_size)))
        .withColumn("cells", diagonal)
        .selectExpr(
            f"int(id div {tile_size})", "across", f"int(id % {tile_size})", "cells"
        )
    )
    grouped_rows = partial_counts.union(penalties).groupBy("down", "across", "line")
    sum_expr = (
        "reduce(slice(p, 2, size(p)), p[0], (a, b) -> zip_with(a, b, (x, y) -> x + y))"
    )
    partials_by_row = grouped_rows.agg(collect_list("cells").alias("p"))
    return partials_by_row.withColumn("cells", expr(sum_expr)).drop("p")


def _top_products_per_bucket(
    customers: DataFrame, weights: DataFrame, buckets: ProductBuckets, count: int
) -> DataFrame:
    """Return each customer's top unpurchased products per bucket, cogrouping by block and bucket."""
    fields = {
        "customer_name": pa.string(),
        "product_name": pa.string(),
        "score": pa.float64(),
    }

    def score_batches(
        customer_rows: pa.Table, weight_rows: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        weight_rows = weight_rows.sort_by(
            [("number", "ascending"), ("across", "ascending")]
        )
        product_ids, first_rows = np.unique(
            weight_rows["number"].to_numpy(), return_index=True
        )
        product_names = weight_rows["product_name"].take(first_rows).combine_chunks()
        coefs = (
            np.concatenate(weight_rows["cells"].to_numpy())
            .reshape(len(product_ids), -1)
            .T
        )
        # Dividing a column of the inverse by its negated diagonal entry gives the coefficients
        # for regressing that product on all the others.
        coefs /= -coefs[product_ids, np.arange(len(product_ids))]
        feature_ids = pa.array(range(len(coefs)), pa.int32())
        top_k = min(count, len(product_ids))
        block_rows = min(_BLOCK_ROWS, _WEIGHTS_PER_TASK // len(coefs) + 1)
        for block in split_batches(customer_rows.to_batches(), block_rows):
            purchases = multi_hot_encode(block["numbers"], feature_ids)
            scores = (purchases @ coefs).astype(np.float32)
            scores[purchases[:, product_ids] > 0] = -np.inf
            rows = np.repeat(np.arange(len(block)), top_k)
            columns = np.argpartition(-scores, top_k - 1, axis=1)[:, :top_k].ravel()
            top_scores = scores[rows, columns].astype(float)
            arrays = [
                block["customer_name"].take(rows),
                product_names.take(columns),
                top_scores,
            ]
            yield pa.record_batch(arrays, schema=pa.schema(fields)).filter(
                np.isfinite(top_scores)
            )

    def score_group(customer_rows: pa.Table, weight_rows: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            score_batches(customer_rows, weight_rows) if len(weight_rows) else [],
            pa.schema(fields),
        )

    grouped_customers = customers.withColumn(
        "shelf", explode_range(buckets.count)
    ).groupBy("block", "shelf")
    bucketed_weights = weights.withColumn(
        "shelf", buckets.of("product_name").cast("int")
    )
    schema = "customer_name string, product_name string, score double"
    return grouped_customers.cogroup(
        bucketed_weights.groupBy("block", "shelf")
    ).applyInArrow(score_group, schema)
