"""Approximate nearest-neighbour search over customers, by Jaccard similarity of product sets.

Each pass sorts customers by a MinHash signature, which places similar sets close together, and
finds the exact best matches within each block of adjacent rows. Blocks have a fixed size, so large
groups of identical customers do not cause skew.

The number of passes needed depends on the data. A sample of customers (the panel) is therefore
matched by brute force, and passes are added until the search meets the quality target on it.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr, get, lit, when, xxhash64

from tillroll.models.arrays import split_batches, multi_hot_encode
from tillroll.models.features import collect_customer_products
from tillroll.scaling.ordering import first_per_group
from tillroll.scaling.scratch import materialize, materialize_with_metrics

_MATCH_SCHEMA = "customer_name string, similar_name string, similarity double"
_PANEL_SIZE = 256
_SIGNATURE_LENGTH = 4
_PASSES_PER_JOB = 2
_PRODUCTS_PER_MATRIX = 4096


def find_similar_customers(
    sales: DataFrame,
    min_products: int = 5,
    min_quality: float = 0.9,
    block_size: int = 1024,
    max_passes: int = 64,
) -> DataFrame:
    """Return a match and its exact Jaccard similarity per customer with at least ``min_products``.

    ``min_quality`` is the fraction of the optimal total similarity that the search must reach on
    the panel. Raises ``RuntimeError`` if it is not reached within ``max_passes``.
    """
    customers = materialize(
        collect_customer_products(sales)
        .filter(F.size("products") >= min_products)
        .withColumn("products", expr("transform(products, name -> xxhash64(name))"))
    )
    panel = customers.orderBy(xxhash64("customer_name")).limit(_PANEL_SIZE).toArrow()
    if len(panel) < 2:
        return sales.sparkSession.createDataFrame([], _MATCH_SCHEMA)
    is_in_panel = col("customer_name").isin(panel["customer_name"].to_pylist())
    panel_total = F.sum(when(is_in_panel, col("similarity")))

    match_panel = partial(
        _match_with_panel, panel.combine_chunks().to_batches()[0], block_size
    )
    panel_matches, exact_metrics = materialize_with_metrics(
        _select_best_matches(customers.mapInArrow(match_panel, _MATCH_SCHEMA)),
        total=panel_total,
    )
    matches = panel_matches.limit(0)
    for first_pass in range(0, max_passes, _PASSES_PER_JOB):
        candidates = _run_minhash_passes(customers, first_pass, block_size)
        matches, metrics = materialize_with_metrics(
            _select_best_matches(matches.union(candidates)), total=panel_total
        )
        if (metrics["total"] or 0) >= min_quality * exact_metrics["total"] or len(
            panel
        ) < _PANEL_SIZE:
            break
    else:
        quality = (metrics["total"] or 0) / exact_metrics["total"]
        raise RuntimeError(
            f"look-alikes reach {quality:.0%} of the best; widen the blocks"
        )
    return _select_best_matches(matches.union(panel_matches))


def _select_best_matches(matches: DataFrame) -> DataFrame:
    sort_order = [desc("similarity"), "similar_name"]
    return first_per_group(matches, ["customer_name"], sort_order)


def _run_minhash_passes(
    customers: DataFrame, first_pass: int, block_size: int
) -> DataFrame:
    """Run one job's search passes, using each customer's smallest product hashes as a signature."""
    passes = lit(list(range(first_pass, first_pass + _PASSES_PER_JOB)))
    hashes = expr("sort_array(transform(products, product -> hash(product ^ pass)))")
    signature = {f"least_{i}": get("hashes", i) for i in range(_SIGNATURE_LENGTH)}
    signature["tie_break"] = F.hash("customer_name", "pass")
    return (
        customers.withColumn("pass", explode(passes))
        .withColumn("hashes", hashes)
        .withColumns(signature)
        .drop("hashes")
        .orderBy("pass", *signature)
        .mapInArrow(partial(_match_within_blocks, block_size), _MATCH_SCHEMA)
    )


def _match_within_blocks(
    size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in split_batches(batches, size):
        yield _select_best_match_per_row(block, block, _jaccard_matrix(block, block))


def _match_with_panel(
    panel: pa.RecordBatch, size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Match each block with the panel in both directions, so every customer also gets a match."""
    for block in split_batches(batches, size):
        similarity = _jaccard_matrix(panel, block)
        yield _select_best_match_per_row(panel, block, similarity)
        yield _select_best_match_per_row(block, panel, similarity.T)


def _jaccard_matrix(left: pa.RecordBatch, right: pa.RecordBatch) -> np.ndarray:
    """Compute pairwise Jaccard similarities between two batches, with -1 for self-matches."""
    products = pc.unique(left["products"].flatten())
    intersection = np.zeros((len(left), len(right)))
    for start in range(0, len(products), _PRODUCTS_PER_MATRIX):
        chunk = products[start : start + _PRODUCTS_PER_MATRIX]
        intersection += (
            multi_hot_encode(left["products"], chunk)
            @ multi_hot_encode(right["products"], chunk).T
        )
    left_size, right_size = (
        side["products"].value_lengths().to_numpy() for side in (left, right)
    )
    similarity = intersection / (left_size[:, None] + right_size - intersection)
    names = pa.concat_arrays([left["customer_name"], right["customer_name"]])
    codes = names.dictionary_encode().indices.to_numpy()
    similarity[codes[: len(left), None] == codes[len(left) :]] = -1
    return similarity


def _select_best_match_per_row(
    left: pa.RecordBatch, right: pa.RecordBatch, similarity: np.ndarray
) -> pa.RecordBatch:
    max_similarity = similarity.max(axis=1)
    matches = {
        "customer_name": left["customer_name"],
        "similar_name": right["customer_name"].take(similarity.argmax(axis=1)),
        "similarity": max_similarity,
    }
    return pa.record_batch(matches).filter(max_similarity >= 0)
