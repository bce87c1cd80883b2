"""Groups near-duplicate documents by the Jaccard similarity of their word shingles.

Documents with identical shingle sets form one graph node. Nodes whose MinHash signatures match in a
band share an LSH bucket. Candidate pairs are never materialized: nodes are compared in tiles of
bounded size, first by signature and then by full shingle set, and only edges that merge two groups
are emitted. Groups are the connected components, found by alternating large-star and small-star.

The first pass assigns each node to up to two tiles, which connects most groups of any size at
linear cost. The second pass resolves buckets that still span several groups, so no edge is missed.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tillroll.llm.batches import batch_column, group_boundaries, map_groups
from tillroll.llm.corpus import (
    NULL_ID_SENTINEL,
    document_key,
    join_texts,
    keyed_rows,
    text_or_empty,
)
from tillroll.llm.minhash import MinHash, spanning_links
from tillroll.scaling.components import connected_components
from tillroll.scaling.joins import Lookup, join_lookup
from tillroll.scaling.ordering import first_per_group, top_per_group
from tillroll.scaling.scratch import materialize

# Block size in short documents. Each _SHINGLES_PER_DOCUMENT shingles count as one extra document.
BLOCK_DOCUMENTS = 400
_SHINGLES_PER_DOCUMENT = 1000


def near_duplicate_groups(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    block_size: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return each document's ``n_shingles``, ``component_id`` (its group's min id) and ``kept``.

    Texts are split on ASCII whitespace, with A to Z lowercased. A text shorter than one shingle
    becomes a single shingle. Null texts and texts without words match nothing. Rows are matched
    on text only, never on a shared id. Null ids are ignored, so a group with only null ids has a
    null ``component_id``. ``kept`` is true if ``doc_id`` equals ``component_id`` or both are
    null. ``block_size`` controls the tile size and does not affect the result.
    """
    min_id = when(col("leader.id") != NULL_ID_SENTINEL, col("leader.id")).otherwise(
        col("doc_id")
    )
    return _with_representatives(documents, minhash, block_size).select(
        "doc_id",
        "n_shingles",
        min_id.alias("component_id"),
        min_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    block_size: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Keep exactly one row, unchanged, from each group found by `near_duplicate_groups`.

    The row with the smallest id is kept, with ties broken by text hash and then row hash. Rows
    without words are deduplicated only if both their id and text are identical.
    """
    duplicate_keys = Lookup.of(
        _with_representatives(documents, minhash, block_size)
        .groupBy("key", expr("key = leader AS leads"))
        .count()
        .filter("count > 1 OR NOT leads")
        .drop("count")
    )
    rows = keyed_rows(documents)
    tied_keys = duplicate_keys.rows.filter("leads")
    unique_rows = join_lookup(rows, duplicate_keys, ["key"], "anti")
    if tied_keys.isEmpty():
        return unique_rows.select("row.*")
    tied_rows = join_lookup(rows, tied_keys, ["key"], "semi")
    deduplicated = first_per_group(
        tied_rows, ["key"], [xxhash64(col("row").cast("string"))]
    )
    return unique_rows.union(deduplicated).select("row.*")


def _with_representatives(
    documents: DataFrame, minhash: MinHash, block_size: int
) -> DataFrame:
    """Return each row's ``doc_id``, ``key``, ``n_shingles`` and ``leader`` (min key in group)."""
    texts = documents.select("doc_id", document_key(), text_or_empty())
    sketch = batch_column(
        minhash.sketches,
        "struct<n_shingles: bigint, set_hash: binary, buckets: array<bigint>>",
        "text",
    )
    with_sketch = texts.select("doc_id", "key", sketch.alias("sketch"))
    sketches = materialize(with_sketch.select("doc_id", "key", "sketch.*"))
    nodes = materialize(
        first_per_group(
            sketches.filter("n_shingles > 0").drop("doc_id"), ["set_hash"], ["key"]
        ).withColumn("node", monotonically_increasing_id())
    )
    members = _bucket_members(nodes)
    candidates = nodes.join(members.select("node").distinct(), "node", "semi")
    shingle_set = batch_column(
        minhash.full_sets, "struct<signature: binary, shingles: array<bigint>>", "text"
    )
    shingle_sets = materialize(
        join_texts(texts.drop("doc_id"), candidates.select("key", "node", "n_shingles"))
        .select("node", "n_shingles", shingle_set.alias("set"))
        .select("node", "n_shingles", "set.*")
    )

    components = connected_components(
        _find_edges(_initial_tiles(members, block_size), shingle_sets, minhash)
    )
    pools = _prune_candidates(
        _unresolved_pools(members, components), shingle_sets, minhash
    )
    new_edges = materialize(
        _find_edges(_remaining_tiles(pools, block_size), shingle_sets, minhash)
    )
    if not new_edges.isEmpty():
        components = connected_components(new_edges.union(components))

    labelled = materialize(
        nodes.select("node", "set_hash", "key").join(components, "node", "left")
    )
    min_keys = (
        labelled.dropna(subset="component")
        .groupBy("component")
        .agg(F.min("key").alias("least"))
    )
    representatives = materialize(
        labelled.join(materialize(min_keys), "component")
        .select("set_hash", "least")
        .union(labelled.filter("component IS NULL").select("set_hash", "key"))
    )
    joined = sketches.drop("buckets").join(representatives, "set_hash", "left")
    return joined.select(
        "doc_id", "key", "n_shingles", coalesce("least", "key").alias("leader")
    )


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Return each ``node`` of every multi-node ``bucket``, with the bucket's size and weight."""
    entries = nodes.select("node", "n_shingles", explode("buckets").alias("bucket"))
    sizes = entries.groupBy("bucket").agg(
        count("*").alias("size"), _total_weight().alias("weight")
    )
    # Here and below, materialize both sides of the join so that Spark can split skewed keys.
    return materialize(entries.join(materialize(sizes.filter("size > 1")), "bucket"))


def _initial_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Assign each node to a block in each of its two largest buckets, hashed independently."""
    top_buckets = top_per_group(members, ["node"], [desc("size"), "bucket"], 2, "rank")
    block_id = pmod(
        xxhash64("bucket", "node"), _block_count(col("size"), col("weight"), block_size)
    )
    tile = xxhash64("bucket", block_id).alias("tile")
    return top_buckets.select(tile, "node", col("node").alias("component"))


def _unresolved_pools(members: DataFrame, components: DataFrame) -> DataFrame:
    """Pool the nodes of multi-component buckets by each bucket's largest component.

    Buckets from different bands overlap heavily, so pooling avoids repeated comparisons.
    """
    labelled = materialize(
        members.select("bucket", "node")
        .join(components, "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    unresolved = materialize(
        labelled.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            expr("count(*) AS kinds"),
            expr("max(struct(count, component)).component AS pool"),
        )
        .filter("kinds > 1")
    )
    return materialize(
        labelled.join(unresolved, "bucket").drop("bucket", "kinds").distinct()
    )


def _prune_candidates(
    pools: DataFrame, shingle_sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Remove nodes that cannot have an edge to another component from the pools.

    Such an edge requires at least ``percent`` of a node's shingles to occur outside its component.
    Counting them takes linear time and eliminates the large buckets caused by shared boilerplate.
    """
    unresolved_nodes = Lookup.of(pools.select("node", "component").distinct())
    node_shingles = shingle_sets.join(unresolved_nodes.hinted(), "node").select(
        "node", "component", "n_shingles", explode("shingles").alias("shingle")
    )
    shingle_flags = node_shingles.groupBy("shingle").agg(
        expr("min(component) < max(component) AS is_shared")
    )
    candidates = (
        node_shingles.join(
            materialize(shingle_flags.filter("is_shared")), "shingle", "semi"
        )
        .groupBy("node", "n_shingles")
        .count()
        .filter(100 * col("count") >= minhash.percent * col("n_shingles"))
    )
    return materialize(pools.join(candidates.drop("count"), "node"))


def _remaining_tiles(pools: DataFrame, block_size: int) -> DataFrame:
    """Build two-block tiles that compare each outer node with every other node in its pool.

    Outer nodes are those outside the pool's main component, and take the lowest block ids. Inner
    nodes are already connected, so their blocks are not paired with each other.
    """
    is_outer = col("component") != col("pool")
    block_counts = pools.groupBy("pool").agg(
        _block_count(count_if(is_outer), _total_weight(is_outer), block_size).alias(
            "outer"
        ),
        _block_count(count_if(~is_outer), _total_weight(~is_outer), block_size).alias(
            "inner"
        ),
    )
    n_outer = col("outer")
    n_inner = col("inner")
    node_hash = xxhash64("node")
    block_id = when(is_outer, pmod(node_hash, n_outer)).otherwise(
        n_outer + pmod(node_hash, n_inner)
    )
    paired_blocks = sequence(
        lit(0), when(is_outer, n_outer + n_inner).otherwise(n_outer) - 1
    )
    tile = xxhash64("pool", least(block_id, "other"), greatest(block_id, "other"))
    return (
        pools.join(materialize(block_counts), "pool")
        .withColumn("other", explode(array_remove(paired_blocks, block_id)))
        .select(tile.alias("tile"), "node", "component")
    )


def _find_edges(
    tiles: DataFrame, shingle_sets: DataFrame, minhash: MinHash
) -> DataFrame:
    joined = tiles.join(shingle_sets, "node").select(
        "tile", "component", "signature", "shingles"
    )
    return map_groups(
        joined, "tile", partial(_compare_tiles, minhash), "a bigint, b bigint"
    )


def _total_weight(condition: Column | None = None) -> Column:
    weight = 1 + col("n_shingles") / _SHINGLES_PER_DOCUMENT
    return F.sum(floor(weight if condition is None else when(condition, weight)))


def _block_count(n_nodes: Column, weight: Column, block_size: int) -> Column:
    return greatest(lit(1), least(n_nodes, ceil(weight / block_size)))


def _compare_tiles(minhash: MinHash, tiles: pa.RecordBatch) -> pa.RecordBatch:
    min_matches = minhash.least_agreement()
    edges = [
        edge
        for start, end in pairwise(group_boundaries(tiles["tile"].to_numpy()).tolist())
        for edge in spanning_links(tiles[start:end], minhash.percent, min_matches)
    ]
    a, b = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.record_batch({"a": a, "b": b})
