"""Frequent itemset mining for product sets of any size.

Single products and pairs are counted in one pass. Itemsets then grow by one product per pass, and
only the frequent itemsets in each basket are extended. Each pass is a count aggregation that can
spill to disk; an FP-tree would hold all baskets of a popular product in a single task's memory.
"""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    concat_ws,
    explode,
    expr,
    lit,
    sort_array,
    split,
    try_divide,
)

from tillroll.functions.baskets import distinct_products
from tillroll.operators.products.pair_counts import count_product_pairs
from tillroll.scaling.joins import Lookup, join_lookup
from tillroll.scaling.scratch import materialize
from tillroll.schema import PRODUCT_SEPARATOR


def frequent_itemsets(
    sales: DataFrame, min_support: Fraction = Fraction(1, 1000), min_baskets: int = 10
) -> DataFrame:
    """Find all itemsets that meet both the ``min_support`` and ``min_baskets`` thresholds."""
    num_baskets = sales.count()
    is_frequent = col("basket_count") >= max(
        min_baskets, math.ceil(min_support * num_baskets)
    )
    # An itemset is stored as its last product plus a prefix string of the others (`stem`).
    frequent = Lookup.of(
        count_product_pairs(sales)
        .filter(is_frequent)
        .selectExpr(
            "nullif(product_a, product_b) AS stem", "product_b AS last", "basket_count"
        )
    )
    levels = [frequent.rows.withColumn("set_size", expr("if(stem IS NULL, 1, 2)"))]
    candidates = _extend_prefixes(
        _to_prefixes(_extend_prefixes(_prepare_baskets(sales, frequent)))
    )
    set_size = 2
    # Apriori property: a frequent itemset of size k + 1 needs k + 1 frequent subsets of size k.
    while len(frequent.rows.take(set_size + 1)) > set_size:
        set_size += 1
        extendable = candidates.filter("place + 1 < size(products)")
        prefixes = _to_prefixes(
            join_lookup(extendable, frequent, ["stem", "last"], "semi")
        )
        candidates = _extend_prefixes(materialize(prefixes))
        counts = candidates.groupBy("stem", "last").agg(
            F.sum("baskets").alias("basket_count")
        )
        frequent = Lookup.of(counts.filter(is_frequent))
        levels.append(frequent.rows.withColumn("set_size", lit(set_size)))
    return reduce(DataFrame.union, levels).select(
        concat_ws(PRODUCT_SEPARATOR, "stem", "last").alias("itemset"),
        "set_size",
        "basket_count",
        try_divide("basket_count", lit(num_baskets)).alias("support"),
    )


def bundle_rules(itemsets: DataFrame, min_confidence: float = 0.2) -> DataFrame:
    """Generate association rules with a single-product consequent from frequent itemsets.

    Each itemset yields one rule per product. ``confidence`` is the share of baskets with the
    antecedent that also contain the consequent; ``lift`` divides that by the consequent's support.
    """
    products = split("itemset", PRODUCT_SEPARATOR)
    antecedent = array_join(
        array_remove(products, col("then_product")), PRODUCT_SEPARATOR
    )
    lhs = itemsets.selectExpr("itemset AS if_products", "basket_count AS given_count")
    rhs = itemsets.filter("set_size = 1").selectExpr(
        "itemset AS then_product", "support AS usual"
    )
    return (
        itemsets.filter("set_size > 1")
        .withColumn("then_product", explode(products))
        .withColumn("if_products", antecedent)
        .join(lhs, "if_products")
        .join(rhs, "then_product")
        .selectExpr(
            "if_products",
            "then_product",
            "basket_count",
            "basket_count / given_count AS confidence",
            "basket_count / given_count / usual AS lift",
        )
        .filter(col("confidence") >= min_confidence)
    )


def _prepare_baskets(sales: DataFrame, pairs: Lookup) -> DataFrame:
    """Return distinct sorted ``products`` arrays with their ``baskets`` count and a null prefix.

    Processing cost grows much faster than basket size, so products that cannot be in a larger
    frequent itemset are pruned and identical baskets are then merged.
    """
    eligible_sales = sales.filter(col("product").like(PRODUCT_SEPARATOR.join("%%%")))
    products = sort_array(_prune_products(distinct_products(), pairs))
    basket_counts = eligible_sales.groupBy(products.alias("products")).count()
    return basket_counts.selectExpr(
        "string(NULL) AS stem", "products", "count AS baskets"
    )


def _prune_products(products: Column, pairs: Lookup) -> Column:
    """Keep products found in at least two frequent pairs, as any larger frequent itemset requires.

    This is only an optimization, so it is skipped when there are too many pairs to broadcast.
    """
    if not pairs.is_small:
        return products
    pair_items = pairs.rows.dropna(subset="stem").selectExpr(
        "explode(array(stem, last)) AS name"
    )
    names = [
        row.name
        for row in pair_items.groupBy("name").count().filter("count > 1").collect()
    ]
    return F.filter(products, lambda name: name.isin(names))


def _extend_prefixes(prefixes: DataFrame) -> DataFrame:
    """Generate candidates by extending each prefix with each remaining product in its basket."""
    return prefixes.selectExpr("*", "posexplode(products) AS (place, last)")


def _to_prefixes(itemsets: DataFrame) -> DataFrame:
    """Convert each itemset to a prefix, keeping the basket's products that sort after it."""
    return itemsets.select(
        concat_ws(PRODUCT_SEPARATOR, "stem", "last").alias("stem"),
        expr("slice(products, place + 2, size(products)) AS products"),
        "baskets",
    )
