"""Groups customer name variants that differ by case, whitespace, Unicode form or typos."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from tillroll.functions.measures import count_and_exact_revenue
from tillroll.functions.text import normalize_text
from tillroll.scaling.components import connected_components
from tillroll.scaling.joins import Lookup, join_lookup
from tillroll.scaling.scratch import materialize
from tillroll.scaling.tasks import target_partition_count

# Shorter names that differ in one character are too often different people.
MIN_FUZZY_MATCH_LENGTH = 8


def group_similar_names(
    sales: DataFrame, min_fuzzy_length: int = MIN_FUZZY_MATCH_LENGTH
) -> DataFrame:
    """Return each name with its group's most frequent name, name count, sale count and revenue.

    Two names match if their normalized forms are equal, or if both forms have at least
    ``min_fuzzy_length`` characters and an edit distance of 1. Groups are the connected components
    of the match graph.
    """
    names = materialize(
        sales.groupBy("customer_name")
        .agg(*count_and_exact_revenue())
        .withColumn("form", normalize_text("customer_name"))
        .withColumn("node", monotonically_increasing_id())
    )
    components = connected_components(_build_name_edges(names, min_fuzzy_length))
    members = names.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    groups = members.groupBy("component").agg(
        expr(
            "min_by(customer_name, (-total_transactions, customer_name)) AS canonical_name"
        ),
        count("*").alias("group_names"),
        F.sum("total_transactions").alias("group_transactions"),
        F.sum("total_revenue").cast("double").alias("group_revenue"),
    )
    name_components = members.select("customer_name", "component")
    return join_lookup(name_components, groups, ["component"]).drop("component")


def _build_name_edges(names: DataFrame, min_fuzzy_length: int) -> DataFrame:
    """Build enough edges to connect each group of matching names, without pairwise comparison.

    The blocking keys of a normalized form are the form itself and all its single-character
    deletions. Forms that share a key and a deletion position differ only at that position, and
    each is one edit away from a form equal to the key. Matching forms are linked to one
    representative. Keys are hashed to 128 bits, so a long name costs a few bytes per character.
    """
    forms = Lookup.of(names.groupBy("form").agg(F.min("node").alias("hub")))
    exact_edges = join_lookup(names, forms, ["form"]).select("node", "hub")
    blocking_key = expr("if(dropped = 0, form, overlay(form, '', dropped, 1))")
    hash_columns = {
        f"digest_{salt}": xxhash64(lit(salt), blocking_key) for salt in range(2)
    }
    block_window = Window.partitionBy(*hash_columns).orderBy("dropped")
    full_form_node = F.min(expr("if(dropped = 0, node, NULL)")).over(block_window)
    same_position_node = F.min("node").over(block_window.rangeBetween(0, 0))
    fuzzy_edges = (
        forms.rows.filter(length("form") >= min_fuzzy_length)
        .repartition(target_partition_count(names.sparkSession), "hub")
        .selectExpr(
            "hub AS node", "form", "explode(sequence(0, length(form))) AS dropped"
        )
        .withColumns(hash_columns)
        .select("node", coalesce(full_form_node, same_position_node))
    )
    return exact_edges.union(fuzzy_edges).toDF("a", "b")
