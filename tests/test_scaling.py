"""Test that skew-resistant operations match naive implementations and distribute hot keys."""

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit, repeat, spark_partition_id

from tests.support import CLUSTER_LIKE_CONF, assert_rows_equal
from tillroll.scaling.components import connected_components
from tillroll.scaling.joins import BROADCAST_LIMIT_SETTING, Lookup, join_lookup
from tillroll.scaling.ordering import exact_quantiles, with_slices


def largest_task_share(df) -> float:
    partition_sizes = [
        count for _, count in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def lopsided(spark):
    return spark.range(0, 6000, 1, 24).selectExpr("id", "if(id % 10 < 9, 0, id) AS key")


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, settings, lopsided, how):
    settings(CLUSTER_LIKE_CONF)
    lookup_df = spark.range(3000).selectExpr("id DIV 2 AS key", "string(id) AS label")
    assert_rows_equal(
        join_lookup(lopsided, lookup_df, ["key"], how),
        lopsided.join(lookup_df, "key", how),
    )


def test_hot_join_key_is_distributed_across_partitions(spark, settings, lopsided):
    settings(CLUSTER_LIKE_CONF)
    joined_df = join_lookup(lopsided, spark.range(6000).toDF("key"), ["key"])
    assert largest_task_share(joined_df) < 0.5


def test_broadcast_threshold_applies_to_lookup_data_size(spark, settings):
    settings({BROADCAST_LIMIT_SETTING: "10000"})
    assert Lookup.of(spark.range(100)).is_small
    assert not Lookup.of(
        spark.range(2).select(repeat(lit("x"), 9000).alias("text"))
    ).is_small


@pytest.mark.parametrize("wanted", [[], [7], [3, 5, 900, 901, 2**62]])
def test_covering_ranges_match_all_lookup_values_with_few_false_positives(
    spark, wanted
):
    values_df = spark.createDataFrame(
        [*range(0, 2**62, 2**55), *range(1, 1000), 2**62], "long"
    )
    lookup = Lookup.of(values_df.filter(col("value").isin(wanted)))
    matched = {
        value
        for (value,) in values_df.filter(lookup.covering_ranges("value")).collect()
    }
    assert set(wanted) <= matched <= {*range(3, 902), 2**62}


def test_slices_preserve_sort_order_and_split_hot_keys(settings, lopsided):
    settings(CLUSTER_LIKE_CONF)
    rows = sorted(
        (row.slice, row.key) for row in with_slices(lopsided, ["key"]).collect()
    )
    assert [key for _, key in rows] == sorted(key for _, key in rows)
    assert len({slice_id for slice_id, key in rows if key == 0}) >= 4


def test_exact_quantiles_match_sort_based_reference(spark, settings):
    settings(CLUSTER_LIKE_CONF)
    rng = random.Random(3)
    groups = {
        "wide": [
            rng.randint(-(10**power), 10**power)
            for power in range(18)
            for _ in range(20)
        ],
        "tied": [rng.choice([0, 0, 1, 1000]) for _ in range(100)],
        "close": [10**15 + offset for offset in range(20)],
        "single": [-7],
    }
    quantiles = {"low": Fraction(1, 4), "high": Fraction(95, 100), "top": Fraction(1)}
    rows = [(name, value) for name, values in groups.items() for value in values]
    expected = [
        (
            name,
            *(
                sorted(values)[math.ceil(q * len(values)) - 1]
                for q in quantiles.values()
            ),
        )
        for name, values in groups.items()
    ]
    values_df = spark.createDataFrame(rows, "name string, value long")
    assert_rows_equal(
        exact_quantiles(values_df, ["name"], "value", quantiles), expected
    )


def test_connected_components_on_long_chain_star_and_ring(spark):
    nodes = random.Random(4).sample(range(10_000), 500)
    chain = nodes[:300]
    star = nodes[300:490]
    ring = nodes[490:]
    edges = [*zip(chain, chain[1:]), *((max(star), leaf) for leaf in star)]
    edges += [*zip(ring, ring[1:] + ring[:1])] * 2
    expected = [
        (node, min(component))
        for component in (chain, star, ring)
        for node in component
    ]
    assert_rows_equal(
        connected_components(spark.createDataFrame(edges, "a long, b long")), expected
    )
