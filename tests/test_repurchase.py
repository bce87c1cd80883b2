"""Test that repurchase metrics are unaffected by customer skew and task sizes stay bounded."""

import re

import pytest
from pyspark.sql.functions import lit

from tests.support import CLUSTER_LIKE_CONF, assert_rows_equal, make_df, sale
from tillroll.operators.products import demand
from tillroll.operators.products.demand import product_repurchase


def generate_sales(
    spark, num_rows: int, customer_expr: str = "string(id)", products: int = 1
):
    return spark.range(num_rows).selectExpr(
        f"{customer_expr} AS customer_name",
        "timestamp_ntz'2024-01-05 10:00:00' AS txn_ts",
        f"concat(repeat('Tea, ', {products}), id % 3) AS product",
    )


def test_explode_partitions_scale_with_basket_count_and_size(spark, capsys):
    def count_tasks(num_rows: int, products: int) -> int:
        product_repurchase(generate_sales(spark, num_rows, products=products)).explain()
        _, upstream_plan = capsys.readouterr().out.split("Generate explode")
        shuffle_match = re.search(
            r"hashpartitioning\(customer_name#\d+, (\d+)\)", upstream_plan
        )
        assert shuffle_match, "baskets are taken apart in the tasks that read them"
        return int(shuffle_match[1])

    count = 3000 * spark.sparkContext.defaultParallelism
    assert min(
        count_tasks(4 * count, 500), count_tasks(count, 2000)
    ) >= 3 * count_tasks(count, 500)


@pytest.mark.parametrize("name", ["'Walk-in'", "''", "NULL"])
def test_hot_customer_key_is_partially_aggregated_before_shuffle(spark, capsys, name):
    sales_df = generate_sales(spark, 50_000, f"if(id % 5 < 3, {name}, string(id))")
    _, is_hot_key = demand._plan_customer_partitions(sales_df)
    assert_rows_equal(
        sales_df.groupBy(is_hot_key).count(), [(True, 30_000), (False, 20_000)]
    )
    product_repurchase(sales_df).explain()
    assert re.search(r"Exchange .*\n.*partial_collect_set", capsys.readouterr().out)


@pytest.mark.parametrize("busy_name", ["Ann", "", None, "Nobody"])
def test_null_blank_and_duplicate_handling_is_unaffected_by_skew(
    spark, settings, busy_name
):
    settings(CLUSTER_LIKE_CONF)
    purchase_days = {"Ann": [1, 1, 2, 6], "": [3, 13], None: [1, 21], "ann": [5]}
    sales = [
        sale(at=f"2024-01-{day:02}", customer_name=name, product="Tea, , Tea")
        for name in purchase_days
        for day in purchase_days[name]
    ]
    for name in purchase_days:
        sales += [
            sale(customer_name=name, product=product) for product in (None, "", "Jam")
        ]
        sales += [sale(customer_name=name, product="Tea, Jam, Oil", txn_ts=None)]
    sales += [row for row in sales if row["customer_name"] == busy_name] * 500
    sales += [sale(customer_name=f"Guest {i}", product="") for i in range(1000)]
    expected = [("Tea", 4, 3, 0.75, 7.0), ("Jam", 4, 0, 0.0, None)]
    assert_rows_equal(product_repurchase(make_df(spark, sales)), expected)


def test_sales_without_products_return_no_rows(spark):
    sales_df = make_df(spark, [sale()]).withColumn("product", lit(None).cast("string"))
    assert (
        product_repurchase(sales_df).isEmpty()
        and product_repurchase(sales_df.limit(0)).isEmpty()
    )
