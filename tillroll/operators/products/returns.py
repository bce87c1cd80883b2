"""Match each returned product to its original sale.

Sales and refunds are matched last in, first out (LIFO) per customer and product. A running balance
(+1 per sale, -1 per refund) gives the stack depth, and a refund matches the previous event at the
same depth. The prefix sum is bucketed by day, so a skewed key such as a shared walk-in account is
never sorted in a single task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, explode, expr, lag, struct

from tillroll.functions.baskets import distinct_products
from tillroll.functions.dates import sale_day
from tillroll.scaling.joins import join_lookup
from tillroll.scaling.ordering import with_prefix_sums
from tillroll.scaling.scratch import materialize

_MATCH_KEYS = ["customer_name", "product_name"]


def match_refunds(sales: DataFrame) -> DataFrame:
    """Match each refunded product to the customer's latest prior unmatched purchase of it.

    Exact duplicate rows count once. Timestamp ties are ordered with sales before refunds, then by
    ascending id. The sale columns are null for unmatched refunds.
    """
    refund_keys = (
        _build_signed_lines(sales.filter("total_cost < 0"))
        .select(*_MATCH_KEYS)
        .distinct()
    )
    line_items = _build_signed_lines(sales.filter("total_cost != 0").distinct())
    events = materialize(join_lookup(line_items, refund_keys, _MATCH_KEYS, "semi"))
    sort_key = struct("txn_ts", -col("change"), "transaction_id")
    balances = with_prefix_sums(events, _MATCH_KEYS, sale_day(), sort_key, ["change"])
    depth = expr("change_before + greatest(change, 0)")
    by_depth = Window.partitionBy(*_MATCH_KEYS, depth).orderBy(sort_key)
    return (
        balances.withColumn(
            "sale", lag(struct("transaction_id", "txn_ts")).over(by_depth)
        )
        .filter("change < 0")
        .selectExpr(
            "transaction_id AS refund_id",
            "txn_ts AS refund_ts",
            *_MATCH_KEYS,
            "sale.transaction_id AS sale_id",
            "sale.txn_ts AS sale_ts",
            "datediff(date(txn_ts), date(sale.txn_ts)) AS days_to_return",
        )
    )


def _build_signed_lines(sales: DataFrame) -> DataFrame:
    product = explode(distinct_products())
    change = expr("int(sign(total_cost)) AS change")
    return sales.select(
        "customer_name",
        product.alias("product_name"),
        "txn_ts",
        "transaction_id",
        change,
    )
