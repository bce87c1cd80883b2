"""Detect spelling variants that split one city or payment method across several report rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, first

from tillroll.functions.measures import count_and_revenue
from tillroll.functions.text import normalize_text

LABEL_COLUMNS = (
    "payment_method",
    "city",
    "store_type",
    "customer_category",
    "season",
    "promotion",
)


def find_spelling_variants(
    sales: DataFrame, columns: Sequence[str] = LABEL_COLUMNS
) -> DataFrame:
    """Find the less common spellings of each label, with their transaction count and revenue."""
    by_label = Window.partitionBy("column_name", "form").orderBy(
        desc("total_transactions"), "spelling"
    )
    return (
        sales.unpivot("total_cost", list(columns), "column_name", "spelling")
        .groupBy("column_name", "spelling")
        .agg(*count_and_revenue())
        .withColumn("form", normalize_text("spelling"))
        .withColumn("usual_spelling", first("spelling").over(by_label))
        .filter("spelling != usual_spelling")
        .select(
            "column_name",
            "spelling",
            "usual_spelling",
            "total_transactions",
            "total_revenue",
        )
    )
