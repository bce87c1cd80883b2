"""Converts rows of 13 string fields to typed sales. Other columns, e.g. row ids, pass through."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    col,
    expr,
    format_string,
    posexplode,
    raise_error,
    size,
    struct,
    to_json,
    when,
)

from tillroll.functions import conversions
from tillroll.functions.literals import is_product_literal, parse_product_literal
from tillroll.schema import SALE_COLUMNS

# Maps each field that needs validation to its converter, which returns null for invalid values.
VALIDATED_FIELDS: dict[str, Callable[[Column], Column]] = {
    "transaction_id": conversions.to_whole_number,
    "txn_ts": conversions.to_sale_time,
    "product": conversions.to_product_text,
    "total_items": conversions.to_item_count,
    "total_cost": conversions.to_money,
}
_CONVERSIONS = VALIDATED_FIELDS | {"discount_applied": conversions.to_discount_flag}


def convert_fields(df: DataFrame, *fields: str) -> DataFrame:
    """Convert the given fields (all 13 by default) in place. Invalid values become null."""
    return df.withColumns(
        {name: _convert_field(name) for name in fields or SALE_COLUMNS}
    )


def is_fully_converted() -> Column:
    """Return whether a row from `convert_fields` had no invalid values."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in VALIDATED_FIELDS))


def to_typed_sales(df: DataFrame, *, strict: bool = False) -> DataFrame:
    """Drop invalid rows and convert the rest. If ``strict``, any invalid value fails the query."""
    invalid_fields = _invalid_field_names()
    is_valid = size(invalid_fields) == 0
    if strict:
        # Validate in a filter so every row is checked even if columns are pruned downstream.
        message = format_string(
            "bad %s in %s",
            array_join(invalid_fields, ", "),
            to_json(struct(*df.columns)),
        )
        is_valid = when(is_valid, True).otherwise(raise_error(message))
    return convert_fields(df.filter(is_valid))


def with_invalid_fields(df: DataFrame) -> DataFrame:
    """Add a ``bad_fields`` column listing the names of each row's invalid fields."""
    return df.withColumn("bad_fields", _invalid_field_names())


def get_rejected_rows(df: DataFrame) -> DataFrame:
    """Return the rows with at least one invalid value, annotated by `with_invalid_fields`."""
    return with_invalid_fields(df).filter("size(bad_fields) > 0")


def explode_invalid_values(rejected: DataFrame, *id_cols: str) -> DataFrame:
    """Return one row per rejected row and invalid field, with ``column_name`` and ``raw_value``."""
    index_cols = [*id_cols, "bad_fields"]
    value_cols = list(VALIDATED_FIELDS)
    return (
        rejected.unpivot(index_cols, value_cols, "column_name", "raw_value")
        .filter("array_contains(bad_fields, column_name)")
        .drop("bad_fields")
    )


def explode_basket_lines(df: DataFrame, *id_cols: str) -> DataFrame:
    """Explode the raw product list into numbered lines, keeping names that contain ', ' intact."""
    products = posexplode(parse_product_literal(col("product"))).alias(
        "place", "product_name"
    )
    return df.select(*id_cols, products).selectExpr(
        *id_cols, "place + 1 AS line_no", "product_name"
    )


def _convert_field(name: str) -> Column:
    return _CONVERSIONS.get(name, conversions.to_label)(col(name))


def _is_invalid(name: str) -> Column:
    return (
        ~is_product_literal(col(name))
        if name == "product"
        else _convert_field(name).isNull()
    )


def _invalid_field_names() -> Column:
    names = (when(_is_invalid(name), name).otherwise("") for name in VALIDATED_FIELDS)
    return array_remove(array(*names), "")
