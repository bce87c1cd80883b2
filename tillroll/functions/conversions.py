"""Convert the string fields of a point-of-sale (POS) export to typed values.

Invalid values become null instead of raising, regardless of the session's ANSI mode, so the
caller can decide how to handle the affected row or file.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, coalesce, lit, when

from tillroll.functions.literals import parse_product_literal
from tillroll.schema import MONEY, PRODUCT_SEPARATOR

# POS terminals report item counts as unsigned 32-bit integers.
MAX_ITEM_COUNT = 2**32 - 1

# The only value that marks a sale as discounted.
DISCOUNTED = "True"

_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}(?:-[0-9]{1,2}){2} [0-9]{1,2}(?::[0-9]{1,2}){2}\z"
)


def to_whole_number(text: Column) -> Column:
    """Parse a non-negative bigint, allowing an optional sign and surrounding spaces."""
    number = text.try_cast("long")
    return when(text.rlike(_INTEGER_PATTERN) & (number >= 0), number)


def to_item_count(text: Column) -> Column:
    """Parse an integer between 0 and `MAX_ITEM_COUNT`, inclusive."""
    number = text.try_cast("long")
    return when(
        text.rlike(_INTEGER_PATTERN) & number.between(0, MAX_ITEM_COUNT), number
    )


def to_money(text: Column) -> Column:
    """Parse a decimal with an optional exponent, rounding to the cent with ties away from zero."""
    # Check for extreme exponents as doubles, since a decimal cast would expand all their digits.
    magnitude = F.abs(text.try_cast("double"))
    amount = when(magnitude < 1e-3, "0").when(magnitude < 1e17, text)
    return when(text.rlike(_DECIMAL_PATTERN), amount.try_cast(MONEY))


def to_sale_time(text: Column) -> Column:
    """Parse a valid ``year-month-day hour:minute:second``; only the year must be zero-padded."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def to_product_text(text: Column) -> Column:
    """Convert a product literal to a delimited string, preserving order and duplicates."""
    return array_join(parse_product_literal(text), PRODUCT_SEPARATOR)


def to_discount_flag(text: Column) -> Column:
    """Return 1 if the value equals `DISCOUNTED` and 0 otherwise, including for null."""
    return text.eqNullSafe(DISCOUNTED).cast("int")


def to_label(text: Column) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))
