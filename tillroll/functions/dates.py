"""Date expressions. Sale timestamps are timezone-naive, so the session time zone is irrelevant."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    current_date,
    datediff,
    hour,
    lit,
    minute,
    second,
    to_date,
    trunc,
    unix_date,
    year,
)


def sale_day() -> Column:
    """Return the date of the sale."""
    return to_date("txn_ts")


def sale_month() -> Column:
    """Truncate the sale date to the first day of the month."""
    return trunc(sale_day(), "month")


def sale_year() -> Column:
    """Return the calendar year of the sale."""
    return year("txn_ts")


def days_since(timestamp: Column | str, as_of: date | None) -> Column:
    """Count the calendar days from ``timestamp`` to ``as_of``, or to today if it is None."""
    end_date = current_date() if as_of is None else lit(as_of)
    return datediff(end_date, to_date(timestamp))


def wall_clock_seconds(timestamp: Column | str) -> Column:
    """Return whole wall-clock seconds since 1970-01-01, ignoring daylight saving time."""
    days = unix_date(to_date(timestamp)).cast("long")
    return ((days * 24 + hour(timestamp)) * 60 + minute(timestamp)) * 60 + second(
        timestamp
    )
