"""Row-by-row reference implementation of the ingest rules, using standard library parsers."""

import ast
import csv
import io
import warnings
from collections.abc import Mapping
from contextlib import suppress
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

from tillroll.schema import CSV_HEADERS

_PARSE_ERRORS = (ArithmeticError, SyntaxError, TypeError, ValueError)


def parse_csv_records(content: str) -> list[dict[str, str]]:
    """Parse CSV content and return the 13 string fields of each non-empty record."""
    header, *records = csv.reader(io.StringIO(content, newline=""))
    padded_rows = (
        dict(zip(header, record + [""] * len(header))) for record in records if record
    )
    return [
        {name: row.get(header_name, "") for name, header_name in CSV_HEADERS.items()}
        for row in padded_rows
    ]


def product_names(text: str | None) -> list[str] | None:
    with suppress(*_PARSE_ERRORS), warnings.catch_warnings(action="ignore"):
        value = ast.literal_eval(text)
        if type(value) in (str, int):
            return [str(value)]
        if type(value) is list and all(type(name) is str for name in value):
            return value
    return None


def convert_record(fields: Mapping[str, str | None]) -> dict:
    """Convert raw string fields to a typed sale, using None for invalid values."""
    names = product_names(fields["product"])
    return {
        **{name: fields[name] or "" for name in CSV_HEADERS},
        "transaction_id": _parse_bounded_int(2**63, fields["transaction_id"]),
        "txn_ts": _parse_timestamp(fields["txn_ts"]),
        "product": None if names is None else ", ".join(names),
        "total_items": _parse_bounded_int(2**32, fields["total_items"]),
        "total_cost": _parse_amount(fields["total_cost"]),
        "discount_applied": int(fields["discount_applied"] == "True"),
    }


def _parse_bounded_int(upper_bound: int, text: str | None) -> int | None:
    with suppress(*_PARSE_ERRORS):
        return int(text) if 0 <= int(text) < upper_bound else None


def _parse_timestamp(text: str | None) -> datetime | None:
    with suppress(*_PARSE_ERRORS):
        return datetime.strptime(text, "%Y-%m-%d %H:%M:%S")


def _parse_amount(text: str | None) -> Decimal | None:
    with suppress(*_PARSE_ERRORS):
        amount = Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
        return amount + 0 if abs(amount) < 10**16 else None
