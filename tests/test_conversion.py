"""Tests for converting raw string fields to typed sales. All malformed values are synthetic."""

from datetime import datetime
from decimal import Decimal

import hypothesis
import pytest
from hypothesis import strategies
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from tests.plain_python import convert_record, product_names
from tests.support import (
    as_tuple,
    assert_rows_equal,
    connect_duckdb,
    make_df,
    make_raw_sale,
)
from tillroll.functions.literals import is_product_literal, parse_product_literal
from tillroll.operators.ingest import conversion, queries
from tillroll.plans.quarantine import quarantine_invalid_rows
from tillroll.plans.queries import ingest_quarantine
from tillroll.schema import STAGED_SCHEMA
from tillroll.sources.tables import Table

VALID_VALUES = {
    "transaction_id": {
        " 007 ": 7,
        "+7": 7,
        "-0": 0,
        str(2**63 - 1): 2**63 - 1,
        "0" * 40: 0,
    },
    "total_items": {"0": 0, " +7": 7, str(2**32 - 1): 2**32 - 1},
    "total_cost": {
        "12": Decimal("12.00"),
        " -12.50 ": Decimal("-12.50"),
        "12.505": Decimal("12.51"),
        "-12.505": Decimal("-12.51"),
        "1250e-2": Decimal("12.50"),
        ".5": Decimal("0.50"),
        "5.": Decimal("5.00"),
        "0.005": Decimal("0.01"),
        "0e999": Decimal("0.00"),
        "1e-999999999": Decimal("0.00"),
        "9999999999999999.994": Decimal("9999999999999999.99"),
    },
    "txn_ts": {
        "2024-01-05 03:04:05": datetime(2024, 1, 5, 3, 4, 5),
        "2024-1-5 3:4:5": datetime(2024, 1, 5, 3, 4, 5),
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
    },
    "product": {
        "['Tea', 'Jam', 'Tea']": "Tea, Jam, Tea",
        r"""["Kid's Mug", 'Cook\'s 8" Knife', 'a\\']""": """Kid's Mug, Cook's 8" Knife, a\\""",
        "[ 'a','b' , ]": "a, b",
        "['', ' a ']": ",  a ",
        "[]": "",
        "'Tea'": "Tea",
        "42": "42",
        "-0": "0",
    },
    "discount_applied": {
        "True": 1,
        "true": 0,
        "True ": 0,
        "1": 0,
        "False": 0,
        "": 0,
        None: 0,
    },
    "promotion": {"None": "None", " x ": " x ", "": "", None: ""},
}
INVALID_VALUES = {
    "transaction_id": [
        str(2**63),
        "-7",
        "TX7",
        "7.0",
        "5E+09",
        "7\n",
        "1_000",
        "٧",
        " ",
        "",
        None,
    ],
    "total_items": [str(2**32), "-3", "7.0", "two", "", None],
    "total_cost": [
        "9999999999999999.995",
        "1e999999999",
        "12,50",
        "$12",
        "NaN",
        "12d",
        ".",
        None,
    ],
    "txn_ts": [
        "2023-02-29 00:00:00",
        "2024-01-05 24:00:00",
        "2024-01-05 03:04:60",
        "2024-01-05T03:04:05",
        "2024-01-05 03:04:05.5",
        "2024-01-05",
        "24-01-05 03:04:05",
        "0000-01-05 03:04:05",
        None,
    ],
    "product": [
        "Tea",
        "['Tea'",
        "[,]",
        "[17, 204]",
        "['Tea', None]",
        "[['Tea']]",
        "007",
        "",
        None,
    ],
}


def make_staged_df(spark, rows):
    numbered_rows = [{"row_id": row_id, **row} for row_id, row in enumerate(rows)]
    return make_df(spark, numbered_rows, STAGED_SCHEMA)


def parsed(spark, literals):
    product = col("product")
    staged_df = make_staged_df(spark, [{"product": literal} for literal in literals])
    results = staged_df.select(
        parse_product_literal(product), is_product_literal(product)
    ).collect()
    assert all((names is not None) == is_valid for names, is_valid in results)
    return [names for names, _ in results]


@pytest.fixture(scope="module")
def sample_rows(data_dir):
    return connect_duckdb(data_dir).sql("FROM staged_rows").to_arrow_table().to_pylist()


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("field", VALID_VALUES)
def test_field_conversion(spark, settings, field, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    cases = VALID_VALUES[field] | dict.fromkeys(INVALID_VALUES.get(field, ()))
    converted_df = conversion.convert_fields(
        make_staged_df(spark, [{field: text} for text in cases]), field
    )
    assert dict(zip(cases, (row[field] for row in converted_df.collect()))) == cases


@hypothesis.settings(max_examples=15, deadline=None, derandomize=True, database=None)
@hypothesis.given(strategies.lists(strategies.lists(strategies.text()), min_size=10))
def test_product_list_literals_round_trip(spark, baskets):
    assert parsed(spark, [*map(repr, baskets), *map(ascii, baskets)]) == baskets * 2


def test_single_character_mutations_match_python_parser(spark):
    valid_literals = [
        "['Tea', 'Jam']",
        "[', ', '', 'x]']",
        """["Kid's", 'Oil\\\\']""",
        "[]",
    ]
    literals = [
        literal[:i] + char + literal[i + num_replaced :]
        for literal in valid_literals
        for i in range(len(literal) + 1)
        for char, num_replaced in [
            (" ", 0),
            ("\t", 0),
            ("[", 0),
            ("]", 0),
            ("\\", 0),
            ("x", 1),
        ]
    ]
    assert dict(zip(literals, parsed(spark, literals))) == {
        literal: product_names(literal) for literal in literals
    }


def test_escape_sequences_match_python_parser(spark):
    escapes = [
        r"\x41",
        r"é",
        r"﻿",
        r"\U0001F600",
        r"\101",
        r"\0",
        r"\1019",
        r"\q",
        r"\8",
    ]
    escapes += [
        r"\a\b\f\n\r\t\v",
        r"\\n",
        "\\\n",
        r"\x4",
        r"\u12",
        r"\U00110000",
        "\n",
        "\\",
    ]
    literals = [f"['<{escape}']" for escape in escapes]
    assert parsed(spark, literals) == list(map(product_names, literals))


def test_string_prefixes_concatenation_and_integer_bases_match_python_parser(spark):
    triple_quote = "'" * 3
    literals = [
        "[u'Tea', U\"Jam\"]",
        r"[r'a\n\'', 'b' u'c\t' , R'\x']",
        "'a' \"b\"",
        "[b'x']",
    ]
    literals += [
        f"[{triple_quote}it's\r\ntwo{triple_quote}, '' '']",
        f"[{triple_quote}a']",
        '""""""',
        "ur'x'",
        r"r'\'",
    ]
    literals += ["0x1F", " -0X_b0b ", "0o17", "+0b101", "-0x0", "0b2", "0x"]
    assert dict(zip(literals, parsed(spark, literals))) == {
        literal: product_names(literal) for literal in literals
    }


def test_parses_long_lists_and_names_without_truncation(spark):
    baskets = [['Kid\'s "Mug"'] * 50_000, ["a\\'" * 50_000]]
    literals = list(map(repr, baskets))
    assert parsed(spark, [*literals, literals[0][:-1]]) == [*baskets, None]


def test_strict_mode_fails_even_if_invalid_column_is_not_selected(spark):
    valid_row = make_raw_sale()
    invalid_row = make_raw_sale(total_items="two")
    assert (
        conversion.to_typed_sales(
            make_staged_df(spark, [valid_row, valid_row]), strict=True
        ).count()
        == 2
    )
    with pytest.raises(PySparkException, match="bad total_items"):
        conversion.to_typed_sales(
            make_staged_df(spark, [valid_row, invalid_row]), strict=True
        ).select("city").collect()


def test_invalid_row_is_quarantined_once_and_unchanged(spark, tmp_path):
    invalid_row = make_raw_sale(transaction_id=None, total_cost="12,50", city=None)
    quarantine = Table(spark, tmp_path, ["row_id"])
    result = quarantine_invalid_rows(
        make_staged_df(spark, [make_raw_sale(), invalid_row]), quarantine
    )
    assert [row.row_id for row in result.sales.collect()] == [0]
    assert_rows_equal(
        quarantine.read(),
        [(1, *as_tuple(invalid_row), ["transaction_id", "total_cost"])],
    )


def test_sample_conversion_matches_python_reference(spark, data_dir, sample_rows):
    sales = [(row["row_id"], *as_tuple(convert_record(row))) for row in sample_rows]
    assert_rows_equal(
        queries.typed_ingest(spark, data_dir), [row for row in sales if None not in row]
    )
    flattened = [(row["row_id"], convert_record(row)["product"]) for row in sample_rows]
    assert_rows_equal(queries.product_list_flatten(spark, data_dir), flattened)


def test_reports_every_invalid_value_in_sample(spark, data_dir, sample_rows):
    expected = [
        (row["row_id"], field, row[field])
        for row in sample_rows
        for field, value in convert_record(row).items()
        if value is None
    ]
    assert expected
    assert_rows_equal(ingest_quarantine(spark, data_dir), expected)


def test_basket_lines_explodes_product_list(spark, data_dir, sample_rows):
    expected = [
        (row["row_id"], line_no, name)
        for row in sample_rows
        for line_no, name in enumerate(product_names(row["product"]) or (), 1)
    ]
    assert any(", " in name for _, _, name in expected)
    assert_rows_equal(queries.basket_lines(spark, data_dir), expected)
