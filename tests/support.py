"""Test data builders and assertion helpers. All names and sales are synthetic."""

import csv
import math
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.scaling.joins import BROADCAST_LIMIT_SETTING
from tillroll.schema import (
    ARRIVAL_SCHEMA,
    CATALOG_SCHEMA,
    CSV_HEADERS,
    SALE_COLUMNS,
    SALE_SCHEMA,
    STAGED_SCHEMA,
)

# Disable broadcasts and partition coalescing so small inputs exercise the large-data code paths.
CLUSTER_LIKE_CONF = {
    BROADCAST_LIMIT_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
    "spark.sql.session.timeZone": "America/New_York",
}

_DEFAULT_ATTRIBUTES = {
    "customer_name": "Ann",
    "payment_method": "Cash",
    "city": "Avon",
    "store_type": "Kiosk",
    "customer_category": "Visitor",
    "season": "Winter",
    "promotion": "None",
}


def sale(
    transaction_id: int = 1,
    at: str | datetime = "2024-01-05 10:00",
    cost="10",
    **changes,
):
    """Build a typed sale record, using defaults for unspecified fields."""
    return {
        **_DEFAULT_ATTRIBUTES,
        "transaction_id": transaction_id,
        "txn_ts": datetime.fromisoformat(str(at)),
        "product": "Tea",
        "total_items": 1,
        "total_cost": Decimal(cost),
        "discount_applied": 0,
        **changes,
    }


def make_arrival(
    arrival_id: int, arrived_at: str | datetime, sale_row: Mapping
) -> dict:
    return {
        "arrival_id": arrival_id,
        "arrived_at": datetime.fromisoformat(str(arrived_at)),
        **sale_row,
    }


def make_raw_sale(**changes) -> dict:
    """Build the 13 string fields of a valid CSV record, with optional overrides."""
    return {
        **_DEFAULT_ATTRIBUTES,
        "transaction_id": "1",
        "txn_ts": "2024-01-05 10:00:00",
        "product": "['Tea']",
        "total_items": "1",
        "total_cost": "10.00",
        "discount_applied": "False",
        **changes,
    }


def as_tuple(row: Mapping) -> tuple:
    return tuple(row[name] for name in SALE_COLUMNS)


def make_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType = SALE_SCHEMA
):
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_parquet(path: Path, rows: Iterable[Mapping], schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)


def write_csv(
    path: Path,
    records: Iterable[Mapping],
    columns: Sequence[str] = SALE_COLUMNS,
    **dialect,
) -> str:
    """Write a CSV export with the given column order and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file, **{"lineterminator": "\n", **dialect})
        writer.writerow([CSV_HEADERS.get(name, name) for name in columns])
        writer.writerows(
            [record.get(name, "") for name in columns] for record in records
        )
    return str(path)


def write_data_folder(
    data_dir: Path, sales=(), arrivals=(), staged=(), catalog=()
) -> str:
    write_parquet(data_dir / "pos_transactions.parquet", sales, SALE_SCHEMA)
    write_parquet(data_dir / "campaign_sales.parquet", sales, SALE_SCHEMA)
    write_parquet(data_dir / "pos_arrivals.parquet", arrivals, ARRIVAL_SCHEMA)
    write_parquet(data_dir / "staged_rows.parquet", staged, STAGED_SCHEMA)
    write_parquet(data_dir / "product_catalog.parquet", catalog, CATALOG_SCHEMA)
    return str(data_dir)


def edge_case_sales(count: int = 900, seed: int = 7) -> list[dict]:
    """Generate sales with ties, blanks, refunds and DST transitions; a third duplicate one row."""
    choice = random.Random(seed).choice
    names = ["Walk-in"] * 20 + [
        "",
        " ",
        "ann",
        "Ann",
        "Zoë",
        "Zoë",
        "😀",
        "～",
        'A "B", C',
    ]
    names += [f"Guest {i}" for i in range(25)]
    days = [
        "2000-01-01",
        "2023-12-31",
        "2024-02-29",
        "2024-03-10",
        "2024-11-03",
        "2025-07-22",
    ]
    days += [f"{year}-07-{day:02}" for year in (2024, 2025) for day in range(1, 22)]
    products = [
        "Tea",
        "Tea",
        "tea",
        "Jam",
        " Jam",
        "",
        "Kid's Mug",
        "Oil 1,5L",
        "抹茶",
        "a\\b",
    ]
    sales = [
        sale(
            choice(range(count // 2)),
            f"{choice(days)} {choice(['00:00:00', '01:30:00', '02:30:00', '23:59:59.900'])}",
            choice(
                ["0", "-4.50", "4.50", "0.01", "10", "10", "12.35", "12.36", "99999.99"]
            ),
            customer_name=choice(names),
            product=", ".join(
                choice(products) for _ in range(choice([0, 1, 2, 3, 5, 80]))
            ),
            total_items=choice([0, 1, 2, 7]),
            payment_method=choice(["Chip Card", "chip card", "Cash", ""]),
            city=choice(
                ["Port Aldervane"] * 4 + ["", " Avon ", 'A, "B"\n\\', "Öst\r\nby"]
            ),
            store_type=choice(["Kiosk", "KIOSK", ""]),
            discount_applied=choice([0, 1]),
            customer_category=choice(["Staff", "Staff", "Staff", "Visitor", ""]),
            season=choice(["Fall", "Autumn", ""]),
            promotion=choice(["None", "None", "None ", "none", "", "Coupon"]),
        )
        for _ in range(count * 2 // 3)
    ]
    return sales + [sales[0]] * (count // 3)


def edge_case_arrivals(
    sales: Sequence[Mapping], count: int = 240, seed: int = 8
) -> list[dict]:
    """Generate duplicate and new sale arrivals with overlapping IDs and tied arrival times."""
    choice = random.Random(seed).choice
    new_sales = [
        {**row, "transaction_id": row["transaction_id"] * 7}
        for row in edge_case_sales(count, seed)
    ]
    start = datetime(2025, 7, 20, 2, 30)
    return [
        make_arrival(
            arrival_id,
            start + timedelta(hours=9 * choice(range(12))),
            choice(choice([sales, new_sales])),
        )
        for arrival_id in range(count)
    ]


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: Iterable, *, ordered: bool = False
) -> None:
    """Assert that rows match, with a tolerance for floats. Ignore row order unless ``ordered``."""
    actual, expected = (
        [
            tuple(row)
            for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
        ]
        for rows in (actual, expected)
    )
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(
            expected, key=_sort_key
        )
    for found, wanted in zip(actual, expected):
        assert len(found) == len(wanted) and all(
            map(_values_match, found, wanted)
        ), f"{found} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(actual: DataFrame, query: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the DuckDB query, in order if it sorts."""
    actual_table = actual.toArrow()
    expected_table = connect_duckdb(data_dir).sql(query).to_arrow_table()
    schemas = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual_table, expected_table)
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} != {schemas[1]}"
    rows = (
        zip(*table.to_pydict().values()) for table in (actual_table, expected_table)
    )
    assert_rows_equal(*rows, ordered="\nORDER BY" in query)


def _to_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, Decimal))
    ]
    return exact_values, [
        round(float(value), 6) for value in row if isinstance(value, (float, Decimal))
    ]


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-10, abs_tol=1e-9)
    return found == wanted
