"""Tests for reading CSV exports by header name. All malformed files are synthetic."""

import gzip
import random
from pathlib import Path

import pytest

from tests.plain_python import parse_csv_records
from tests.support import (
    CLUSTER_LIKE_CONF,
    as_tuple,
    assert_rows_equal,
    make_raw_sale,
    write_csv,
)
from tillroll.schema import CSV_HEADERS, SALE_COLUMNS
from tillroll.sources.csv_files import (
    InvalidHeaderError,
    find_files,
    read_fields,
    scan_sales_csv,
)

HEADER = ",".join(CSV_HEADERS.values())


@pytest.fixture(params=[10**9, 64], ids=["whole", "split"])
def any_split_size(request, settings):
    settings({"spark.sql.files.maxPartitionBytes": str(request.param)})


def fields(df):
    return df.drop("source_file")


def assert_matches_python_reader(spark, input_dir: Path) -> None:
    expected = [
        (f"file:{path}", *as_tuple(record))
        for path in input_dir.iterdir()
        for record in parse_csv_records(path.read_bytes().decode())
    ]
    assert_rows_equal(read_fields(spark, find_files(spark, str(input_dir))), expected)


def test_resolves_columns_by_name_in_any_order(spark, tmp_path):
    record = make_raw_sale(customer_name=' Ann "A", B\\', season="")
    write_csv(tmp_path / "plain.csv", [record])
    write_csv(tmp_path / "reversed.csv", [record], SALE_COLUMNS[::-1], quoting=1)
    write_csv(tmp_path / "wider.csv", [record], ["Till_No", *SALE_COLUMNS, "Clerk"])
    assert_rows_equal(fields(scan_sales_csv(spark, tmp_path)), [as_tuple(record)] * 3)


def test_short_long_and_empty_records(spark, tmp_path, any_split_size):
    records = [
        "1,2,3",
        "",
        "a," * 40 + '"x\ny"',
        " ",
        '""',
        ",,",
        "#1,2",
        '7,12" Pan,x',
        HEADER,
    ]
    (tmp_path / "odd.csv").write_text("\n".join([HEADER, *records, "no line end"]))
    (tmp_path / "twice.csv").write_text(
        f"{HEADER},City\n{'x,' * 13}last\n{'x,' * 12}x\n"
    )
    (tmp_path / "blank header.csv").write_text("\n1\n2\n")
    (tmp_path / "header only.csv").write_text(HEADER + "\n")
    assert_matches_python_reader(spark, tmp_path)


def test_parses_line_endings_and_unescaped_quotes_at_any_split_size(
    spark, tmp_path, any_split_size
):
    record = "x," * 12 + "None"
    contents = {
        "crlf then lf": f"{HEADER}\r\n" + f"{record}\n" * 3,
        "lf then crlf": f"{HEADER}\n" + f'{record}\r\n\r\n{"x," * 12}"None"\r\n' * 2,
        "stray quote": f"{HEADER}\n" + '1,2,Ann 5" tall,"two\nlines",3\n' * 9,
        "bare cr": f'{HEADER}\r{record}\r1,"a\rb"\r',
        "long header": f'{HEADER},"a note{" that goes on\n" * 12}"\n{record}\n',
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content.encode())
    assert_matches_python_reader(spark, tmp_path)


@pytest.mark.parametrize("split_bytes", ["1g", "2000"], ids=["whole", "split"])
@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["lf", "crlf"])
def test_parses_multiline_fields_across_splits(
    spark, settings, tmp_path, split_bytes, line_end
):
    settings({"spark.sql.files.maxPartitionBytes": split_bytes})
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "17"})
    if line_end == "\n":
        settings(CLUSTER_LIKE_CONF)
    rng = random.Random(1)

    def generate_field() -> str:
        fragments = ["a", ",", '"', "\\", " ", "é", line_end]
        return "".join(rng.choices(fragments, k=rng.choice([0, 1, 1, 2, 6])))

    for name in ("a.csv", "b.csv"):
        records = [
            {column: generate_field() for column in SALE_COLUMNS} for _ in range(200)
        ]
        records[50]["city"] = f"a long note{line_end}" * 600
        write_csv(tmp_path / name, records, lineterminator=line_end)
    assert_matches_python_reader(spark, tmp_path)


@pytest.mark.parametrize("other_records", [1, 60], ids=["small", "large"])
def test_split_boundaries_are_independent_of_other_files(
    spark, settings, tmp_path, other_records
):
    settings(
        {
            "spark.sql.files.openCostInBytes": "2000",
            "spark.sql.files.minPartitionNum": "7",
        }
    )
    write_csv(tmp_path / "notes.csv", [make_raw_sale(city="a note\n" * 90)] * 100)
    for i in range(3):
        write_csv(tmp_path / f"other {i}.csv", [make_raw_sale()] * other_records)
    assert_matches_python_reader(spark, tmp_path)


def test_large_file_is_split_across_partitions(spark, settings, tmp_path):
    settings({"spark.sql.files.maxPartitionBytes": "20000"})
    path = write_csv(
        tmp_path / "large.csv",
        [make_raw_sale(city="two\nlines")] + [make_raw_sale()] * 2000,
    )
    df = read_fields(spark, find_files(spark, path))
    partition_counts = (
        df.selectExpr("spark_partition_id() AS task").groupBy("task").count().collect()
    )
    assert sum(row["count"] for row in partition_counts) == 2001
    assert max(row["count"] for row in partition_counts) < 500


def test_globs_compression_and_special_characters_in_file_names(spark, tmp_path):
    special_char_path = write_csv(tmp_path / "till [1] {a} 5%+é.csv", [make_raw_sale()])
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress(Path(special_char_path).read_bytes())
    )
    (tmp_path / "_SUCCESS").touch()
    assert_rows_equal(
        scan_sales_csv(spark, special_char_path).select("source_file"),
        [(f"file:{special_char_path}",)],
    )
    assert scan_sales_csv(spark, f"{tmp_path}/*.gz").count() == 1
    assert scan_sales_csv(spark, [str(tmp_path), special_char_path]).count() == 2


def test_missing_file_or_header_column_is_an_error(spark, tmp_path, caplog):
    missing_path = str(tmp_path / "absent.csv")
    missing_column_path = write_csv(
        tmp_path / "narrow.csv", [make_raw_sale()], SALE_COLUMNS[:-1]
    )
    (tmp_path / "lower.csv").write_text(HEADER.lower() + "\n1\n")
    (tmp_path / "empty.csv").touch()
    with pytest.raises(FileNotFoundError, match="absent.csv"):
        scan_sales_csv(spark, missing_path)
    with pytest.raises(InvalidHeaderError, match="lacks Promotion"):
        scan_sales_csv(spark, missing_column_path)

    lenient_df = scan_sales_csv(spark, [missing_path, str(tmp_path)], strict=False)
    assert lenient_df.columns == ["source_file", *SALE_COLUMNS] and lenient_df.isEmpty()
    assert [record.levelname for record in caplog.records] == ["ERROR"] * 4
