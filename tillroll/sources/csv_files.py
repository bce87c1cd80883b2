"""Reads POS CSV exports, resolving columns by header name.

Column order varies between files, so Spark's CSV reader, which resolves columns by position, cannot
read a directory of them directly. Each file's header is read first. All files are then scanned
together by position, and each row's fields are selected using its source file's column positions.
"""

import csv
import logging
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched, chain
from os import PathLike

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, from_csv

from tillroll.schema import CSV_HEADERS, SALE_COLUMNS
from tillroll.sources.csv_splits import split_records
from tillroll.storage import FileStatus, Storage, escape_glob, is_glob, is_hidden

log = logging.getLogger(__name__)

# Limits the size of the column position lookup that each scan broadcasts.
_FILES_PER_SCAN = 10_000
_STORAGE_THREADS = 16
_MAX_HEADER_CHARACTERS = 1_000_000

# Quotes inside a quoted field are escaped by doubling; backslashes are literal.
_DIALECT = {"quote": '"', "escape": '"'}

# One or more files, directories or globs.
type Inputs = str | PathLike | Collection[str | PathLike]


class InvalidHeaderError(ValueError):
    """A file's header is missing a required column."""


class InvalidFileNameError(ValueError):
    """A file's name causes Spark's readers to skip it."""


@dataclass(frozen=True)
class SalesFile:
    """An input file and its header; ``header`` is None if the file does not exist."""

    path: str
    header: tuple[str, ...] | None = None
    size: int = 0
    modified: int = 0
    line_end: str = "\n"

    @property
    def is_readable(self) -> bool:
        """Whether Spark can read the file's records, regardless of header validity."""
        return self.header is not None and not is_hidden(self.path)

    @property
    def problem(self) -> Exception | None:
        """The error that prevents reading the file as sales, or None if it is valid."""
        if self.header is None:
            return FileNotFoundError(f"{self.path} does not exist")
        if not self.is_readable:
            return InvalidFileNameError(
                f"rename {self.path}: Spark skips names that start with '_' or '.'"
            )
        if missing_cols := [
            name for name in CSV_HEADERS.values() if name not in self.header
        ]:
            return InvalidHeaderError(
                f"the header of {self.path} lacks {', '.join(missing_cols)}"
            )
        return None

    def positions(self) -> list[int]:
        """Return each sale column's header index: the last if duplicated, or -1 if missing."""
        index_by_name = {name: index for index, name in enumerate(self.header or ())}
        return [index_by_name.get(CSV_HEADERS[column], -1) for column in SALE_COLUMNS]


def list_inputs(spark: SparkSession, inputs: Inputs) -> dict[str, FileStatus | None]:
    """Expand files, directories and globs into a mapping of file path to status.

    An input that matches nothing maps to None. Listing is not recursive, and files whose names
    start with '_' or '.' are skipped unless given explicitly as an input.
    """
    statuses: dict[str, FileStatus | None] = {}
    paths = [inputs] if isinstance(inputs, str | PathLike) else inputs
    with ThreadPoolExecutor(_STORAGE_THREADS) as pool:
        for entries in pool.map(partial(_expand_path, Storage(spark)), map(str, paths)):
            statuses.update(entries)
    return statuses


def read_headers(
    spark: SparkSession, statuses: Mapping[str, FileStatus | None]
) -> list[SalesFile]:
    """Return the files with their headers, sorted by path. Only the start of each file is read."""
    storage = Storage(spark)
    with ThreadPoolExecutor(_STORAGE_THREADS) as pool:
        return list(
            pool.map(
                lambda path: _read_header(storage, path, statuses[path]),
                sorted(statuses),
            )
        )


def find_files(spark: SparkSession, inputs: Inputs) -> list[SalesFile]:
    """List the input files with `list_inputs` and read their headers."""
    return read_headers(spark, list_inputs(spark, inputs))


def scan_sales_csv(
    spark: SparkSession, inputs: Inputs, *, strict: bool = True
) -> DataFrame:
    """Read the inputs as ``source_file`` plus 13 untrimmed, non-null string columns.

    A missing file or incomplete header raises if ``strict``; otherwise it is logged and skipped.
    """
    valid_files = []
    for file in find_files(spark, inputs):
        if file.problem is None:
            valid_files.append(file)
        elif strict:
            raise file.problem
        else:
            log.error("%s", file.problem)
    return read_fields(spark, valid_files)


def read_fields(spark: SparkSession, files: Sequence[SalesFile]) -> DataFrame:
    """Parse non-empty records of readable files. Missing fields become ''; extras are dropped."""
    if not files:
        columns = ("source_file", *SALE_COLUMNS)
        return spark.range(0).selectExpr(*(f"'' AS {name}" for name in columns))
    return reduce(
        DataFrame.union,
        (_scan_files(spark, batch) for batch in batched(files, _FILES_PER_SCAN)),
    )


def _expand_path(storage: Storage, path: str) -> dict[str, FileStatus | None]:
    status = storage.entry(path)
    if status and not status.is_folder:
        return {status.path: status}
    matches = [status] if status else storage.matches(path) if is_glob(path) else []
    if not matches:
        return {storage.qualified(path): None}
    files = []
    for match in matches:
        files += storage.children(match.path) if match.is_folder else [match]
    return {
        file.path: file for file in files if not file.is_folder and not file.is_hidden
    }


def _read_header(storage: Storage, path: str, status: FileStatus | None) -> SalesFile:
    if status is None:
        return SalesFile(path)
    with storage.open_text(path) as file:
        first_line = file.readline(_MAX_HEADER_CHARACTERS)
        try:
            header = next(csv.reader(chain([first_line], file)))
        except csv.Error:
            header = []
    if len(first_line) == _MAX_HEADER_CHARACTERS:
        log.error("the first line of %s is too long to be a header", path)
        header = []
    # LF and CRLF may be mixed freely. A bare CR is a line ending only if the header ends with one.
    line_end = "\r" if first_line.endswith("\r") else "\n"
    return SalesFile(path, tuple(header), status.size, status.modified, line_end)


def _scan_files(spark: SparkSession, files: Sequence[SalesFile]) -> DataFrame:
    num_fields = max(len(SALE_COLUMNS), *(len(file.header) for file in files))
    sizes_by_line_end = defaultdict(dict)
    for file in files:
        sizes_by_line_end[file.line_end][escape_glob(file.path)] = file.size
    dfs = [
        split_records(spark, sizes, line_end)
        for line_end, sizes in sizes_by_line_end.items()
    ]

    storage = Storage(spark)
    layouts = pa.table(
        {
            "file_uri": [storage.uri(file.path) for file in files],
            "source_file": [file.path for file in files],
            "positions": pa.array(
                [file.positions() for file in files], pa.list_(pa.int32())
            ),
        }
    )
    return (
        _parse_fields(reduce(DataFrame.union, dfs), num_fields)
        .join(broadcast(spark.createDataFrame(layouts)), "file_uri", "left")
        .selectExpr(
            "coalesce(source_file, raise_error(concat('no header for ', file_uri))) AS source_file",
            *(
                f"coalesce(get(fields, positions[{index}]), '') AS {name}"
                for index, name in enumerate(SALE_COLUMNS)
            ),
        )
    )


def _parse_fields(df: DataFrame, num_fields: int) -> DataFrame:
    schema = ", ".join(f"field_{index} string" for index in range(num_fields))
    parsed_df = df.select(
        "file_uri", from_csv("record", schema, _DIALECT).alias("parsed")
    )
    return parsed_df.selectExpr("file_uri", "array(parsed.*) AS fields")
