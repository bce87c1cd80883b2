"""CSV ingestion into the fact table. Each file is loaded atomically and only once.

Files are loaded in batches using write-audit-publish: a batch is converted, staged once and then
validated. Rows from valid files are committed together with the load log of all outcomes, so the
log shows exactly which files are in the table even after an interruption.
"""

import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass
from enum import StrEnum
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, desc, xxhash64
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tillroll.functions.measures import revenue
from tillroll.operators.ingest.conversion import convert_fields, is_fully_converted
from tillroll.plans.retries import DEFAULT_RETRIES, RetryPolicy
from tillroll.scaling.ordering import first_per_group
from tillroll.scaling.scratch import scratch_scope
from tillroll.sources.csv_files import (
    Inputs,
    SalesFile,
    list_inputs,
    read_fields,
    read_headers,
)
from tillroll.sources.fact_table import FactTable
from tillroll.sources.tables import BatchAuditResult, generate_batch_name

log = logging.getLogger(__name__)

# Batch size limits how much work an interruption can lose.
FILES_PER_BATCH = 5000
BYTES_PER_BATCH = 1024**4
_BATCH_KIND = "load"


class Status(StrEnum):
    """A file's load status. Members are listed in order of precedence."""

    MISSING = "missing"
    BAD_NAME = "bad_name"
    BAD_HEADER = "bad_header"
    BAD_ROWS = "bad_rows"
    LOADED = "loaded"


@dataclass(frozen=True)
class FileOutcome:
    """A file's load status and counts. Records are not validated if the header is invalid."""

    source_file: str
    status: Status
    record_count: int
    bad_records: int | None
    size: int
    modified: int


_OUTCOME_SCHEMA = StructType(
    [
        StructField("source_file", StringType()),
        StructField("status", StringType()),
        StructField("record_count", LongType()),
        StructField("bad_records", LongType()),
        StructField("size", LongType()),
        StructField("modified", LongType()),
    ]
)


def load_files(
    inputs: Inputs,
    table: FactTable,
    *,
    reload: bool = False,
    files_per_batch: int = FILES_PER_BATCH,
    retries: RetryPolicy = DEFAULT_RETRIES,
    on_batch: Callable[[list[FileOutcome]], None] | None = None,
) -> list[FileOutcome]:
    """Load files, directories or globs into the table, creating it if it does not exist.

    Missing or rejected files are logged as errors, add no rows and are retried on the next run.
    Previously loaded files are skipped unless ``reload`` is set, which appends them again. A known
    path with a different size or modification time is treated as a new file and appended in full.
    Returns this run's outcomes. ``on_batch`` receives each batch's outcomes after it is committed.
    """
    outcomes: list[FileOutcome] = []
    with table.writing():
        retries.run("creating the fact table", table.create_if_absent)
        files = retries.run(
            "finding the input files",
            partial(_find_pending_files, inputs, table, reload),
        )
        for batch in _batch_files(files, files_per_batch):
            load_batch = partial(
                _load_batch, batch, table, generate_batch_name(_BATCH_KIND)
            )
            with scratch_scope(table.spark):
                batch_outcomes = retries.run(f"loading {len(batch)} files", load_batch)
            outcomes += batch_outcomes
            if on_batch:
                on_batch(batch_outcomes)
    return outcomes


def get_latest_file_outcomes(table: FactTable) -> DataFrame:
    """Return each file's latest outcome, using ``missing`` only if it has no other outcome."""
    sort_order = [col("status") == Status.MISSING.value, desc("recorded_at")]
    outcomes_df = table.notes(_BATCH_KIND, _OUTCOME_SCHEMA)
    return first_per_group(outcomes_df, ["source_file"], sort_order)


def build_load_audit(table: FactTable) -> DataFrame:
    """Join each file's latest load outcome with its row count and revenue in the table."""
    file_totals_df = (
        table.read_with_origin()
        .groupBy("source_file")
        .agg(count("*").alias("table_rows"), revenue().alias("table_revenue"))
    )
    return (
        get_latest_file_outcomes(table)
        .select("source_file", "status", "record_count", "bad_records")
        .join(file_totals_df, "source_file", "left")
        .fillna(0, ["table_rows", "table_revenue"])
    )


def _find_pending_files(
    inputs: Inputs, table: FactTable, reload: bool
) -> list[SalesFile]:
    listing = list_inputs(table.spark, inputs)
    if listing and table.has_batches() and not reload:
        key_schema = pa.schema(
            {"source_file": "string", "size": "int64", "modified": "int64"}
        )
        candidates = [
            {"source_file": path, **asdict(info)}
            for path, info in listing.items()
            if info
        ]
        candidates_df = table.spark.createDataFrame(
            pa.Table.from_pylist(candidates, key_schema)
        )
        loaded_df = table.notes(_BATCH_KIND, _OUTCOME_SCHEMA).filter(
            f"status = '{Status.LOADED}'"
        )
        new_paths = {
            row.source_file
            for row in candidates_df.join(loaded_df, key_schema.names, "anti").collect()
        }
        log.info(
            "%d files are unchanged since they were loaded",
            len(candidates) - len(new_paths),
        )
        listing = {
            path: entry
            for path, entry in listing.items()
            if path in new_paths or not entry
        }
    return read_headers(table.spark, listing)


def _batch_files(
    files: Sequence[SalesFile], files_per_batch: int
) -> Iterator[list[SalesFile]]:
    batch: list[SalesFile] = []
    batch_bytes = 0
    for file in files:
        batch.append(file)
        batch_bytes += file.size
        if len(batch) >= files_per_batch or batch_bytes >= BYTES_PER_BATCH:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _load_batch(
    files: Sequence[SalesFile], table: FactTable, batch: str
) -> list[FileOutcome]:
    if table.has_batch(batch):
        outcomes_df = table.notes(_BATCH_KIND, _OUTCOME_SCHEMA).filter(
            col("batch") == batch
        )
        rows = sorted(outcomes_df.select(*_OUTCOME_SCHEMA.names).collect())
        return [
            FileOutcome(path, Status(status), *rest) for path, status, *rest in rows
        ]
    outcomes: list[FileOutcome] = []
    partition_key = xxhash64("source_file")

    def audit_batch(written_df: DataFrame) -> BatchAuditResult:
        bad_count = count_if(~is_fully_converted())
        file_stats = (
            written_df.groupBy("source_file")
            .agg(count("*"), bad_count, partition_key)
            .collect()
        )
        counts = {
            path: (record_count, bad_count)
            for path, record_count, bad_count, _ in file_stats
        }
        outcomes.extend(
            _build_file_outcome(file, *counts.get(file.path, (0, 0))) for file in files
        )
        rejected_paths = {
            outcome.source_file
            for outcome in outcomes
            if outcome.status != Status.LOADED
        }
        rejected_partitions = [
            key for path, *_, key in file_stats if path in rejected_paths
        ]
        return BatchAuditResult(
            rejected_partitions, [asdict(outcome) for outcome in outcomes]
        )

    sales = convert_fields(
        read_fields(table.spark, [file for file in files if file.is_readable])
    )
    table.append_reviewed(sales, batch, partition_key, audit_batch)
    return outcomes


def _build_file_outcome(
    file: SalesFile, record_count: int, bad_records: int | None
) -> FileOutcome:
    if file.problem:
        log.error("%s", file.problem)
        error_status = Status.BAD_HEADER if file.is_readable else Status.BAD_NAME
        status = Status.MISSING if file.header is None else error_status
        bad_records = None
    elif bad_records:
        log.error(
            "%s is rejected: %d of %d records are bad",
            file.path,
            bad_records,
            record_count,
        )
        status = Status.BAD_ROWS
    else:
        status = Status.LOADED
    return FileOutcome(
        file.path, status, record_count, bad_records, file.size, file.modified
    )
