"""A sorted, directory-based Parquet table updated with the write-audit-publish pattern.

Rows are written to a staging directory and published by renaming it, so an interrupted job leaves
the table unchanged. The table directory contains:

    v000001/ ...   one directory per full overwrite; the highest version is current
    staging/       writes in progress
    pending/       committed changes whose renames may be incomplete
    receipts/      one small JSON commit record per completed batch, making retries idempotent

A merge's directory includes a manifest of the files it replaces. Those files stay in place and
readers skip them, so a single rename both adds the new rows and retires the old ones.

This module never deletes published data; `Table.superseded` lists the paths eligible for cleanup.
"""

import json
import re
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import PurePosixPath
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from tillroll.sources.catalog import quote_literal, register_table, register_view, quote
from tillroll.sources.locks import exclusive_run
from tillroll.storage import TempPath, Storage, escape_glob

_SCHEMA_FILE = "_schema.json"
_RETIRED_FILE = "_retired.json"
_VERSION_PATTERN = re.compile(r"v([0-9]+)")
_BATCH_NAME_PATTERN = re.compile(r"[A-Za-z0-9]+([-_.][A-Za-z0-9]+)*")

# Maps each table this process is writing to a callback that verifies its lock is still held.
_lock_validators: dict[str, Callable[[], None]] = {}


class MissingTableError(FileNotFoundError):
    """The table has not been created."""


class SchemaMismatchError(ValueError):
    """A batch's column names or types do not match the table schema."""


class ReconciliationError(RuntimeError):
    """The written rows do not reconcile with their source rows."""


@dataclass(frozen=True)
class BatchAuditResult:
    """The rejected partitions of a staged batch and the metadata for its commit record."""

    refused: Sequence[int]
    notes: Sequence[Mapping[str, Any]]


def generate_batch_name(batch_type: str) -> str:
    """Generate a unique batch name, so the write is never treated as a retry."""
    return f"{batch_type}-{uuid4().hex}"


def validate_schema(actual: StructType, expected: StructType) -> None:
    """Raise unless both schemas have the same column names and types, ignoring column order."""
    actual_fields, expected_fields = (
        sorted(field.simpleString() for field in schema)
        for schema in (actual, expected)
    )
    if actual_fields != expected_fields:
        missing = sorted(set(expected_fields) - set(actual_fields))
        unexpected = sorted(set(actual_fields) - set(expected_fields))
        raise SchemaMismatchError(
            f"the batch lacks {missing} and has unexpected {unexpected}"
        )


class Table:
    """Parquet files in ``folder``, each sorted by ``order``, registered in the catalog as ``name``.

    Concurrent reads are supported. Writers must acquire the write lock through `writing`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        order: Sequence[str],
        name: str | None = None,
    ):
        self.spark = spark
        self._storage = Storage(spark)
        self.folder = self._storage.qualified(str(folder))
        self.order = tuple(order)
        self.name = name

    def exists(self) -> bool:
        return bool(self._versions())

    def location(self) -> str:
        """Return the directory of the current table version."""
        versions = self._versions()
        if not versions:
            raise MissingTableError(f"there is no table in {self.folder}")
        return self._version_folder(versions[-1])

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        location = self.location()
        return self._read_current(location, self._schema_of(location))

    def register(self) -> None:
        """Point the catalog entry at the table's current files, if the table has a name."""
        self._register()

    @contextmanager
    def writing(self, *, wait: bool = False) -> Iterator[None]:
        """Acquire the write lock and complete any commits left pending by an interrupted writer.

        If another run holds the lock, block when ``wait`` is set, or else raise.
        """
        with exclusive_run(
            self.spark, f"{self.folder}/locks", wait=wait
        ) as validate_lease:
            _lock_validators[self.folder] = validate_lease
            try:
                self._finish_pending()
                yield
            finally:
                _lock_validators.pop(self.folder, None)

    def has_batch(self, batch: str) -> bool:
        """Return whether the named batch has been committed.

        Only writers may call this, because it also completes pending commits.
        """
        if not _BATCH_NAME_PATTERN.fullmatch(batch):
            raise ValueError(
                f"a batch name has only letters, digits and inner '-_.': {batch!r}"
            )
        self._finish_pending()
        return self._storage.exists(f"{self.folder}/receipts/{batch}.json")

    def has_batches(self) -> bool:
        """Return whether any batch has been published."""
        return self._storage.exists(f"{self.folder}/receipts")

    def append(
        self, rows: DataFrame, batch: str | None = None, *, retire: Sequence[str] = ()
    ) -> None:
        """Append the rows atomically, creating the table if it does not exist.

        Raises on a schema mismatch. Replaying a committed batch name is a no-op.
        ``retire`` lists the ``_metadata.file_path`` values of the files that the rows replace.
        """
        batch = batch or generate_batch_name("append")
        if self.has_batch(batch):
            return
        location = self._location_for(rows)
        retired_files = [
            str(PurePosixPath(unquote(uri)).relative_to(location)) for uri in retire
        ]
        staging_path = self._stage(rows.sortWithinPartitions(*self.order)).path
        if retired_files:
            self._storage.write_text(
                f"{staging_path}/{_RETIRED_FILE}", json.dumps(retired_files)
            )
            # Hide the new rows from SQL readers until the catalog view excludes the retired files.
            self._register(hiding=batch)
        self._publish(batch, [(staging_path, f"{location}/{batch}")])

    def append_reviewed(
        self,
        rows: DataFrame,
        batch: str,
        partition_expr: Column,
        audit: Callable[[DataFrame], BatchAuditResult],
    ) -> None:
        """Like `append`, but ``audit`` inspects the staged rows and may reject some partitions.

        ``partition_expr`` assigns each row an integer partition ID. The rows are computed and
        written only once.
        """
        if self.has_batch(batch):
            return
        location = self._location_for(rows)
        partitioned_df = rows.withColumn("part", partition_expr).sortWithinPartitions(
            "part", *self.order
        )
        audit_results = []
        staging_dir = self._stage(
            partitioned_df,
            ["part"],
            lambda staged_df: audit_results.append(audit(staged_df)),
        )
        for partition_id in audit_results[0].refused:
            staging_dir.remove_part(partition_id)
        self._publish(
            batch, [(staging_dir.path, f"{location}/{batch}")], audit_results[0].notes
        )

    def replace(
        self,
        rows: DataFrame,
        batch: str | None = None,
        *,
        folders_by: Sequence[str] = (),
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Overwrite the table with the given rows, globally sorted across files.

        ``folders_by`` lists the partition columns. ``check`` validates the staged rows before
        they are published and can raise to abort the overwrite.
        """
        batch = batch or generate_batch_name("replace")
        if self.has_batch(batch):
            return
        sort_keys = [*folders_by, *self.order]
        # Use the source partition as a tiebreaker so a skewed key can span multiple files.
        sorted_df = (
            rows.withColumn("_source_partition", spark_partition_id())
            .repartitionByRange(*sort_keys, "_source_partition")
            .drop("_source_partition")
            .sortWithinPartitions(*sort_keys)
        )
        self._publish_version(sorted_df, batch, folders_by, check)

    def notes(self, batch_type: str, schema: StructType) -> DataFrame:
        """Read the commit metadata of completed batches of the given type.

        Each note becomes one row, with ``batch`` and ``recorded_at`` columns added.
        """
        commit_schema = (
            f"batch string, recorded_at long, notes array<{schema.simpleString()}>"
        )
        return (
            self.spark.read.options(
                mode="FAILFAST", pathGlobFilter=f"{batch_type}-*.json"
            )
            .json(
                [f"{self.folder}/receipts"] if self.has_batches() else [], commit_schema
            )
            .selectExpr(
                "inline(notes)", "batch", "timestamp_micros(recorded_at) AS recorded_at"
            )
        )

    def superseded(self) -> list[str]:
        """List the unreferenced directories and files that a retention job can delete."""
        current_version = max(self._versions(), default=0)
        old_versions = [
            entry
            for entry in self._storage.children(self.folder)
            if (match := _VERSION_PATTERN.match(entry.name))
            and int(match[1]) < current_version
        ]
        staging_dirs, commit_files = (
            self._storage.children(f"{self.folder}/{subdir}")
            for subdir in ("staging", "receipts")
        )
        # Writes are serialized, so data staged before the last commit was orphaned by a killed run.
        last_commit_time = max(
            (commit_file.modified for commit_file in commit_files), default=0
        )
        orphaned_dirs = [
            entry for entry in staging_dirs if 0 < entry.modified < last_commit_time
        ]
        retired_files = filter(
            self._storage.exists, self._retired(self._version_folder(current_version))
        )
        return [*(entry.path for entry in old_versions + orphaned_dirs), *retired_files]

    def _retired(self, location: str) -> list[str]:
        """List the files in a table version that later batches have replaced."""
        manifests = self._storage.matches(f"{escape_glob(location)}/*/{_RETIRED_FILE}")
        relative_paths = (
            path
            for manifest in manifests
            for path in json.loads(self._storage.read_text(manifest.path))
        )
        return [f"{location}/{path}" for path in relative_paths]

    def _read_current(self, location: str, schema: StructType) -> DataFrame:
        """Read a table version, excluding its retired files."""
        while True:
            retired_files = self._retired(location)
            df = self._read_folder(location, schema)
            # Retry if a merge was published concurrently: the listing may or may not include it.
            if retired_files == self._retired(location):
                return df.filter(self._outside(retired_files)) if retired_files else df

    def _outside(self, files: Sequence[str]) -> str:
        """Build a SQL predicate that makes Spark skip the given files."""
        uris = ", ".join(quote_literal(self._storage.uri(path)) for path in files)
        return f"_metadata.file_path NOT IN ({uris})" if files else "true"

    def _register(self, hiding: str | None = None) -> None:
        if not self.name:
            return
        location = self.location()
        schema = self._schema_of(location)
        retired_files = self._retired(location)
        if not retired_files and not hiding:
            register_table(self.spark, self.name, self.folder, location, schema)
            return
        query = (
            f"SELECT {', '.join(map(quote, schema.names))} FROM parquet.{quote(location)} "
            f"WITH ('recursiveFileLookup' = 'true') WHERE {self._outside(retired_files)}"
        )
        if hiding:
            prefix = self._storage.uri(f"{location}/{hiding}") + "/"
            query += (
                f" AND NOT startswith(_metadata.file_path, {quote_literal(prefix)})"
            )
        register_view(self.spark, self.name, self.folder, query)

    def _location_for(self, rows: DataFrame) -> str:
        """Validate the rows' schema and return the append location, creating the table if needed."""
        if not self.exists():
            self._create(self._schema_for(rows))
        location = self.location()
        validate_schema(self._schema_for(rows), self._schema_of(location))
        return location

    def _versions(self) -> list[int]:
        names = (entry.name for entry in self._storage.children(self.folder))
        return sorted(
            int(match[1]) for match in map(_VERSION_PATTERN.fullmatch, names) if match
        )

    def _version_folder(self, version: int) -> str:
        return f"{self.folder}/v{version:06d}"

    def _create(self, schema: StructType) -> None:
        staging_dir = TempPath(self._storage, f"{self.folder}/staging", "schema")
        self._storage.write_text(f"{staging_dir.path}/{_SCHEMA_FILE}", schema.json())
        self._storage.move(staging_dir.path, self._version_folder(1))

    def _schema_for(self, rows: DataFrame) -> StructType:
        """Return the table schema to use for these rows."""
        return rows.schema

    def _schema_of(self, location: str) -> StructType:
        schema_json = self._storage.read_text(f"{location}/{_SCHEMA_FILE}")
        return StructType.fromJson(json.loads(schema_json))

    def _read_folder(self, folder: str, schema: StructType) -> DataFrame:
        return self.spark.read.load(folder, "parquet", schema, recursiveFileLookup=True)

    def _stage(
        self,
        rows: DataFrame,
        folders_by: Sequence[str] = (),
        check: Callable[[DataFrame], None] | None = None,
    ) -> TempPath:
        staging_dir = TempPath(self._storage, f"{self.folder}/staging", "rows")
        try:
            rows.write.parquet(staging_dir.path, partitionBy=list(folders_by))
            if check:
                check(
                    self._read_folder(staging_dir.path, rows.drop(*folders_by).schema)
                )
        except Exception:
            staging_dir.remove()
            raise
        return staging_dir

    def _publish_version(
        self,
        rows: DataFrame,
        batch: str,
        folders_by: Sequence[str] = (),
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        schema = self._schema_for(rows.drop(*folders_by))
        staging_path = self._stage(rows, folders_by, check).path
        self._storage.write_text(f"{staging_path}/{_SCHEMA_FILE}", schema.json())
        version = max(self._versions(), default=0) + 1
        self._publish(batch, [(staging_path, self._version_folder(version))])

    def _publish(
        self,
        batch: str,
        moves: Sequence[tuple[str, str]],
        notes: Sequence[Mapping[str, Any]] = (),
    ) -> None:
        """Commit the batch by writing its commit record, then apply its renames."""
        if validate_lease := _lock_validators.get(self.folder):
            validate_lease()
        commit_record = {
            "batch": batch,
            "recorded_at": time.time_ns() // 1000,
            "moves": list(moves),
            "notes": list(notes),
        }
        self._storage.publish_text(
            f"{self.folder}/pending/{batch}.json", json.dumps(commit_record)
        )
        self._finish_pending()

    def _finish_pending(self) -> None:
        for commit_file in self._storage.children(f"{self.folder}/pending"):
            if commit_file.is_hidden:
                continue
            for source, destination in json.loads(
                self._storage.read_text(commit_file.path)
            )["moves"]:
                if self._storage.exists(source):
                    self._storage.move(source, destination)
            self.register()
            self._storage.move(
                commit_file.path, f"{self.folder}/receipts/{commit_file.name}"
            )
