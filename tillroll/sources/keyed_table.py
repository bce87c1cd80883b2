"""A merge-on-read table with one row per key, supporting upserts and deletes without a rewrite."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tillroll.sources.catalog import register_view, quote
from tillroll.sources.tables import Table, generate_batch_name, validate_schema

MAX_PATCHES = 32

_CURRENT_ROWS_SQL = """
SELECT {columns} FROM {base} AS base LEFT ANTI JOIN {patches} AS patches USING ({key})
UNION ALL
SELECT {columns}
FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY patch DESC) AS _age FROM {patches})
WHERE _age = 1 AND NOT _removed
"""


class KeyedTable(Table):
    """A `Table` sorted by a unique, non-null ``key``.

    `upsert` writes only the changed rows, as a numbered patch alongside the base files, and reads
    resolve each key to its latest patch. While patches exist, the catalog entry is a view that
    applies the same merge. On reaching ``max_patches``, they are compacted into the base table.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str],
        name: str | None = None,
        max_patches: int = MAX_PATCHES,
    ):
        super().__init__(spark, folder, key, name)
        self.key = list(key)
        self._max_patches = max_patches

    def read(self) -> DataFrame:
        location = self.location()
        base_df = self._read_folder(location, self._schema_of(location))
        if not self._patch_count(location):
            return base_df
        patch_schema = (
            StructType([*base_df.schema])
            .add("_removed", "boolean")
            .add("patch", "long")
        )
        patches_df = self.spark.read.schema(patch_schema).parquet(
            _get_patch_dir(location)
        )
        query = self._current_rows(base_df.columns, "{base}", "{patches}")
        return self.spark.sql(query, base=base_df, patches=patches_df)

    def register(self) -> None:
        location = self.location()
        if not self.name or not self._patch_count(location):
            super().register()
            return
        columns = self._schema_of(location).fieldNames()
        base_table, patch_table = (
            f"parquet.{quote(path)}" for path in (location, _get_patch_dir(location))
        )
        register_view(
            self.spark,
            self.name,
            self.folder,
            self._current_rows(columns, base_table, patch_table),
        )

    def append(self, rows: DataFrame, batch: str | None = None) -> None:
        """Delegate to `upsert`, since keys must stay unique."""
        self.upsert(rows, batch)

    def upsert(
        self,
        rows: DataFrame,
        batch: str | None = None,
        *,
        remove: Column | bool = False,
    ) -> None:
        """Insert or update rows by key, deleting the keys for which ``remove`` is true.

        Creates the table if it does not exist. Replaying a committed batch name is a no-op.
        """
        self._patch(rows.withColumn("_removed", lit(remove)), batch)

    def swap(
        self, old_df: DataFrame, new_df: DataFrame, batch: str | None = None
    ) -> None:
        """Upsert ``new_df`` and delete the keys found only in ``old_df``, in a single commit."""
        upserts_df = new_df.withColumn("_removed", lit(False))
        patch_df = upserts_df.join(old_df.select(*self.key), self.key, "full").fillna(
            True, ["_removed"]
        )
        self._patch(patch_df.select(*upserts_df.columns), batch)

    def _patch(self, patch_df: DataFrame, batch: str | None) -> None:
        batch = batch or generate_batch_name("patch")
        if self.has_batch(batch):
            return
        patch_df = patch_df.sortWithinPartitions(*self.key)
        if not self.exists():
            self._publish_version(
                patch_df.filter("NOT _removed").drop("_removed"), batch
            )
            return
        location = self.location()
        patch_number = self._patch_count(location) + 1
        validate_schema(patch_df.drop("_removed").schema, self._schema_of(location))
        staging_path = self._stage(patch_df).path
        self._publish(
            batch, [(staging_path, f"{_get_patch_dir(location)}/patch={patch_number}")]
        )
        if patch_number >= self._max_patches:
            self.replace(self.read())

    def _patch_count(self, location: str) -> int:
        return len(self._storage.children(_get_patch_dir(location)))

    def _current_rows(
        self, columns: Sequence[str], base_table: str, patch_table: str
    ) -> str:
        return _CURRENT_ROWS_SQL.format(
            columns=", ".join(map(quote, columns)),
            key=", ".join(map(quote, self.key)),
            base=base_table,
            patches=patch_table,
        )


def _get_patch_dir(location: str) -> str:
    return f"{location}-patches"
