"""Registers Parquet directories in the Spark catalog so they can be queried with SQL.

Entries are external tables or views, and each entry's comment records the directory that owns it.
Replacing an entry therefore never modifies data files or takes over an unrelated table's name.
"""

import logging
from threading import Lock

from pyspark.sql import SparkSession
from pyspark.sql.catalog import Table as CatalogEntry
from pyspark.sql.types import StructType

from tillroll.scaling.scratch import is_scratch

log = logging.getLogger(__name__)

_entries_lock = Lock()


class NameConflictError(RuntimeError):
    """The catalog already uses the name for other data."""


def register_table(
    spark: SparkSession, name: str, owner_dir: str, location: str, schema: StructType
) -> None:
    """Register ``name`` as a table over all files under ``location``, owned by ``owner_dir``."""
    table = _quote_qualified_name(name)
    with _entries_lock:
        entry = _get_catalog_entry(spark, name)
        if not _can_replace(entry, owner_dir):
            return
        # Update a compatible entry's location in place so SQL users never see the table missing.
        if _is_table_owned_by(entry, owner_dir) and _matches_schema(
            spark, table, schema
        ):
            spark.sql(f"ALTER TABLE {table} SET LOCATION {quote_literal(location)}")
            return
        if entry:
            spark.sql(
                f"DROP {'VIEW' if entry.tableType == 'VIEW' else 'TABLE'} {table}"
            )
        spark.sql(
            f"CREATE TABLE {table} ({schema.toNullable().toDDL()}) USING parquet "
            "OPTIONS (recursiveFileLookup true) "
            f"COMMENT {quote_literal(owner_dir)} LOCATION {quote_literal(location)}"
        )


def register_view(spark: SparkSession, name: str, owner_dir: str, query: str) -> None:
    """Register ``name`` as a view defined by ``query``, owned by ``owner_dir``."""
    view = _quote_qualified_name(name)
    with _entries_lock:
        entry = _get_catalog_entry(spark, name)
        if not _can_replace(entry, owner_dir):
            return
        if entry and entry.tableType != "VIEW":
            spark.sql(f"DROP TABLE {view}")
        spark.sql(
            f"CREATE OR REPLACE VIEW {view} COMMENT {quote_literal(owner_dir)} AS {query}"
        )


def quote(identifier: str) -> str:
    """Quote a single identifier for Spark SQL."""
    return "`" + identifier.replace("`", "``") + "`"


def quote_literal(value: str) -> str:
    """Quote a string literal for Spark SQL."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _quote_qualified_name(name: str) -> str:
    return ".".join(map(quote, name.split(".")))


def _get_catalog_entry(spark: SparkSession, name: str) -> CatalogEntry | None:
    """Return the catalog entry for ``name``, if any, creating its namespace if missing."""
    if spark.catalog.tableExists(_quote_qualified_name(name)):
        return spark.catalog.getTable(_quote_qualified_name(name))
    if namespace := name.rpartition(".")[0]:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {_quote_qualified_name(namespace)}")
    return None


def _can_replace(entry: CatalogEntry | None, owner_dir: str) -> bool:
    """Allow replacing scratch or same-owner entries; raise if two permanent tables share a name."""
    if (
        entry is None
        or entry.description == owner_dir
        or is_scratch(entry.description or "")
    ):
        return True
    if is_scratch(owner_dir):
        log.warning(
            "%s names a lasting table; the one in %s gets no name",
            entry.name,
            owner_dir,
        )
        return False
    raise NameConflictError(f"{entry.name} already names data outside {owner_dir}")


def _is_table_owned_by(entry: CatalogEntry | None, owner_dir: str) -> bool:
    return (
        entry is not None
        and entry.tableType != "VIEW"
        and entry.description == owner_dir
    )


def _matches_schema(spark: SparkSession, table: str, schema: StructType) -> bool:
    actual_columns = [row[:2] for row in spark.sql(f"DESCRIBE TABLE {table}").collect()]
    return actual_columns == [
        (field.name, field.dataType.simpleString()) for field in schema
    ]
