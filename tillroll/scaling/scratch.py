"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

A written result outlives the executors that computed it, ends the lineage of iterative jobs and
gives the optimizer its true size. Each application makes a folder of its own there, which goes
when the application ends.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from tillroll.storage import TempPath, Storage

_PREFIX = "tillroll-scratch"
_application_folders: dict[tuple[str, str], str] = {}
_application_folders_lock = Lock()
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path for this application, accessible to all executors."""
    return (
        f"{_scope_folder.get() or get_application_folder(spark)}/{prefix}-{uuid4().hex}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch data created in this context on exit. Use for steps of a long-running job."""
    scope_dir = TempPath(Storage(spark), get_application_folder(spark), "scope")
    token = _scope_folder.set(scope_dir.path)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        scope_dir.remove()


def is_scratch(path: str) -> bool:
    """Return whether the path is inside any application's scratch directory."""
    return f"/{_PREFIX}-" in path


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to scratch storage and return a DataFrame that reads them back."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_size(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like `materialize`, but also return the data size in bytes.

    Compression and dictionary encoding are disabled so the size on disk reflects the raw values.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "rows")
    rows.write.option("parquet.enable.dictionary", False).parquet(
        path, compression="none"
    )
    return spark.read.schema(rows.schema).parquet(path), Storage(spark).total_size(path)


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `materialize`, but also return the named aggregates of the materialized rows."""
    # An `Observation` would avoid this small read, but in Spark 4.1 it leaves the session unable
    # to serialize MLlib models that refer to it.
    materialized_df = materialize(rows)
    (values,) = materialized_df.agg(*aggregates.values()).collect()
    return materialized_df, dict(zip(aggregates, values))


def materialize_ordered(rows: DataFrame) -> DataFrame:
    """Like `materialize`, but preserve row order."""
    indexed_df = rows.withColumn("_place", monotonically_increasing_id())
    return materialize(indexed_df).orderBy("_place").drop("_place")


def get_application_folder(spark: SparkSession) -> str:
    """Get or create the application's scratch directory, which outlives every `scratch_scope`."""
    with _application_folders_lock:
        checkpoint_dir = _get_checkpoint_dir(spark)
        key = (spark.sparkContext.applicationId, checkpoint_dir)
        if key not in _application_folders:
            storage = Storage(spark)
            app_dir = TempPath(storage, storage.qualified(checkpoint_dir), _PREFIX)
            storage.make_folder(app_dir.path)
            app_dir.remove_at_exit()
            _application_folders[key] = app_dir.path
        return _application_folders[key]


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-"))
    return sc.getCheckpointDir()
