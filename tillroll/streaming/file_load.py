"""Streaming CSV ingestion: valid records go to the fact table and invalid ones are quarantined."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, size
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.ingest.conversion import convert_fields, with_invalid_fields
from tillroll.sources.csv_files import scan_sales_csv
from tillroll.sources.fact_table import FactTable
from tillroll.sources.tables import Table
from tillroll.streaming.increments import (
    DEFAULT_STREAM_CONFIG,
    Pace,
    start_foreach_batch,
)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def start_file_load_stream(
    source: str,
    fact_table: FactTable,
    quarantine: Table,
    checkpoint_dir: str,
    config: Pace = DEFAULT_STREAM_CONFIG,
) -> StreamingQuery:
    """Load each new file in ``source`` once. Files with an invalid header are logged and skipped.

    Unlike in the batch load, an invalid record does not fail the whole file. The stream only
    discovers paths and never reads file contents; the regular header-based CSV scan does that.
    """
    spark = fact_table.spark

    def process_batch(paths_df: DataFrame, batch_id: str) -> None:
        paths = [path for (path,) in paths_df.collect()]
        records_df = with_invalid_fields(
            scan_sales_csv(spark, paths, strict=False)
        ).persist()
        is_valid = size("bad_fields") == 0
        try:
            with fact_table.writing(wait=True), quarantine.writing(wait=True):
                fact_table.append(
                    convert_fields(records_df.filter(is_valid).drop("bad_fields")),
                    batch_id,
                )
                quarantine.append(records_df.filter(~is_valid), batch_id)
        finally:
            records_df.unpersist()

    new_files_df = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(**config.source_options)
        .load(source)
        .select("path")
    )
    return start_foreach_batch(new_files_df, process_batch, checkpoint_dir, config)


def build_landing_report(fact_table: FactTable, quarantine: Table) -> DataFrame:
    """Return the loaded row count, quarantined row count and loaded revenue per source file."""
    records_df = fact_table.read_with_origin().selectExpr(
        "source_file", "true AS loaded", "total_cost"
    )
    if quarantine.exists():
        records_df = records_df.union(
            quarantine.read().selectExpr("source_file", "false", "0")
        )
    return (
        records_df.filter("source_file IS NOT NULL")
        .groupBy("source_file")
        .agg(
            expr("count_if(loaded) AS loaded_rows"),
            expr("count_if(NOT loaded) AS quarantined_rows"),
            expr("double(sum(total_cost)) AS total_revenue"),
        )
    )
