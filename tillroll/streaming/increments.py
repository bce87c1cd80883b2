"""Shared helpers for streaming jobs: the sales source and micro-batch processing."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillroll.scaling.scratch import scratch_scope
from tillroll.schema import ARRIVAL_SCHEMA


@dataclass(frozen=True)
class Pace:
    """Trigger, batch size and state settings for a streaming job.

    Without a trigger ``interval``, such as '1 minute', the job processes the available files and
    stops, which suits scheduled runs. A micro-batch contains at most ``max_files`` files. Stateful
    jobs use ``state_partitions`` partitions, by default the session's shuffle partition count;
    this number cannot change after the first run.
    """

    interval: str | None = None
    max_files: int = 1000
    state_partitions: int | None = None

    @property
    def source_options(self) -> dict[str, int | str]:
        """File source options. By default Spark ignores files over a week older than the newest."""
        return {"maxFilesPerTrigger": self.max_files, "maxFileAge": "3650000d"}


DEFAULT_STREAM_CONFIG = Pace()


def read_sales_stream(spark: SparkSession, source: str, config: Pace) -> DataFrame:
    """Stream incoming sales from the Parquet files in ``source`` and its subdirectories."""
    return (
        spark.readStream.schema(ARRIVAL_SCHEMA)
        .options(recursiveFileLookup=True, **config.source_options)
        .parquet(source)
    )


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    checkpoint_dir: str,
    config: Pace,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and a batch ID that is stable across replays.

    The batch ID includes the query ID that Spark stores in the checkpoint directory, so it differs
    between jobs that write to the same table.
    """

    def handle_batch(batch_df: DataFrame, epoch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope(batch_df.sparkSession):
            process_batch(batch_df, f"stream-{query_id}-{epoch_id}")

    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(handle_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .start()
    )
