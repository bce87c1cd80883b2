"""Streaming deduplication: append each sale once, no matter how late a duplicate arrives."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillroll.scaling.joins import Lookup, join_lookup
from tillroll.schema import SALE_COLUMNS
from tillroll.sources.fact_table import FactTable
from tillroll.streaming.increments import (
    DEFAULT_STREAM_CONFIG,
    Pace,
    read_sales_stream,
    start_foreach_batch,
)


def deduplicate_sales(
    incoming_df: DataFrame, existing_dfs: Sequence[DataFrame]
) -> DataFrame:
    """Return the distinct incoming sales that are not in any of ``existing_dfs``.

    Existing sales are filtered to the incoming transaction IDs before full rows are compared, and
    files outside those ID ranges are skipped.
    """
    sales_df = incoming_df.select(*SALE_COLUMNS)
    existing_df = reduce(
        DataFrame.union, (df.select(*SALE_COLUMNS) for df in existing_dfs)
    )
    incoming_ids = Lookup.of(sales_df.select("transaction_id").distinct())
    pruned_df = existing_df.filter(incoming_ids.covering_ranges("transaction_id"))
    matched_df = join_lookup(pruned_df, incoming_ids, ["transaction_id"], "semi")
    return sales_df.distinct().join(matched_df.distinct(), list(SALE_COLUMNS), "anti")


def start_new_sales_stream(
    source: str,
    target: FactTable,
    checkpoint_dir: str,
    config: Pace = DEFAULT_STREAM_CONFIG,
    *,
    extra_existing_dfs: Sequence[DataFrame] = (),
) -> StreamingQuery:
    """Append the incoming sales that are not already in ``target`` or ``extra_existing_dfs``.

    The job deduplicates against stored sales, so it keeps no streaming state that could outgrow
    the executors or would have to expire.
    """

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        with target.writing(wait=True):
            if not target.has_batch(batch_id):
                target.append(
                    deduplicate_sales(batch_df, [target.read(), *extra_existing_dfs]),
                    batch_id,
                )

    with target.writing(wait=True):
        target.create_if_absent()
    return start_foreach_batch(
        read_sales_stream(target.spark, source, config),
        process_batch,
        checkpoint_dir,
        config,
    )
