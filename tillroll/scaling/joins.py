"""Skew-tolerant joins between a large DataFrame and a lookup table of unknown size."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
    width_bucket,
    xxhash64,
)

from tillroll.scaling.scratch import materialize_with_size
from tillroll.scaling.tasks import coalesce_to_target

# Session config key for the maximum size of a broadcast lookup, in uncompressed bytes.
BROADCAST_LIMIT_SETTING = "spark.tillroll.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 32 * 1024 * 1024

# Salting targets buckets of about 1 / _SALT_PARTS of the rows; keys that fill several are salted.
_SALT_PARTS = 1000
_COVERING_RANGES = 16


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table and its measured size, reusable across joins."""

    rows: DataFrame
    size_bytes: int

    @classmethod
    def of(cls, df: DataFrame) -> Self:
        """Materialize the DataFrame and measure its size."""
        return cls(*materialize_with_size(df))

    @property
    def is_small(self) -> bool:
        """Whether the lookup is small enough to broadcast to every executor."""
        conf = self.rows.sparkSession.conf
        limit = conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
        return self.size_bytes <= int(limit)

    def hinted(self) -> DataFrame:
        """Return the DataFrame, with a broadcast hint if small. Use for joins without hot keys."""
        return broadcast(self.rows) if self.is_small else self.rows

    def covering_ranges(self, col_name: str) -> Column:
        """Build a predicate of a few ranges covering all of the lookup's values in a numeric column.

        Unlike a join, the predicate is pushed down to the Parquet reader, which can then skip most
        of a large table whose files are sorted by the column.
        """
        col = F.col(col_name)
        low, high = self.rows.agg(F.min(col), F.max(col)).first()
        if low == high:
            return col.eqNullSafe(low)
        bucket = width_bucket(col, lit(low), lit(high), _COVERING_RANGES)
        ranges = self.rows.groupBy(bucket).agg(F.min(col), F.max(col)).collect()
        return reduce(or_, (col.between(start, end) for _, start, end in ranges))


def join_lookup(
    df: DataFrame, lookup: DataFrame | Lookup, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may have hot keys, to a lookup with an inner, left, semi or anti join.

    A small lookup is broadcast, which avoids shuffling ``df``. Otherwise both sides are shuffled,
    and every hot key is salted with the number of salts that the hottest key needs.
    """
    if isinstance(lookup, DataFrame):
        lookup = Lookup.of(lookup)
    salt_counts = {} if lookup.is_small else _estimate_salt_counts(df, on)
    if not salt_counts:
        return df.join(lookup.hinted(), list(on), how)
    num_salts = when(
        xxhash64(*on).isin(*salt_counts), max(salt_counts.values())
    ).otherwise(1)
    salted_df = df.withColumn("_salt", spark_partition_id() % num_salts)
    replicated_df = lookup.rows.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def _estimate_salt_counts(df: DataFrame, on: Sequence[str]) -> dict[int, int]:
    """Estimate the number of salts per hot key hash, using a fixed-size top-k sketch."""
    top_keys, row_count = (
        coalesce_to_target(df.select(xxhash64(*on).alias("key_hash")))
        .selectExpr(
            f"approx_top_k(key_hash, {_SALT_PARTS}, {3 * _SALT_PARTS})", "count(*)"
        )
        .first()
    )
    salt_counts = {
        key_hash: count * _SALT_PARTS // row_count for key_hash, count in top_keys
    }
    return {key_hash: count for key_hash, count in salt_counts.items() if count > 1}
