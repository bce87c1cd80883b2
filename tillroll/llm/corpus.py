"""Corpus readers and helpers for joining per-document results back to their source rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from tillroll.scaling.joins import Lookup, join_lookup
from tillroll.scaling.ordering import first_per_group

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_SCHEMA = "item_id bigint, text string"
LABEL_SCHEMA = "doc_id bigint, quality int, toxic int"

# Replaces null ids in keys so that documents without an id sort last.
NULL_ID_SENTINEL = 2**63 - 1


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training documents."""
    return spark.read.schema(DOCUMENT_SCHEMA).parquet(f"{data_dir}/documents.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items that must be excluded from the training data."""
    return spark.read.schema(BENCHMARK_SCHEMA).parquet(f"{data_dir}/benchmark.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the binary quality and toxicity labels, which cover a subset of the documents."""
    return spark.read.schema(LABEL_SCHEMA).parquet(f"{data_dir}/labels.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def document_key() -> Column:
    """Build a ``key`` that sorts by id and uses a hash to distinguish texts with the same id."""
    non_null_id = coalesce(col("doc_id").cast("bigint"), lit(NULL_ID_SENTINEL))
    return struct(
        non_null_id.alias("id"), xxhash64(text_or_empty()).alias("digest")
    ).alias("key")


def keyed_rows(documents: DataFrame) -> DataFrame:
    """Add a ``key`` and nest the input columns in a ``row`` struct to avoid name collisions."""
    return documents.select(document_key(), struct("*").alias("row"))


def join_texts(texts: DataFrame, lookup: DataFrame | Lookup) -> DataFrame:
    """Join ``texts`` to ``lookup`` on ``key`` and deduplicate to one row per key."""
    return first_per_group(join_lookup(texts, lookup, ["key"]), ["key"], ["key"])
