"""Writes a corpus as bit-packed token files, and reads it back.

A token folder contains:

    ids/         one file per shard, in the format of `tillroll.llm.bit_packing`
    documents/   Parquet: each document's shard, position within the shard and token count
    shards/      Parquet: each shard's file name and global token offset

Each task attempt writes its own file, and only the attempt that Spark commits is recorded in the
two tables. A lost executor can thus leave an orphaned file, but never wrong or duplicate ids. The
folder must be accessible to both Spark and PyArrow: a shared mount, HDFS, S3 or GCS.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, zeroifnull

from tillroll.llm.batches import (
    to_binary_array,
    map_partitions,
    sizes_to_offsets,
    slice_by_size,
)
from tillroll.llm.bit_packing import BitReader, BitWriter, required_bit_width
from tillroll.llm.corpus import document_key, text_or_empty
from tillroll.llm.encoding import ENCODING_SLICE_BYTES, load_encoder
from tillroll.llm.splicing import Chunking
from tillroll.llm.vocabularies import load_tokenizer
from tillroll.scaling.joins import join_lookup
from tillroll.scaling.ordering import rows_before, with_slices
from tillroll.storage import Storage, escape_glob

_INDEX_SCHEMA = (
    "doc_id bigint, shard int, file string, position bigint, n_tokens bigint"
)
_SHARD_SCHEMA = "shard int, file string, n_tokens bigint, start bigint"
_IDS_PER_READ = 1 << 20


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    block_ids: int = 65_536,
) -> None:
    """Write the token ids of all documents, each followed by ``end_id``, to a new token folder.

    Documents are sorted by ascending ``doc_id``, nulls last, with ties broken by a hash of the
    text. Every row is written, including duplicates; a null or empty text produces only
    ``end_id``. Fails if the folder already contains a corpus.
    """
    spark = documents.sparkSession
    storage = Storage(documents.sparkSession)
    max_id = max(end_id, *load_tokenizer(tokenizer_path).get_vocab().values())
    write_partition = partial(
        _write_shard,
        _ids_uri(storage, folder),
        tokenizer_path,
        end_id,
        required_bit_width(max_id + 1),
        block_ids,
    )
    # Sort before encoding, since range partitioning reads its input twice.
    texts = documents.select(
        col("doc_id").cast("bigint"), document_key(), text_or_empty()
    )
    ordered = with_slices(texts.select("doc_id", "text", "key.*"), ["id", "digest"])
    ordered = ordered.sortWithinPartitions("id", "digest").select(
        "doc_id", "text", "slice"
    )
    storage.make_folder(f"{folder}/ids")
    map_partitions(ordered, write_partition, _INDEX_SCHEMA).write.parquet(
        f"{folder}/documents"
    )

    by_shard = _read_table(spark, folder, "documents", _INDEX_SCHEMA).groupBy(
        "shard", "file"
    )
    # There is only one row per write task, so an unpartitioned window is safe.
    start = zeroifnull(F.sum("n_tokens").over(rows_before(Window.orderBy("shard"))))
    shards = by_shard.agg(F.sum("n_tokens").alias("n_tokens")).withColumn(
        "start", start
    )
    shards.write.parquet(f"{folder}/shards")


def read_token_files(
    spark: SparkSession, folder: str, where: str = "true"
) -> DataFrame:
    """Read the documents of a token folder as ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the total token count of all earlier documents, and ``ids`` are little-endian 32-bit
    integers. With a predicate on ``doc_id``, only the bytes of the matching documents are read.
    """
    index = _read_table(spark, folder, "documents", _INDEX_SCHEMA).filter(where)
    shards = _read_table(spark, folder, "shards", _SHARD_SCHEMA).select(
        "shard", "start"
    )
    entries = join_lookup(index, shards, ["shard"]).withColumn(
        "start", expr("start + position")
    )
    return map_partitions(
        entries.sortWithinPartitions("start"),
        partial(_read_documents, _ids_uri(Storage(spark), folder)),
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def _read_table(spark: SparkSession, folder: str, name: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(escape_glob(f"{folder}/{name}"))


def _ids_uri(storage: Storage, folder: str) -> str:
    """Return a PyArrow-compatible URI for the folder of bit-packed files."""
    return storage.uri(storage.qualified(f"{folder}/ids")).replace("s3a://", "s3://", 1)


def _write_shard(
    uri: str,
    tokenizer_path: str,
    end_id: int,
    bits: int,
    block_ids: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    fs, folder = FileSystem.from_uri(uri)
    for shard, shard_batches in groupby(
        filter(len, batches), lambda batch: batch["slice"][0].as_py()
    ):
        encoder = load_encoder(tokenizer_path, Chunking())
        file_name = f"{shard:06}-{uuid4().hex}.bits"
        with fs.open_output_stream(f"{folder}/{file_name}") as stream:
            writer = BitWriter(stream, bits, block_ids)
            for batch in shard_batches:
                sizes = pc.binary_length(batch["text"]).to_numpy()
                for row_slice in slice_by_size(sizes, ENCODING_SLICE_BYTES):
                    ids, offsets = encoder.encode(batch["text"][row_slice], end_id)
                    entries = {
                        "doc_id": batch["doc_id"][row_slice],
                        "shard": batch["slice"][row_slice],
                        "file": pa.repeat(file_name, len(offsets) - 1),
                        "position": writer.count + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                    }
                    writer.add(ids)
                    yield pa.record_batch(entries)
            writer.finish()


def _read_documents(
    uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, folder = FileSystem.from_uri(uri)
    runs = (run for batch in filter(len, batches) for run in _contiguous_batches(batch))
    for file_name, file_runs in groupby(runs, lambda run: run["file"][0].as_py()):
        with fs.open_input_file(f"{folder}/{file_name}") as file:
            reader = BitReader(file)
            for entries in file_runs:
                start, offsets = entries["position"][0].as_py(), sizes_to_offsets(
                    entries["n_tokens"]
                )
                ids = to_binary_array(
                    reader.read(start, start + int(offsets[-1])), offsets
                )
                yield entries.select(["doc_id", "start", "n_tokens"]).append_column(
                    "ids", ids
                )


def _contiguous_batches(entries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield runs of documents that are contiguous in one file and small enough to read at once."""
    shard, start, size = (
        entries[name].to_numpy() for name in ("shard", "start", "n_tokens")
    )
    is_discontinuous = (np.diff(shard) != 0) | (np.diff(start) != size[:-1])
    split_points = (
        np.flatnonzero(is_discontinuous | (np.diff(start // _IDS_PER_READ) != 0)) + 1
    )
    for first, end in pairwise([0, *split_points.tolist(), len(entries)]):
        yield entries[first:end]
