"""Counts the tokens of documents of any length, without a shuffle."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from tillroll.llm.batches import batch_column, record
from tillroll.llm.corpus import text_or_empty
from tillroll.llm.encoding import ENCODING_SLICE_BYTES, load_encoder
from tillroll.llm.splicing import Chunking


def count_tokens(
    documents: DataFrame, tokenizer_path: str, chunking: Chunking = Chunking()
) -> DataFrame:
    """Return ``n_bytes`` and ``n_tokens`` per document, using the tokenizer at the given path.

    A text longer than one chunk is encoded in overlapping chunks that are spliced at stable
    boundaries; see `tillroll.llm.splicing`. The count always matches encoding the whole text
    at once, without added special tokens. ``n_chunks`` is the number of spliced chunks, and
    ``n_widenings`` the number of times an overlap was doubled. A null or empty text has no tokens.
    """
    counts = batch_column(
        partial(_counts, tokenizer_path, chunking),
        "struct<n_tokens: bigint, n_chunks: bigint, n_widenings: bigint>",
        text_or_empty(),
        slice_bytes=ENCODING_SLICE_BYTES,
    )
    n_bytes = octet_length(text_or_empty()).cast("bigint")
    counts_df = documents.select(
        "doc_id", n_bytes.alias("n_bytes"), counts.alias("counts")
    )
    return counts_df.select("doc_id", "n_bytes", "counts.*")


def _counts(tokenizer_path: str, chunking: Chunking, texts: pa.Array) -> pa.Array:
    encoder = load_encoder(tokenizer_path, chunking)
    is_single_chunk = pc.utf8_length(texts).to_numpy() <= chunking.chunk_chars
    n_tokens, n_widenings = np.zeros((2, len(texts)), np.int64)
    n_chunks = is_single_chunk.astype(np.int64)
    n_tokens[is_single_chunk] = np.diff(
        encoder.encode(texts.filter(is_single_chunk))[1]
    )
    for row in np.flatnonzero(~is_single_chunk):
        for chunk in encoder.splicer.parts(texts[row].as_py()):
            n_tokens[row] += len(chunk.ids)
            n_chunks[row] += 1
            n_widenings[row] += chunk.widenings
    return record(n_tokens=n_tokens, n_chunks=n_chunks, n_widenings=n_widenings)
