"""Queries that run each corpus operator with production settings on a data directory's full tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    sha2,
    transform,
)

from tillroll.llm.corpus import read_benchmark, read_documents, read_labels
from tillroll.llm.decontamination import find_leaks
from tillroll.llm.encoding import tokenizer_file
from tillroll.llm.minhash import MinHash
from tillroll.llm.near_duplicates import near_duplicate_groups
from tillroll.llm.packing import split_into_pieces, pack_pieces
from tillroll.llm.quality_classifier import fit_rules, score_quality
from tillroll.llm.quality_rules import evaluate_corpus
from tillroll.llm.secret_scan import (
    MODEL_KIND,
    find_secrets,
    fit_secret_model,
    generate_training_samples,
)
from tillroll.llm.sentence_dedup import drop_repeated_sentences
from tillroll.llm.substring_dedup import drop_repeated_substrings
from tillroll.llm.token_counts import count_tokens
from tillroll.llm.token_files import read_token_files, write_token_files
from tillroll.scaling.scratch import new_scratch_path

TOKENIZER_FILENAME = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_TOKENS = 4096
TOKEN_LIMIT = 2048
QUALITY_SCORE_THRESHOLD = 0.7


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return sequence_layout(read_documents(spark, data_dir))


def sequence_layout(documents: DataFrame) -> DataFrame:
    """Pack documents into sequences and return each piece's position and token ID checksum."""
    pieces = split_into_pieces(
        documents, tokenizer_file(TOKENIZER_FILENAME), SEQUENCE_TOKENS, END_ID
    )
    return pack_pieces(_with_crc32(pieces), SEQUENCE_TOKENS)


def sentence_span_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sentence spans across the corpus, keeping the first occurrence."""
    return drop_repeated_sentences(read_documents(spark, data_dir))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag those over the token limit."""
    counts = count_tokens(
        read_documents(spark, data_dir), tokenizer_file(TOKENIZER_FILENAME)
    )
    over_limit = (col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks", "n_widenings"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, distances to the corpus's languages, and quality verdict."""
    return evaluate_corpus(read_documents(spark, data_dir))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of 400 bytes or more; return counts and the remaining ``text``.

    Characters split by a removal become U+FFFD in ``text``, while the digest covers the raw bytes.
    ``n_copied`` counts removed bytes that duplicate an earlier document, and is 0 for originals.
    """
    documents = read_documents(spark, data_dir)
    return drop_repeated_substrings(
        documents, min_bytes=400, count_copied=True
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "make_valid_utf8(string(kept)) AS text",
        "n_copied",
    )


def bit_packed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files, then read back each document's position and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(
        read_documents(spark, data_dir),
        output_dir,
        tokenizer_file(TOKENIZER_FILENAME),
        END_ID,
    )
    return _with_crc32(read_token_files(spark, output_dir))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all secret spans per document, with counts and a digest of the regex matches."""
    documents = read_documents(spark, data_dir)
    secrets = find_secrets(
        documents, fit_secret_model(generate_training_samples(documents))
    )
    counts = (
        expr(f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}")
        for kind in ("assign", "access", "hex")
    )
    pattern_spans = F.filter("spans", lambda span: span["kind"] != MODEL_KIND)
    digest = sha2(_format_spans(pattern_spans), 256).alias("base_sha256")
    return secrets.select(
        "doc_id", *counts, digest, _format_spans(col("spans")).alias("spans")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document using rules fitted with a quarter of the labels held out."""
    documents = read_documents(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    train_labels = (
        read_labels(spark, data_dir)
        .filter(~held_out)
        .selectExpr("doc_id", "quality AS label")
    )
    scores = score_quality(documents, fit_rules(documents, train_labels))
    predicted = (col("score") >= QUALITY_SCORE_THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark passages and list the matching items."""
    leaks = find_leaks(read_documents(spark, data_dir), read_benchmark(spark, data_dir))
    return leaks.selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "bigint(size(leaks)) AS n_items",
        "array_join(CAST(leaks.item_id AS array<string>), ',') AS items",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking texts that share 85% of their five-word shingles."""
    return near_duplicate_groups(read_documents(spark, data_dir), MinHash(percent=85))


def _with_crc32(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", crc32("ids")).drop("ids")


def _format_spans(spans: Column) -> Column:
    formatted = transform(
        spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(formatted, ",")
