"""Tests for the built-in queries and the corpus pipeline on the sample tables."""

import hashlib
import re
import zlib
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.support import (
    assert_same_rows,
    documents,
    library_ids,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_substring_dedup import brute_force_dedup, count_copied_bytes
from tests.support import assert_matches_sql
from tillroll.llm import queries
from tillroll.llm.__main__ import main
from tillroll.scaling.scratch import materialize


def table(data_dir: str, name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{name}.parquet").select(columns)
    return list(zip(*arrow_table.to_pydict().values()))


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.fixture(scope="module")
def sample(data_dir) -> list[tuple]:
    return sorted(table(data_dir, "documents", "doc_id", "text"))


@pytest.fixture(scope="module")
def encoded(sample) -> dict[int, list[int]]:
    return {doc_id: [*library_ids(text), 1] for doc_id, text in sample}


def test_near_duplicates_match_reference_sql(spark, data_dir):
    sql_path = Path(queries.__file__).with_name("statements") / "near_duplicates.sql"
    assert_matches_sql(
        queries.near_duplicates(spark, data_dir), sql_path.read_text(), data_dir
    )


def test_token_counts_via_cli(spark, data_dir, encoded, tmp_path):
    main(["token_counts", data_dir, str(tmp_path / "counts")])
    result_df = spark.read.parquet(str(tmp_path / "counts")).select(
        "doc_id", "n_tokens", "over_limit"
    )
    assert_same_rows(
        result_df,
        ((doc_id, len(ids) - 1, len(ids) > 2049) for doc_id, ids in encoded.items()),
    )


def test_packed_sequences_are_nearly_full(spark, data_dir, encoded):
    pieces = queries.packed_sequences(spark, data_dir).collect()
    expected = [
        (
            doc_id,
            start // 4096,
            start,
            len(ids[start : start + 4096]),
            checksum(ids[start : start + 4096]),
        )
        for doc_id, ids in encoded.items()
        for start in range(0, len(ids), 4096)
    ]
    assert_same_rows((row[:5] for row in pieces), expected)
    assert (
        len({row.sequence_id for row in pieces})
        < 1.01 * sum(map(len, encoded.values())) / 4096
    )


def test_bit_packed_tokens(spark, data_dir, encoded):
    offsets = np.cumsum([0, *map(len, encoded.values())]).tolist()
    docs_with_offsets = zip(encoded.items(), offsets)
    expected = [
        (doc_id, start, len(ids), checksum(ids))
        for (doc_id, ids), start in docs_with_offsets
    ]
    assert_same_rows(queries.bit_packed_tokens(spark, data_dir), expected)


def test_repeated_substrings(spark, data_dir, sample):
    copied_byte_counts = count_copied_bytes(sample, 400)
    expected = [
        (
            doc_id,
            size,
            size - len(deduped_bytes),
            len(spans),
            hashlib.sha256(deduped_bytes).hexdigest(),
            deduped_bytes.decode(errors="replace"),
            copied_byte_counts[doc_id],
        )
        for doc_id, size, spans, deduped_bytes in brute_force_dedup(sample, 400)
    ]
    assert_same_rows(queries.repeated_substrings(spark, data_dir), expected)


def test_repeated_substrings_returns_deduplicated_text(spark, tmp_path):
    # The texts are synthetic. "é" and "è" share their first UTF-8 byte, so it is removed too.
    shared_passage, shared_prefix, unique_text = (
        generate_text(80, seed) for seed in range(3)
    )
    texts = [
        f"Before<{shared_passage}>after",
        f"One[{shared_passage}]two",
        f"{shared_prefix}é",
        f"{shared_prefix}è",
        unique_text,
        None,
    ]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = sorted(queries.repeated_substrings(spark, str(tmp_path)).collect())
    expected_texts = ["Before<>after", "One[]two", "\ufffd", "\ufffd", unique_text, ""]
    assert [row.text for row in actual] == expected_texts
    assert actual[2].kept_sha256 == hashlib.sha256("é".encode()[1:]).hexdigest()


def test_secret_spans(spark, data_dir, sample):
    text_by_id = dict(sample)
    results = queries.secret_spans(spark, data_dir).collect()
    assert len(results) == len(sample) and any(row.n_assign for row in results)
    for row in results:
        assert row.n_hex == len(re.findall("[0-9a-f]{24,}", text_by_id[row.doc_id]))
        assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()


def test_quality_verdicts_match_labels(spark, data_dir):
    labels = dict(table(data_dir, "labels", "doc_id", "quality"))
    results = (
        queries.quality_verdicts(spark, data_dir).filter("NOT base_failed").collect()
    )
    is_correct = [
        row.kept == labels[row.doc_id] for row in results if row.doc_id in labels
    ]
    assert np.mean(is_correct) >= 0.99


def test_quality_scores_generalize_to_held_out_labels(spark, data_dir):
    labels = dict(table(data_dir, "labels", "doc_id", "quality"))
    scores = queries.quality_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in scores
    )
    held_out_rows = [row for row in scores if row.held_out and row.doc_id in labels]
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows]) >= 0.97
    )


def test_benchmark_leaks(spark, data_dir, sample):
    items = [text for (text,) in table(data_dir, "benchmark", "text")]
    exact_match_ids = {
        doc_id for doc_id, text in sample if any(item in text for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_leaks(spark, data_dir).collect()
        if row[1]
    }
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) <= 1.1 * len(exact_match_ids)
    )


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    (_, benchmark_text), *_ = table(data_dir, "benchmark", "item_id", "text")
    # The credential and the low-quality text are synthetic.
    rows = [
        (doc_id, generate_text(200, doc_id)) for doc_id in range(20)
    ] + edge_case_rows()
    rows += [
        (20, generate_text(200, 20).upper()),
        (21, f"{generate_text(200, 1)} More."),
    ]
    rows += [
        (22, f"{generate_text(400, 22)}\n{benchmark_text}"),
        (23, f"{generate_text(200, 23)} password=madeup123"),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows).withColumn("lang", lit("en"))
    )
    input_dtypes, stage_outputs = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, data_dir))
        stage_outputs.append(docs.collect())

    final_ids = [*range(20), 23, None, 903, 904, 904, 905]
    for output_rows, extra_ids in zip(
        stage_outputs, [[21, 22, 903, 903], [22], [], []]
    ):
        assert_same_rows(
            ([row.doc_id] for row in output_rows),
            ([doc_id] for doc_id in final_ids + extra_ids),
        )
    assert (23, f"{generate_text(200, 23)} password=[REDACTED]") in [
        row[:2] for row in stage_outputs[3]
    ]
    expected_token_count = sum(
        len(library_ids(row.text)) + 1 for row in stage_outputs[3]
    )
    assert sum(row.length for row in stage_outputs[4]) == expected_token_count


def test_pipeline_handles_empty_tables(spark, data_dir, tmp_path):
    for name in ("documents.parquet", "benchmark.parquet"):
        pq.write_table(
            pq.read_schema(f"{data_dir}/{name}").empty_table(), tmp_path / name
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
