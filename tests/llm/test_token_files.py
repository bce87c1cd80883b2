"""Round-trip tests for bit-packed token files."""

from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException

from tests.llm.support import (
    assert_same_rows,
    documents,
    unpack_token_ids,
    library_ids,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
    word_tokenizer_path,
)
from tillroll.llm.bit_packing import BitReader, BitWriter, required_bit_width, pack_bits
from tillroll.llm.token_files import read_token_files, write_token_files


def test_bit_width_is_minimal_and_overflow_raises():
    assert [required_bit_width(size) for size in (1, 2, 3, 32_000, 65_536, 65_537)] == [
        1,
        1,
        2,
        15,
        16,
        17,
    ]
    with pytest.raises(ValueError, match="does not fit"):
        pack_bits(np.array([8]), 3)


@pytest.mark.parametrize("bits", range(1, 33))
def test_ranges_round_trip_at_every_bit_width(bits):
    rng = np.random.default_rng(bits)
    ids = np.r_[(1 << bits) - 1, rng.integers(0, 1 << bits, 499)].astype("<u4")
    packed_int = sum(int(value) << i * bits for i, value in enumerate(ids))
    assert pack_bits(ids, bits) == packed_int.to_bytes(-(-500 * bits // 8), "little")

    stream = pa.BufferOutputStream()
    writer = BitWriter(stream, bits, block_ids=77)
    for chunk in np.split(ids, [0, 10, 300]):
        writer.add(chunk)
    writer.finish()
    reader = BitReader(pa.BufferReader(stream.getvalue()))
    for start, end in [
        (0, 500),
        (500, 500),
        *np.sort(rng.integers(0, 501, (20, 2))).tolist(),
    ]:
        assert reader.read(start, end).tolist() == ids[start:end].tolist()
    with pytest.raises(IndexError):
        reader.read(499, 501)


@pytest.mark.parametrize("content", [b"", b"\0" * 100])
def test_rejects_incomplete_file(content):
    with pytest.raises(ValueError, match="not a finished"):
        BitReader(pa.BufferReader(content))


def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path):
    rows = [*edge_case_rows(), *((i * 7 % 60, generate_text(30, i)) for i in range(60))]
    corpus_dir = tmp_path / "new corpus"
    docs_df = with_conflicting_columns(documents(spark, rows))
    write_token_files(
        docs_df, str(corpus_dir), word_tokenizer_path(), end_id=1, block_ids=1000
    )
    # Simulate an orphaned file from a task attempt on a lost executor.
    (corpus_dir / "ids" / "000000-stray.bits").write_bytes(b"")

    actual = sorted(
        read_token_files(spark, str(corpus_dir)).collect(), key=lambda row: row.start
    )
    expected = [(doc_id, [*library_ids(text), 1]) for doc_id, text in rows]
    assert_same_rows(
        ((row.doc_id, unpack_token_ids(row.ids)) for row in actual), expected
    )
    non_null_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in actual] == [*non_null_ids, None, None]
    *starts, total_tokens = accumulate((row.n_tokens for row in actual), initial=0)
    assert [row.start for row in actual] == starts
    assert (
        2 * total_tokens
        < sum(path.stat().st_size for path in corpus_dir.glob("ids/*"))
        < 2.05 * total_tokens
    )

    filtered_df = read_token_files(
        spark, str(corpus_dir), where="doc_id IN (3, 5, 905)"
    )
    assert_same_rows(filtered_df, (row for row in actual if row.doc_id in (3, 5, 905)))
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(docs_df, str(corpus_dir), word_tokenizer_path(), end_id=1)


def test_empty_input_writes_empty_corpus(spark, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path), word_tokenizer_path(), end_id=1
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
