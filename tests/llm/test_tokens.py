"""Tests that encoding, splicing and counting match the tokenizer library on unchunked text."""

from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    assert_same_rows,
    documents,
    library_ids,
    library_tokenizer,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
    word_tokenizer_path,
)
from tillroll.llm import encoding
from tillroll.llm.encoding import Encoder, tokenizer_file
from tillroll.llm.splicing import Chunking, ChunkedEncoder
from tillroll.llm.token_counts import count_tokens
from tillroll.llm.vocabularies import load_tokenizer

# Fragments whose tokenization depends on the surrounding text.
FRAGMENTS = [
    *"a Z e r ' 's 're 'll . !? 7 42 ~ İ Σ ß 抹茶 😀 word <|endoftext|> <|endof text|>".split(),
    *[" ", " ", " ", "   ", "\n", "\r\n", "\t", "\x0b", "\x1c", "\x00", " ", " "],
    *["́", "̣", "ᄀ", "ᅡ", "y" * 50],
]
texts = st.lists(st.sampled_from(FRAGMENTS), min_size=40, max_size=160).map("".join)
parametrize_tokenizers = pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)


@cache
def loaded(name: str):
    return load_tokenizer(tokenizer_file(name))


@parametrize_tokenizers
@settings(max_examples=150, deadline=None, derandomize=True)
@given(text=texts, chunk=st.integers(20, 90), overlap=st.integers(1, 19))
def test_chunked_encoding_matches_full_text_encoding(name, text, chunk, overlap):
    encoder = ChunkedEncoder(loaded(name), Chunking(chunk, overlap))
    spliced_ids = [token_id for part in encoder.parts(text) for token_id in part.ids]
    assert spliced_ids == library_ids(text, tokenizer_file(name))


@parametrize_tokenizers
@settings(max_examples=60, deadline=None, derandomize=True)
@given(batch=st.lists(texts | st.text(max_size=30), max_size=5))
def test_batch_encoding_matches_per_text_encoding(name, batch):
    encoder = Encoder(loaded(name), Chunking())
    ids, offsets = encoder.encode(
        pa.array(["left out", *batch], pa.string())[1:], end_id=1
    )
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [[*library_ids(text, tokenizer_file(name)), 1] for text in batch]


def test_unicode_whitespace_encoding_matches_library():
    spaces = [
        *filter(str.isspace, map(chr, range(0x3001))),
        "\u180e",
        "\u200b",
        "\ufeff",
    ]
    batch = [
        f"{space}AΣ{space}b{space * 2}\u0301e{space}'s{space}!{space}7{space}"
        for space in spaces
    ]
    ids, offsets = Encoder(load_tokenizer(word_tokenizer_path()), Chunking()).encode(
        pa.array(batch)
    )
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == list(map(library_ids, batch))


def test_word_cache_eviction_bounds_size_and_preserves_results(monkeypatch):
    monkeypatch.setattr(encoding, "_CACHED_WORDS", 100)
    encoder = Encoder(load_tokenizer(word_tokenizer_path()), Chunking())
    for seed in range(6):
        text = generate_text(200, seed)
        assert encoder.encode(pa.array([text]))[0].tolist() == library_ids(text)
        assert 0 < len(encoder._known) <= 300


def test_overlap_inside_long_word_is_widened():
    text = f"{generate_text(30, 1)} {'z' * 700} {generate_text(300, 2)}"
    parts = list(
        ChunkedEncoder(
            library_tokenizer(word_tokenizer_path()), Chunking(600, 150)
        ).parts(text)
    )
    assert parts[0].widenings > 0 and len(parts) > 3
    assert not any(part.widenings for part in parts[1:])


@parametrize_tokenizers
def test_counts_tokens_for_edge_case_rows(spark, name):
    rows = edge_case_rows()
    path = tokenizer_file(name)
    docs_df = with_conflicting_columns(documents(spark, rows))
    counts = count_tokens(docs_df, path).collect()
    expected = [
        (doc_id, len((text or "").encode()), len(library_ids(text, path)))
        for doc_id, text in rows
    ]
    assert_same_rows((row[:3] for row in counts), expected)
    counts_by_id = {row.doc_id: row for row in counts}
    assert counts_by_id[905].n_chunks > 2 and counts_by_id[906].n_widenings > 0


def test_empty_input_returns_no_counts(spark):
    assert count_tokens(documents(spark, []), word_tokenizer_path()).collect() == []
