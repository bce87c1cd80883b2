"""Helpers for small test corpora. All texts, and the language they use, are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillroll.llm.encoding import tokenizer_file

Row = tuple[int | None, str | None]

COMMON_WORDS = (
    "the of and to a in is that it for was on with as by be this are at from".split()
)
_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé ñor sch".split()

# Column names that the operators use internally, plus names that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "key row new node component kept count size seed start end spans data words verdict sketch "
    "shard slice id digest leads first length offset piece label score _salt _rank a.b"
).split()


def words(
    count: int, seed: int, common_words: Sequence[str] = COMMON_WORDS
) -> list[str]:
    """Generate random words, about a third of which are Zipf-distributed common words."""
    rng = random.Random(seed)
    weights = [1 / rank for rank in range(1, len(common_words) + 1)]
    return [
        (
            rng.choices(common_words, weights)[0]
            if rng.random() < 1 / 3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(3, 4)))
        )
        for _ in range(count)
    ]


def generate_text(
    count: int, seed: int, common_words: Sequence[str] = COMMON_WORDS
) -> str:
    """Generate ``count`` words of text, with ten words per sentence and four sentences per line."""
    tokens = words(count, seed, common_words)
    sentences = [
        " ".join(tokens[i : i + 10]).capitalize() + "." for i in range(0, count, 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 4]) for i in range(0, len(sentences), 4)
    )


def edge_case_rows() -> list[Row]:
    """Return rows covering nulls, blanks, duplicate rows and IDs, unusual characters and long texts."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c"),
        (None, None),
        (None, generate_text(90, 900)),
        *[(903, generate_text(120, 903))] * 3,
        (904, generate_text(80, 904)),
        (904, generate_text(80, 905)),
        (-7, "One"),
        (2**62, "İstanbul ΣΑΣ é 😀 抹茶 <|endoftext|> it's ~ \x00 \x1c 12"),
        (905, generate_text(15_000, 906)),
        (906, "x" * 40_000),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Row], id_column: str = "doc_id"
) -> DataFrame:
    """Create a three-partition DataFrame from ``(id, text)`` rows."""
    schema = pa.schema({id_column: pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = (
        lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMN_NAMES
    )
    return df.select("*", *extra_columns, create_map(lit("k"), lit(1)).alias("meta"))


def assert_same_rows(actual: DataFrame | Iterable, expected: Iterable) -> None:
    """Assert that both inputs have the same rows, counting duplicates and ignoring order."""
    actual_rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_counts, expected_counts = (
        Counter(repr(tuple(row)) for row in rows) for rows in (actual_rows, expected)
    )
    unexpected, missing = (
        [text[:200] for text in diff]
        for diff in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert (
        not unexpected and not missing
    ), f"surplus: {unexpected[:5]}, lacking: {missing[:5]}"


def assert_filtered(
    result_df: DataFrame, source_df: DataFrame, expected: Iterable[Row]
) -> None:
    """Assert that the expected rows remain, with the source schema and extra columns preserved."""
    assert result_df.dtypes == source_df.dtypes
    extra_values = tuple(source_df.first())[2:]
    assert_same_rows(result_df, [(*row, *extra_values) for row in expected])


def word_tokenizer_path() -> str:
    return tokenizer_file("word_bpe_49k.json")


@cache
def library_tokenizer(path: str) -> Tokenizer | SentencePieceProcessor:
    if path.endswith(".model"):
        return SentencePieceProcessor(model_file=path)
    return Tokenizer.from_file(path)


def library_ids(text: str | None, path: str | None = None) -> list[int]:
    """Return the token IDs from encoding the full text directly with the tokenizer library."""
    tokenizer = library_tokenizer(path or word_tokenizer_path())
    if isinstance(tokenizer, SentencePieceProcessor):
        return tokenizer.encode(text or "")
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()
