"""Tests for secret scanning. All credentials here are fake and grant no access."""

import random
import string

import pytest
from pyspark.sql.functions import lit, size

from tests.llm.support import (
    assert_filtered,
    assert_same_rows,
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tillroll.llm.secret_scan import (
    find_secrets,
    fit_secret_model,
    generate_training_samples,
    redact_secrets,
)

HEX_SECRET = "0123456789abcdef01234567"
ACCESS_KEY = "AKIA" + "MADEUP00" * 2
RANDOM_SECRET = "q7Zx9Kw2Vb4Jr8Ty1Xn6Gf3Q"
IDENTIFIERS = """
    AbstractRequestHandlerFactory get_default_timeout_value MAX_CONNECTION_BUFFER_SIZE
    createElementInstanceList org/docs/python/version2 user-session-cache-manager
    kalemidefigohunopurase ReadOnlyDatabaseAdapter2024
""".split()


@pytest.fixture(scope="module")
def model(spark):
    corpus = documents(
        spark,
        [
            *((doc_id, generate_text(300, doc_id)) for doc_id in range(60)),
            *edge_case_rows(),
        ],
    )
    return fit_secret_model(generate_training_samples(with_conflicting_columns(corpus)))


def collect_secret_spans(spark, model, texts) -> list[list[tuple]]:
    results = find_secrets(documents(spark, enumerate(texts)), model).collect()
    return [[tuple(span) for span in row.spans] for row in sorted(results)]


@pytest.mark.parametrize(
    "alphabet",
    [
        string.ascii_letters + string.digits + "+/",
        string.ascii_uppercase + "234567",
        string.ascii_lowercase + string.digits,
        "0123456789ABCDEF",
    ],
)
def test_held_out_random_strings_score_high(model, alphabet):
    rng = random.Random(1)
    keys = ["".join(rng.choices(alphabet, k=rng.randint(20, 48))) for _ in range(300)]
    assert sum(model.score(key) > model.min_bits for key in keys) >= 294


def test_held_out_identifiers_score_low(model):
    assert [name for name in IDENTIFIERS if model.score(name) > model.min_bits] == []


def test_detects_known_patterns_without_training(spark):
    untrained_model = fit_secret_model(generate_training_samples(documents(spark, [])))
    cases = {
        f'😀 Api_Key" = "{HEX_SECRET}"': [("assign", 2, 38), ("hex", 14, 38)],
        "password=short passwd:enough": [("assign", 15, 28)],
        "token: token: abcdefgh": [],
        "ſecret=abcdefgh toKen=abcdefgh token\t=abcdefgh": [],
        f"{ACCESS_KEY} {ACCESS_KEY[:-1]} {HEX_SECRET[:-1]} x{HEX_SECRET}": [
            ("access", 0, 20),
            ("hex", 66, 90),
        ],
        RANDOM_SECRET: [],
    }
    assert collect_secret_spans(spark, untrained_model, cases) == list(cases.values())


def test_model_adds_only_secrets_missed_by_patterns(spark, model):
    texts = [
        f"é {RANDOM_SECRET} {HEX_SECRET}",
        f"secret={RANDOM_SECRET}",
        " ".join(IDENTIFIERS),
    ]
    expected = [[("random", 2, 26), ("hex", 27, 51)], [("assign", 0, 31)], []]
    assert collect_secret_spans(spark, model, texts) == expected


def test_redaction_changes_only_secrets(spark, model):
    clean_rows = [row for row in edge_case_rows() if row[0] != 906]
    row_with_secrets = (1, f'é token = "{HEX_SECRET}" and {RANDOM_SECRET}.')
    docs = with_conflicting_columns(documents(spark, [*clean_rows, row_with_secrets]))
    assert_filtered(
        redact_secrets(docs, model, "#"),
        docs,
        [*clean_rows, (1, 'é token = "#" and #.')],
    )
    span_counts = find_secrets(docs, model).select("doc_id", size("spans"))
    assert_same_rows(span_counts, [*((doc_id, 0) for doc_id, _ in clean_rows), (1, 3)])


def test_redaction_updates_n_chars(spark, model):
    docs = documents(spark, [(1, f"é {HEX_SECRET * 9000}"), (2, None)]).withColumn(
        "n_chars", lit(7)
    )
    assert_same_rows(redact_secrets(docs, model, "#"), [(1, "é #", 3), (2, None, 7)])


def test_empty_input(spark, model):
    empty_df = documents(spark, [])
    assert (
        find_secrets(empty_df, model).collect()
        == []
        == redact_secrets(empty_df, model).collect()
    )
