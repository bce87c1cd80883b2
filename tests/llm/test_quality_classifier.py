"""Tests for the rule ensemble on held-out texts. Negatives are corrupted synthetic prose."""

import re

import pytest

from tests.llm.support import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tillroll.llm.quality_classifier import (
    Condition,
    Rule,
    RuleEnsemble,
    Training,
    fit_rules,
    score_quality,
)

CORRUPTIONS = [
    str.upper,
    lambda text: text.replace(" ", "$$$ "),
    lambda text: " ".join(word for word in text.split()[:20] for _ in range(9)),
]


def example(key: int) -> tuple[int, str]:
    """Generate a ``(doc_id, text)`` row, corrupting the text for every fourth key."""
    text = generate_text(40 + key % 90, key)
    return key, text if key % 4 else CORRUPTIONS[key % 3](text)


def make_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id bigint, label int")


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(200)]
    labels += [
        (None, 0),
        (1, None),
        (2, 7),
        (3, 1),
        (3, 0),
        (900, 0),
        (903, 1),
        (5000, 1),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*map(example, range(200)), *edge_case_rows()])
    )
    return fit_rules(docs, make_labels_df(spark, labels))


def test_classifies_held_out_texts_with_few_rules(spark, model):
    scores = score_quality(
        documents(spark, map(example, range(200, 400))), model
    ).collect()
    assert sum((score >= 0.7) == (doc_id % 4 > 0) for doc_id, score in scores) >= 196
    assert 0 < len(model.weighted_rules) <= 40
    assert any(len(rule.conditions) > 1 for rule, _ in model.weighted_rules)


def test_scores_edge_case_rows(spark, model):
    scores = score_quality(
        with_conflicting_columns(documents(spark, edge_case_rows())), model
    ).collect()
    assert len(scores) == len(edge_case_rows()) and all(
        0 <= row.score <= 1 for row in scores
    )
    assert dict(scores)[900] == dict(scores)[901]


def test_rules_compile_to_native_spark_expression(spark, capsys):
    length_rule = Rule((Condition("n_words", True, 0.5),)).narrowed(
        Condition("n_words", True, 2.0)
    )
    length_and_case_rule = length_rule.narrowed(Condition("capitals", False, 1e-05))
    assert str(length_and_case_rule) == "capitals <= 1e-05D AND n_words > 2.0D"
    docs = spark.sql(
        "VALUES (1, 'a b'), (2, 'a b c'), (3, 'A B C') AS texts(doc_id, text)"
    )
    scores = score_quality(
        docs, RuleEnsemble(-1.0, ((length_rule, 1.0), (length_and_case_rule, 2.0)))
    )
    assert dict(scores.collect()) == pytest.approx(
        {1: 0.268941, 2: 0.880797, 3: 0.5}, abs=1e-6
    )
    scores.explain()
    assert not re.search("Exchange|Python|Arrow|UDF", capsys.readouterr().out)


def test_single_class_predicts_smoothed_prior_of_capped_sample(spark):
    docs = documents(spark, map(example, range(30)))
    labels = [(doc_id, 1) for doc_id in range(30)]
    model = fit_rules(docs, make_labels_df(spark, labels), Training(max_examples=8))
    assert score_quality(docs, model).first().score == pytest.approx(9 / 10)


def test_empty_tables(spark):
    empty_df = documents(spark, [])
    model = fit_rules(empty_df, make_labels_df(spark, []))
    assert model == RuleEnsemble(0.0) and score_quality(empty_df, model).collect() == []
