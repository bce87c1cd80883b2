"""Scores text quality with a small set of interpretable rules learned from labelled documents.

Every decision path in a shallow random forest is a candidate rule over the text statistics. A lasso
logistic regression selects and weights a few of them (Friedman and Popescu, "Predictive Learning
via Rule Ensembles", 2008). The model compiles to a single column expression, so scoring needs no
shuffle and no Python UDF.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count_if,
    exp,
    expr,
    get,
    greatest,
    inline,
    length,
    lit,
    size,
    struct,
    xxhash64,
)

from tillroll.llm.corpus import document_key, text_or_empty
from tillroll.llm.text_statistics import (
    CHARACTER_CLASSES,
    character_counts,
    hash_elements,
    let,
    non_blank_lines,
    count_duplicates,
    split_words,
)
from tillroll.scaling.scratch import materialize, materialize_with_metrics

_SHORT_WORD_CHARS = 3
_SEED = 1


@dataclass(frozen=True, order=True)
class Condition:
    """A threshold test on one statistic: ``>`` if ``above`` is true, otherwise ``<=``."""

    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold!r}D"


@dataclass(frozen=True, order=True)
class Rule:
    """A conjunction of conditions. Its string form is a Spark SQL predicate."""

    conditions: tuple[Condition, ...] = ()

    def narrowed(self, condition: Condition) -> "Rule":
        """Return a copy with ``condition``, replacing any with the same statistic and direction."""
        key = condition.statistic, condition.above
        others = (
            cond for cond in self.conditions if (cond.statistic, cond.above) != key
        )
        return Rule(tuple(sorted([*others, condition])))

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log-odds of good quality as the intercept plus the weights of matching rules."""

    intercept: float
    weighted_rules: tuple[tuple[Rule, float], ...] = ()

    def compile(self) -> Column:
        """Return the probability of good quality. Expects `text_statistics` fields as columns."""
        terms = (f"if({rule}, {weight!r}D, 0D)" for rule, weight in self.weighted_rules)
        return 1 / (1 + exp(-expr(" + ".join([f"{self.intercept!r}D", *terms]))))


@dataclass(frozen=True)
class Training:
    """Training hyperparameters. At most ``max_examples`` labelled documents are sampled by hash."""

    max_examples: int = 20_000
    trees: int = 16
    depth: int = 3
    penalty: float = 0.001


def text_statistics(text: Column) -> Column:
    """Return a struct of the numeric features that rules can test. All are 0 for an empty text."""

    def build_struct(words: Column, counts: Column) -> Column:
        n_chars = greatest(counts["in_words"] + counts["spaces"], lit(1))
        n_words = greatest(size(words), lit(1))
        short_words = F.filter(
            words, lambda word: length(word).between(2, _SHORT_WORD_CHARS)
        )
        consecutive_repeats = F.filter(words, lambda word, i: word == get(words, i - 1))
        lines = non_blank_lines(text)
        features = {
            "n_words": size(words),
            "word_length": counts["in_words"] / n_words,
            "short_words": size(short_words) / n_words,
            "repeated_words": count_duplicates(hash_elements(words)) / n_words,
            "stutters": size(consecutive_repeats) / n_words,
            "repeated_lines": let(
                lines, lambda arr: count_duplicates(arr) / (size(arr) + 1)
            ),
            **{name: counts[name] / n_chars for name in CHARACTER_CLASSES},
        }
        return struct(
            *(value.cast("double").alias(name) for name, value in features.items())
        )

    def compute_statistics(words: Column) -> Column:
        return let(
            character_counts(text, words), lambda counts: build_struct(words, counts)
        )

    return let(split_words(text), compute_statistics)


def fit_rules(
    documents: DataFrame, labels: DataFrame, config: Training = Training()
) -> RuleEnsemble:
    """Fit a rule ensemble on documents labelled 1 or 0 in ``labels`` (``doc_id``, ``label``).

    Other labels and null ids are ignored. Conflicting labels for an id are resolved by majority
    vote, with ties going to 1. If either class is missing, the model has no rules and scores every
    text with the smoothed positive rate, which is 0.5 if there are no examples at all.
    """
    examples, class_counts = materialize_with_metrics(
        _training_examples(documents, labels, config.max_examples),
        good=count_if(col("label") == 1),
        bad=count_if(col("label") == 0),
    )
    rules = (
        _extract_forest_rules(examples, config) if all(class_counts.values()) else []
    )
    if not rules:
        return RuleEnsemble(
            math.log((class_counts["good"] + 1) / (class_counts["bad"] + 1))
        )
    lasso = LogisticRegression(
        elasticNetParam=1.0, regParam=config.penalty, standardization=False, maxIter=40
    ).fit(_with_features(examples, [f"double({rule})" for rule in rules]))
    weights = lasso.coefficients.toArray().tolist()
    selected = [(rule, weight) for rule, weight in zip(rules, weights) if weight]
    return RuleEnsemble(
        lasso.intercept, tuple(sorted(selected, key=lambda pair: -abs(pair[1])))
    )


def score_quality(documents: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Compute a ``score`` from 0 to 1 per document, using only its text. Null counts as empty."""
    features = documents.select(
        "doc_id", inline(array(text_statistics(text_or_empty())))
    )
    return features.select("doc_id", model.compile().alias("score"))


def _training_examples(
    documents: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Return labels and statistics for at most ``limit`` documents, in deterministic order."""
    sampled_labels = (
        labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.round(avg("label")).alias("label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    texts = documents.select("doc_id", text_or_empty()).join(
        broadcast(sampled_labels), "doc_id"
    )
    statistics = inline(array(text_statistics(col("text"))))
    examples = materialize(texts.select(document_key(), "label", statistics))
    # A doc_id can match any number of rows, so apply the limit again after the join.
    return examples.distinct().orderBy(xxhash64("key")).limit(limit).drop("key")


def _extract_forest_rules(examples: DataFrame, config: Training) -> list[Rule]:
    feature_names = examples.drop("label").columns
    forest = RandomForestClassifier(
        numTrees=config.trees, maxDepth=config.depth, maxBins=128, seed=_SEED
    ).fit(_with_features(examples, feature_names))
    # PySpark's tree models do not expose their nodes, but the underlying JVM objects do.
    roots = (tree._java_obj.rootNode() for tree in forest.trees)
    return sorted(
        {
            rule
            for root in roots
            for rule in _extract_path_rules(root, feature_names, Rule())
        }
    )


def _extract_path_rules(
    node, feature_names: Sequence[str], parent_rule: Rule
) -> Iterator[Rule]:
    """Yield the decision path rule for every descendant of ``node``."""
    if node.numDescendants():
        split = node.split()
        name = feature_names[split.featureIndex()]
        threshold = split.threshold()
        for above, child in ((False, node.leftChild()), (True, node.rightChild())):
            rule = parent_rule.narrowed(Condition(name, above, threshold))
            yield rule
            yield from _extract_path_rules(child, feature_names, rule)


def _with_features(examples: DataFrame, feature_exprs: Sequence[str]) -> DataFrame:
    values = expr(f"array({', '.join(feature_exprs)})")
    return examples.select("label", array_to_vector(values).alias("features"))
