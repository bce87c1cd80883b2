"""Detect credentials using known regex patterns and a random-string classifier.

Two character-level Markov models are trained on labelled samples: one on random strings and one on
ordinary identifiers. A long token is a secret if its log-likelihood ratio favours the random model.
"""

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    get,
    initcap,
    inline,
    left,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    regexp_replace,
    replace,
    right,
    sha2,
    size,
    struct,
    translate,
    unhex,
    upper,
    xxhash64,
)

from tillroll.llm.batches import batch_column
from tillroll.llm.corpus import text_or_empty

# Secret kind -> (regex, capture group of the value, minimum value length).
_SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
MODEL_KIND = "random"
_KINDS = [*_SECRET_PATTERNS, MODEL_KIND]

# Valid token characters, plus a space used as start-of-token padding.
_ALPHABET = " " + string.ascii_letters + string.digits + "+/_-"
_TOKEN_CLASS = "A-Za-z0-9+/_-"
_ENCODING_TABLE = bytes.maketrans(_ALPHABET.encode(), bytes(range(len(_ALPHABET))))
# A context needs about this many observations to outweigh its lower-order prior.
_PRIOR_WEIGHT = 50

# Words common in code identifiers and URLs that may be missing from prose.
_CODE_WORDS = """
    abstract account adapter api application async auth buffer build builder cache callback check
    class client com config connection content context controller count create data database
    default delete docs element error event exception factory field file format function get
    handler header home http id image impl index info initialize input instance item json key length
    lib list listener load local manager max message method min model module name node null number
    object options org output package page parse path process property provider public python query
    read request resource response result schema server service session set size source src state
    static status stream string system table test text thread timeout type update url user util
    value version view window write xml
""".split()


@dataclass(frozen=True, eq=False)
class SecretModel:
    """Character trigram log-likelihood ratios, in bits, of random strings versus identifiers.

    A token of at least ``min_length`` characters is a secret if its score exceeds ``min_bits``.
    """

    log_ratios: np.ndarray
    min_length: int = 20
    min_bits: float = 0.5

    def score(self, token: str) -> float:
        """Return the token's log-likelihood ratio in bits per character."""
        codes = _encode_chars(f"  {token}")
        return float(self.log_ratios[codes[:-2], codes[1:-1], codes[2:]].mean())


def fit_secret_model(samples: DataFrame) -> SecretModel:
    """Fit a model on all rows of ``samples``, using the ``text`` column and ``is_secret`` label.

    Rows with a null text or label are ignored, as are characters outside the token alphabet. The
    model detects nothing unless both classes are present.
    """
    padded = concat(lit("  "), regexp_replace("text", f"[^{_TOKEN_CLASS}]", ""))
    trigrams = explode(regexp_extract_all(padded, lit("(?=(...))"), 1))
    # Safe to collect: at most 2 * len(_ALPHABET)**3 rows (about 600,000) for any sample count.
    trigram_counts = (
        samples.dropna(subset=["text", "is_secret"])
        .select(col("is_secret").cast("boolean").cast("int"), trigrams.alias("triple"))
        .groupBy("is_secret", "triple")
        .count()
        .toArrow()
    )
    counts = np.zeros((2, *[len(_ALPHABET)] * 3))
    codes = _encode_chars("".join(trigram_counts["triple"].to_pylist())).reshape(-1, 3)
    counts[trigram_counts["is_secret"].to_numpy(), *codes.T] = trigram_counts[
        "count"
    ].to_numpy()
    identifier_probs, random_probs = map(_transition_probabilities, counts)
    has_both_classes = counts[0].any() and counts[1].any()
    return SecretModel(
        (np.log2(random_probs / identifier_probs) * has_both_classes).astype(np.float16)
    )


def generate_training_samples(
    documents: DataFrame, max_samples: int = 20_000
) -> DataFrame:
    """Generate synthetic samples for `fit_secret_model` when no hand-labelled data is available.

    Up to ``max_samples`` phrases are sampled from the corpus by hash and combined with common code
    words in typical identifier styles. Each phrase also yields a random string: its digest in a
    common key encoding.
    """
    # Sample about one document per ten phrases; hashing spreads the sample across the corpus.
    sample_modulus = max(1, 10 * documents.count() // max_samples)
    phrases = regexp_extract_all(
        "text", lit(r"(?<!\S)[A-Za-z]{1,30} [A-Za-z]{1,30}\b"), 0
    )
    sampled_phrases = (
        documents.select(text_or_empty())
        .filter(xxhash64("text") % sample_modulus == 0)
        .select(explode(phrases).alias("phrase"))
        .distinct()
        .orderBy(xxhash64("phrase"), "phrase")
        .limit(max_samples)
    )
    phrase = col("phrase")
    samples = (
        struct(_synthetic_identifier(phrase), lit(False)),
        struct(_synthetic_secret(phrase), lit(True)),
    )
    typed_samples = (
        sample.cast("struct<text: string, is_secret: boolean>") for sample in samples
    )
    return sampled_phrases.select(inline(array(*typed_samples)))


def find_secrets(documents: DataFrame, model: SecretModel) -> DataFrame:
    """Return each document's secret ``spans`` as (``kind``, ``start``, ``end``) structs.

    Offsets are in code points, with ``end`` exclusive. The kinds are ``assign`` (a full assignment
    such as ``token = "...``), ``access``, ``hex``, and ``random`` for model detections not covered
    by those patterns. Spans of the same kind never overlap. Spans are sorted by start, then by kind
    in the order above. A null or empty text has no spans.
    """
    spans = batch_column(
        partial(_find_secret_spans, model),
        "array<struct<kind: string, start: int, end: int>>",
        text_or_empty(),
    )
    return documents.select("doc_id", spans.alias("spans"))


def redact_secrets(
    documents: DataFrame, model: SecretModel, placeholder: str = "[REDACTED]"
) -> DataFrame:
    """Replace each secret value with ``placeholder``, merging overlapping values into one.

    The ``n_chars`` column, if present, is updated for redacted texts. A null text stays null.
    """
    text = col("row.text").cast("string")
    redacted = batch_column(partial(_redact_batch, model, placeholder), "string", text)
    df = documents.select(struct("*").alias("row")).withColumn("new", redacted)
    row = col("row").withField("text", coalesce("new", text))
    if "n_chars" in documents.columns:
        length = F.length("new").cast(documents.schema["n_chars"].dataType)
        row = row.withField("n_chars", coalesce(length, "row.n_chars"))
    return df.select(row.alias("row")).select("row.*")


def _synthetic_identifier(phrase: Column) -> Column:
    first_word, last_word = (
        _choose_by_hash(phrase, seed, lit(_CODE_WORDS)) for seed in (1, 2)
    )
    lower_phrase = lower(phrase)
    number = pmod(xxhash64(phrase), lit(2100)).cast("string")
    suffix = _choose_by_hash(
        phrase, 3, array(*[lit(None)] * 4, number, right(number, lit(1)))
    )
    lower_name = concat_ws(" ", first_word, lower_phrase, last_word, suffix)
    styles = [
        (lower_name, "_"),
        (lower_name, "-"),
        (lower_name, "/"),
        (lower_name, ""),
        (lower_phrase, ""),
    ]
    styles += [
        (initcap(lower_name), ""),
        (upper(lower_name), "_"),
        (upper(lower_phrase), ""),
    ]
    styles += [
        (
            concat_ws(
                " ",
                first_word,
                initcap(concat_ws(" ", last_word, lower_phrase, suffix)),
            ),
            "",
        )
    ]
    identifiers = (
        replace(words, lit(" "), lit(separator)) for words, separator in styles
    )
    return _choose_by_hash(phrase, 4, array(*identifiers))


def _synthetic_secret(phrase: Column) -> Column:
    digest = sha2(phrase, 256)
    base64 = F.base64(unhex(digest))
    stripped_base64 = translate(base64, "+/", "")
    encodings = [digest, upper(digest), base64, translate(base64, "+/", "-_")]
    encodings += [stripped_base64, upper(stripped_base64), lower(stripped_base64)]
    return left(_choose_by_hash(phrase, 5, array(*encodings)), lit(32))


def _choose_by_hash(phrase: Column, seed: int, choices: Column) -> Column:
    return get(choices, pmod(F.hash(phrase, lit(seed)), size(choices)))


def _encode_chars(text: str) -> np.ndarray:
    return np.frombuffer(text.encode().translate(_ENCODING_TABLE), np.uint8)


def _transition_probabilities(counts: np.ndarray) -> np.ndarray:
    """Estimate P(character | context), smoothed towards lower-order contexts."""
    prior = (
        _transition_probabilities(counts.sum(0))
        if counts.ndim > 1
        else 1 / len(_ALPHABET)
    )
    return (counts + _PRIOR_WEIGHT * prior) / (
        counts.sum(-1, keepdims=True) + _PRIOR_WEIGHT
    )


@dataclass(frozen=True)
class _Secret:
    kind: str
    start: int
    value_start: int
    end: int


def _scan_texts(
    model: SecretModel, texts: pa.Array
) -> Iterator[tuple[int, str, list[_Secret]]]:
    """Yield (row index, text, secrets) for each text that contains a secret."""
    token_pattern = f"[{_TOKEN_CLASS}]{{{model.min_length},}}"
    # Arrow's regex matcher returns no offsets, but cheaply filters out most texts.
    prefilter_pattern = "|".join(
        [
            token_pattern,
            *(f"(?:{pattern})" for pattern, _, _ in _SECRET_PATTERNS.values()),
        ]
    )
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, prefilter_pattern)
    ).to_pylist():
        text = texts[row].as_py()
        secrets = [
            _Secret(kind, match.start(), match.start(group), match.end())
            for kind, (pattern, group, min_length) in _SECRET_PATTERNS.items()
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match[group]) >= min_length
        ]
        is_covered = np.zeros(len(text), bool)
        for secret in secrets:
            is_covered[secret.start : secret.end] = True
        secrets += [
            _Secret(MODEL_KIND, match.start(), *match.span())
            for match in re.finditer(token_pattern, text)
            if not is_covered[slice(*match.span())].all()
            and model.score(match[0]) > model.min_bits
        ]
        if secrets:
            yield row, text, sorted(
                secrets, key=lambda s: (s.start, _KINDS.index(s.kind))
            )


def _find_secret_spans(model: SecretModel, texts: pa.Array) -> pa.Array:
    spans = [[]] * len(texts)
    for row, _, secrets in _scan_texts(model, texts):
        spans[row] = [(secret.kind, secret.start, secret.end) for secret in secrets]
    span_type = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
    return pa.array(spans, pa.list_(span_type))


def _redact_batch(model: SecretModel, placeholder: str, texts: pa.Array) -> pa.Array:
    """Return the redacted texts, with null for texts that contain no secrets."""
    redacted = [None] * len(texts)
    for row, text, secrets in _scan_texts(model, texts):
        parts, cursor = [], 0
        for start, end in sorted(
            (secret.value_start, secret.end) for secret in secrets
        ):
            if start >= cursor:
                parts += [text[cursor:start], placeholder]
            cursor = max(cursor, end)
        redacted[row] = "".join([*parts, text[cursor:]])
    return pa.array(redacted, pa.string())
