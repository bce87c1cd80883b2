"""Per-text statistics as built-in column expressions, with no shuffles or Python UDFs."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_prepend,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    shiftleft,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

CHARACTER_CLASSES = ("letters", "capitals", "digits", "spaces", "punctuation", "others")

# In Java regexes, whitespace is the space and the characters from tab to carriage return.
_WORD_PATTERN = r"\S+"
# Java matches listed Latin-1 characters with a bit set, several times faster than ranges or classes.
_COMMON_CHARS = "".join(filter(str.islower, map(chr, range(256)))) + r"\x20\t\n\x0B\f\r"
_CHARACTER_CLASS_PATTERNS = {
    "capitals": r"\p{Lu}\p{Lt}",
    "punctuation": r""".,;:?!'"()¿¡\p{Pd}\p{Pi}\p{Pf}…„。、，！？""",
    "symbols": r"#*$%&|<>",
    "digits": r"\p{N}",
    "letters": r"\p{Ll}\p{Lo}\p{Lm}\p{M}",
}


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once per row however often it is used.

    Spark would otherwise inline the expression at every reference, even inside lambdas that run
    once per word.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def split_words(text: Column) -> Column:
    """Split a text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(_WORD_PATTERN), 0)


def character_counts(text: Column, words: Column) -> Column:
    """Return a struct of code point counts for `CHARACTER_CLASSES`, ``in_words`` and ``symbols``.

    ``letters`` covers lowercase letters, caseless letters and combining marks.
    """

    def get_remaining_lengths(remaining: Column, patterns: list[str]) -> Column:
        """Return the text's length, then its length after removing each character class in turn."""
        if not patterns:
            return array(length(remaining))
        stripped = regexp_replace(remaining, f"[{patterns[0]}]+", "")
        return array_prepend(
            let(stripped, lambda x: get_remaining_lengths(x, patterns[1:])),
            length(remaining),
        )

    def build_counts(lengths: Column, in_words: Column) -> Column:
        counts = {
            name: lengths[i] - lengths[i + 1]
            for i, name in enumerate(_CHARACTER_CLASS_PATTERNS, 1)
        }
        counts["letters"] += in_words - lengths[1]
        counts["others"] = (
            counts["symbols"] + lengths[len(_CHARACTER_CLASS_PATTERNS) + 1]
        )
        counts |= {"spaces": lengths[0] - in_words, "in_words": in_words}
        return struct(*(count.alias(name) for name, count in counts.items()))

    return let(
        get_remaining_lengths(
            text, [_COMMON_CHARS, *_CHARACTER_CLASS_PATTERNS.values()]
        ),
        lambda lengths: let(
            length(concat_ws("", words)), lambda size: build_counts(lengths, size)
        ),
    )


def non_blank_lines(text: Column) -> Column:
    """Return the lines that contain a non-whitespace character."""
    return F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))


def hash_elements(values: Column) -> Column:
    """Hash each array element to 64 bits; hashes are much faster to compare than strings."""
    return transform(values, lambda value: xxhash64(value))


def count_duplicates(values: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return let(values, lambda arr: F.size(arr) - F.size(array_distinct(arr)))


def count_words_in_repeated_ngrams(words: Column, width: int) -> Column:
    """Count the words covered by n-grams of ``width`` words that occur more than once in the text.

    N-grams are compared by 64-bit hash, and only texts with a repeated n-gram are sorted.
    """

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def has_duplicate(ngram: Column, index: Column) -> Column:
            prev_hash, next_hash = (
                get(sorted_ngrams, index + step)["hash"] for step in (-1, 1)
            )
            return ngram["hash"].eqNullSafe(prev_hash) | ngram["hash"].eqNullSafe(
                next_hash
            )

        return sort_array(F.filter(sorted_ngrams, has_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        # The first n-gram has no predecessor, and `least` ignores the resulting null.
        increments = transform(
            starts, lambda start, i: least(start - get(starts, i - 1), lit(width))
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def count_from_hashes(hashes: Column) -> Column:
        ngrams = transform(
            hashes, lambda h, i: struct(h.alias("hash"), i.alias("start"))
        )
        starts = let(sort_array(ngrams), find_repeated_starts)
        return when(
            count_duplicates(hashes) > 0, let(starts, count_covered_words)
        ).otherwise(0)

    ngram_hashes = _window_hashes(hash_elements(words), 1, width)
    return when(F.size(words) > width, let(ngram_hashes, count_from_hashes)).otherwise(
        0
    )


def _window_hashes(hashes: Column, current_width: int, width: int) -> Column:
    """Extend window hashes from ``current_width`` to ``width`` words by repeated doubling."""
    if current_width == width:
        return hashes
    step = min(current_width, width - current_width)

    def combine_hashes(arr: Column) -> Column:
        left, right = (
            F.slice(arr, start, F.size(arr) - step) for start in (1, 1 + step)
        )
        # Each position in the window gets distinct shifts, so no two words cancel out under XOR.
        return zip_with(
            left, right, lambda a, b: a.bitwiseXOR(shiftleft(b, current_width))
        )

    return _window_hashes(let(hashes, combine_hashes), current_width + step, width)
