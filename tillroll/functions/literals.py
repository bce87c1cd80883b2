r"""Parse the Python literal in the product field of a point-of-sale export.

The field is a list of strings, such as ``['Tea', "Kid's Mug"]``, or a single string or integer.
The parser supports all quote styles, the ``u`` and ``r`` prefixes, implicit string concatenation,
arbitrary whitespace, a trailing comma and all escape sequences except ``\N{name}``. The patterns
use possessive quantifiers, so matching takes linear time and constant stack space for lists of
any length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    conv,
    create_map,
    decode,
    length,
    lit,
    lpad,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    substring,
    transform,
    unhex,
    when,
)

_WHITESPACE = r"[ \t\f\r\n]*+"
_HEX_ESCAPE = r"x\p{XDigit}{2}|u\p{XDigit}{4}|U00(?:0\p{XDigit}|10)\p{XDigit}{4}"
_ESCAPE = rf"\\(?:{_HEX_ESCAPE}|[0-7]{{1,3}}+|\r\n|[^xuUN])"
_RAW_ESCAPE = r"\\(?:\r\n|[\s\S])"


def _quoted_pattern(escape: str) -> str:
    """Build a regex that matches single-, double- and triple-quoted strings."""
    return "|".join(
        rf"{q * 3}(?:[^{q}\\]++|{q}(?!{q * 2})|{escape})*+{q * 3}"
        rf"|{q}(?!{q * 2})(?:[^{q}\\\r\n]++|{escape})*+{q}"
        for q in "'\""
    )


_STRING_PART = (
    f"(?:[uU]?(?:{_quoted_pattern(_ESCAPE)})|[rR](?:{_quoted_pattern(_RAW_ESCAPE)}))"
)
_STRING = f"(?:{_STRING_PART}{_WHITESPACE})++"
_LIST = rf"\[{_WHITESPACE}(?:{_STRING}{_WHITESPACE}(?:,{_WHITESPACE}|(?=\])))*+\]"
# Fast path: nearly all lists have this format and can be split without parsing each element.
_PLAIN_LIST = r"\['[^'\\\r\n]*+'(?:, '[^'\\\r\n]*+')*+\]"
_INTEGER = r"[+-]?(?:[1-9](?:_?[0-9])*+|0(?:_?0)*+)"
# Hexadecimal, octal and binary integers of up to 64 bits.
_PREFIXED_INTEGER = (
    r"0(?:[xX](?:_?\p{XDigit}){1,16}|[oO](?:_?[0-7]){1,21}|[bB](?:_?[01]){1,64})"
)

# Maps the characters after a backslash in a Python string literal to their decoded value.
_SIMPLE_ESCAPES = {
    "\\": "\\",
    "'": "'",
    '"': '"',
    "a": "\a",
    "b": "\b",
    "f": "\f",
    "n": "\n",
    "r": "\r",
    "t": "\t",
    "v": "\v",
    "\n": "",
    "\r": "",
    "\r\n": "",
}


def is_product_literal(text: Column) -> Column:
    """Check whether `parse_product_literal` accepts the text; cheaper than parsing it."""
    pattern = f"{_PLAIN_LIST}|{_LIST}|{_STRING}|{_INTEGER}|[+-]?{_PREFIXED_INTEGER}"
    return text.isNotNull() & _matches_fully(text, pattern)


def parse_product_literal(text: Column) -> Column:
    """Parse a literal into an array of product names, or null if it is invalid or unsupported."""
    strings = transform(regexp_extract_all(text, lit(_STRING), 0), _parse_string)
    return (
        when(text.rlike(rf"\A{_PLAIN_LIST}\z"), _parse_plain_list(text))
        .when(_matches_fully(text, f"{_LIST}|{_STRING}"), strings)
        .when(_matches_fully(text, _INTEGER), array(_parse_integer(text)))
        .when(
            _matches_fully(text, f"[+-]?{_PREFIXED_INTEGER}"),
            array(_parse_integer(_parse_prefixed_integer(text))),
        )
    )


def _parse_plain_list(text: Column) -> Column:
    """Split a plain list on single quotes, which cannot occur inside its elements."""
    inner = substring(text, 3, length(text) - 4)
    return split(replace(inner, lit("', '"), lit("'")), "'")


def _matches_fully(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{_WHITESPACE}(?:{pattern}){_WHITESPACE}\z")


def _parse_integer(text: Column) -> Column:
    return when(text.rlike("[1-9]"), regexp_replace(text, r"[^0-9-]", "")).otherwise(
        "0"
    )


def _parse_prefixed_integer(text: Column) -> Column:
    sign = regexp_extract(text, "-", 0)
    digits = regexp_replace(text, r"^[^0]*0.|[\s_]", "")
    bases = {"[xX]": 16, "[oO]": 8, "^[^0]*0[bB]": 2}
    values = (
        when(text.rlike(prefix), conv(digits, base, 10))
        for prefix, base in bases.items()
    )
    return concat(sign, coalesce(*values))


def _parse_string(string: Column) -> Column:
    parts = regexp_extract_all(string, lit(_STRING_PART), 0)
    return array_join(transform(parts, _parse_string_part), "")


def _parse_string_part(quoted: Column) -> Column:
    unquoted = regexp_extract(quoted, r"(?s)\A\w?('{3}|\"{3}|.)(.*)\1\z", 2)
    body = regexp_replace(unquoted, r"\r\n?", "\n")
    tokens = regexp_extract_all(body, lit(rf"[^\\]++|{_ESCAPE}"), 0)
    unescaped = array_join(transform(tokens, _decode_escape), "")
    return when(quoted.contains("\\") & ~quoted.rlike("^[rR]"), unescaped).otherwise(
        body
    )


def _decode_escape(piece: Column) -> Column:
    """Decode an escape sequence, leaving plain text and unknown escapes unchanged."""
    code = substr(piece, lit(2))
    escapes = create_map(
        *(lit(part) for entry in _SIMPLE_ESCAPES.items() for part in entry)
    )
    return (
        when(~piece.startswith("\\"), piece)
        .when(code.rlike("^[xuU]"), _decode_code_point(substr(piece, lit(3))))
        .when(code.rlike("^[0-7]"), _decode_code_point(conv(code, 8, 16)))
        .otherwise(coalesce(escapes[code], piece))
    )


def _decode_code_point(hex_code_point: Column) -> Column:
    byte_order_mark = lit("0000FEFF")
    return decode(
        unhex(concat(byte_order_mark, lpad(hex_code_point, 8, "0"))), "UTF-32"
    )
