"""Extraction of raw values from valid JSON text without parsing and reserializing them.

Parsing is lossy: it rounds long numbers and replaces unpaired surrogates. Slicing the text preserves every value
verbatim. Callers must ensure the JSON is valid, since this module does not validate it.
"""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    decode,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    unhex,
    when,
    zip_with,
)

from videolake.functions.binding import bind

# A regex cannot balance brackets, so the pattern is unrolled to this depth. Deeper nesting does not match.
MAX_DEPTH = 32

_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_PLAIN = r'[^"\[\]{}]*+'
_NESTED = reduce(
    lambda inner, _: rf"[\[{{]{_PLAIN}(?:(?:{_STRING}|{inner}){_PLAIN})*+[\]}}]",
    range(MAX_DEPTH),
    "(?!)",
)
_VALUE = rf'(?:{_STRING}|{_NESTED}|[^\s,"\[\]{{}}]++)'

# Matches non-ASCII Unicode escapes: complete surrogate pairs and non-surrogate code units.
_NON_ASCII_ESCAPES = (
    r"(?i)(?:\\ud[89ab]\w\w\\ud[c-f]\w\w|\\u(?!00[0-7]|d[89a-f])\w{4})++"
)

# This character never appears unescaped in valid JSON, so it is a safe placeholder for an escaped backslash.
_BACKSLASH_PLACEHOLDER = "\x01"


def extract_member(text: Column, key: str) -> Column:
    """Return the raw value of the object's last member with the unescaped `key`, or an empty string if absent."""
    member_pattern = (
        rf'\s*+(?:"{key}"\s*+:\s*+({_VALUE})|{_STRING}\s*+:\s*+{_VALUE})\s*+,?'
    )
    return regexp_extract(text, rf"^\s*+\{{(?:{member_pattern})*+\s*+\}}", 1)


def elements(text: Column) -> Column:
    """Return the raw text of each element in a JSON array."""
    return regexp_extract_all(text, lit(rf"\G\s*+[\[,]\s*+({_VALUE})"), 1)


def to_unescaped_line(text: Column) -> Column:
    """Collapse a JSON value to a single line and unescape its non-ASCII characters."""

    def decode_escapes(escapes: Column) -> Column:
        return decode(unhex(replace(escapes, lit("\\u"))), "UTF-16BE")

    def unescape_masked(masked: Column) -> Column:
        literals = split(masked, _NON_ASCII_ESCAPES)
        escapes = regexp_extract_all(masked, lit(_NON_ASCII_ESCAPES), 0)
        parts = zip_with(
            literals,
            escapes,
            lambda literal, escape: concat_ws("", literal, decode_escapes(escape)),
        )
        return replace(concat_ws("", parts), lit(_BACKSLASH_PLACEHOLDER), lit("\\\\"))

    def unescape_line(line: Column) -> Column:
        masked = replace(line, lit("\\\\"), lit(_BACKSLASH_PLACEHOLDER))
        return when(line.contains("\\u"), bind(masked, unescape_masked)).otherwise(line)

    # Line breaks inside JSON strings are escaped, so literal ones only occur between tokens.
    is_multiline = text.contains("\n") | text.contains("\r")
    return bind(
        when(is_multiline, regexp_replace(text, r"[\r\n]\s*+", "")).otherwise(text),
        unescape_line,
    )
