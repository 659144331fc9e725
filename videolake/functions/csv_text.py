"""Parsing of entire CSV files stored in a string column, since `from_csv` only handles a single record.

Uses the staging dialect: comma delimiters, LF or CRLF line endings, and double-quoted fields that may contain
doubled quotes, commas and line breaks. Backslash is not an escape character.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring,
    transform,
    when,
)

# Possessive quantifiers keep matching linear and non-recursive regardless of field length.
_FIELD = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_NEXT_RECORD = rf"\G({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"
_NEXT_FIELD = rf"\G({_FIELD}),"


def strip_bom(content: Column) -> Column:
    """Remove the leading byte order mark (BOM) that spreadsheet programs add."""
    return regexp_replace(content, r"\A\uFEFF", "")


def split_csv_records(content: Column) -> Column:
    """Split CSV content into records in file order, dropping line terminators and blank lines."""
    return array_remove(regexp_extract_all(content, lit(_NEXT_RECORD), 1), "")


def csv_fields(record: Column) -> Column:
    """Split a record into unquoted fields, preserving whitespace."""
    fields = regexp_extract_all(concat(record, lit(",")), lit(_NEXT_FIELD), 1)
    return transform(fields, _unquote)


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)
