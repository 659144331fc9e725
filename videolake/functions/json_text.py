"""Strict parsing of JSON stored in a string column.

By default, `from_json` accepts single quotes and trailing content, and rejects an entire array if one element has
the wrong type. These helpers always return null for malformed JSON and isolate type mismatches to their element.
"""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    coalesce,
    concat,
    from_json,
    get_json_object,
    lit,
    map_keys,
    size,
    struct,
    to_json,
    transform,
    when,
)

from videolake.functions import json_slices
from videolake.functions.binding import bind

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}

# Random key, so the input cannot spoof it.
_SENTINEL = uuid4().hex

# Parses an array with the given element type, returning null on failure.
_ArrayParser = Callable[[str], Column]


def parse_json_strict(text: Column, data_type: str) -> Column:
    """Parse `text`, returning null unless the entire input is exactly one JSON value of `data_type`."""
    # The sentinel directly follows the first key only if the value has no trailing content.
    wrapped = concat(lit('{"parts":{"values":['), text, lit(f'],"{_SENTINEL}":[]}}}}'))

    def unwrap_if_valid(row: Column) -> Column:
        has_expected_keys = map_keys(row["parts"]) == lit(["values", _SENTINEL])
        values = row["parts"]["values"]
        return when(
            has_expected_keys & row["damage"].isNull() & (size(values) == 1), values[0]
        )

    return bind(
        from_json(
            wrapped,
            f"parts map<string, array<{data_type}>>, damage string",
            _STRICT_JSON_OPTIONS,
        ),
        unwrap_if_valid,
    )


def parse_response(body: Column, item_type: str) -> Column:
    """Parse a paginated response into a struct of `items` (see `parse_response_items`) and `nextPageToken`."""
    next_token = get_json_object(body, "$.nextPageToken")
    fallback = struct(
        _parse_per_element(_make_items_parser(body), item_type).alias("items"),
        next_token.alias("nextPageToken"),
    )
    return coalesce(
        parse_json_strict(
            body, f"struct<items: array<{item_type}>, nextPageToken: string>"
        ),
        fallback,
    )


def parse_response_items(body: Column, item_type: str) -> Column:
    """Parse a response's `items` as an array of `item_type`. Return null if the body is invalid or lacks the array."""
    return _parse_typed_elements(_make_items_parser(body), item_type)


def response_item_texts(body: Column, count: Column | None = None) -> Column:
    """Return a response's `items` as raw single-line JSON strings, or null where `parse_response_items` would.

    Values are preserved, except that non-ASCII characters are unescaped. Pass `count` if the items are already parsed.
    """

    def slices_or_fallback(expected_count: Column, slices: Column) -> Column:
        # Slicing only fails on excessive nesting or an escaped key. Fall back to the parser in those cases.
        return when(size(slices) == expected_count, slices).otherwise(
            _extract_raw_elements(_make_items_parser(body))
        )

    def extract_items(expected_count: Column) -> Column:
        slices = json_slices.elements(
            json_slices.extract_member(json_slices.to_unescaped_line(body), "items")
        )
        return when(
            expected_count.isNotNull(),
            bind(slices, lambda items: slices_or_fallback(expected_count, items)),
        )

    return bind(
        (
            array_size(parse_response_items(body, "struct<id: string>"))
            if count is None
            else count
        ),
        extract_items,
    )


def parse_json_array(text: Column, element_type: str) -> Column:
    """Parse a JSON array of `element_type`. Return null if the text is not a valid array."""
    return _parse_typed_elements(
        lambda data_type: parse_json_strict(text, f"array<{data_type}>"), element_type
    )


def _make_items_parser(body: Column) -> _ArrayParser:
    return lambda data_type: parse_json_strict(
        body, f"struct<items: array<{data_type}>>"
    )["items"]


def _parse_typed_elements(parse: _ArrayParser, element_type: str) -> Column:
    return coalesce(parse(element_type), _parse_per_element(parse, element_type))


def _parse_per_element(parse: _ArrayParser, element_type: str) -> Column:
    """Parse each element separately. This slower fallback runs only when single-pass parsing fails."""
    return transform(
        _extract_raw_elements(parse), lambda element: from_json(element, element_type)
    )


def _extract_raw_elements(parse: _ArrayParser) -> Column:
    # VARIANT keeps decimals exact and emoji unescaped, but rejects objects with duplicate keys.
    raw_elements = coalesce(
        transform(parse("variant"), lambda element: to_json(element)), parse("string")
    )
    return transform(raw_elements, lambda element: coalesce(element, lit("null")))
