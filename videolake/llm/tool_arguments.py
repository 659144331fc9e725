"""Strict parsing, JSON Schema validation and canonical serialization of tool call arguments."""

import json
import operator
import re
from collections.abc import Iterator, Mapping
from decimal import Decimal

_TYPES = {
    "null": type(None),
    "boolean": bool,
    "number": Decimal,
    "string": str,
    "array": list,
    "object": dict,
}

# Maps each range or length keyword to (applicable type, measure function, comparison operator).
_LIMITS = {
    "minimum": (Decimal, Decimal, operator.ge),
    "maximum": (Decimal, Decimal, operator.le),
    "exclusiveMinimum": (Decimal, Decimal, operator.gt),
    "exclusiveMaximum": (Decimal, Decimal, operator.lt),
    "minLength": (str, len, operator.ge),
    "maxLength": (str, len, operator.le),
    "minItems": (list, len, operator.ge),
    "maxItems": (list, len, operator.le),
}
_VALIDATED_KEYWORDS = {
    "type",
    "enum",
    "const",
    "pattern",
    "anyOf",
    "items",
    "properties",
    "required",
    "additionalProperties",
}
_ANNOTATIONS = {"$schema", "title", "description", "default", "examples", "format"}


def parse_json(text: str) -> object:
    """Parse JSON with numbers as Decimals. Raises ValueError for invalid JSON, including duplicate keys and NaN."""

    def reject_duplicate_keys(pairs: list[tuple[str, object]]) -> dict:
        if len(members := dict(pairs)) < len(pairs):
            raise ValueError("A key is repeated.")
        return members

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON.")

    return json.loads(
        text,
        object_pairs_hook=reject_duplicate_keys,
        parse_float=Decimal,
        parse_int=Decimal,
        parse_constant=reject_constant,
    )


def canonical(value: object) -> str:
    """Serialize to canonical JSON: sorted keys, no whitespace, minimal escaping and losslessly normalized numbers."""
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{canonical(key)}:{canonical(value[key])}" for key in sorted(value)
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(canonical, value)) + "]"
    if isinstance(value, Decimal):
        return _canonical_number(value)
    return (
        json.dumps(value, ensure_ascii=False).encode(errors="backslashreplace").decode()
    )


def read_schema(schema: Mapping | bool) -> dict | bool:
    """Normalize a schema for `iter_violations`. Raises ValueError for unsupported keywords."""
    if isinstance(schema, Mapping):
        if (
            unsupported := schema.keys()
            - _VALIDATED_KEYWORDS
            - _LIMITS.keys()
            - _ANNOTATIONS
        ):
            raise ValueError(f"Unsupported schema keywords: {sorted(unsupported)}")
        subschemas = [
            schema.get("items", True),
            schema.get("additionalProperties", True),
            *schema.get("anyOf", ()),
        ]
        for subschema in [*subschemas, *schema.get("properties", {}).values()]:
            read_schema(subschema)
    return parse_json(json.dumps(schema))


def iter_violations(
    value: object, schema: dict | bool, path: str = "$"
) -> Iterator[str]:
    """Yield the JSON path and failing keyword of each schema violation in a parsed value."""
    if isinstance(schema, bool):
        yield from () if schema else [f"{path}: not allowed"]
        return
    yield from (
        f"{path}: {keyword}"
        for keyword in sorted(schema)
        if not _satisfies(value, keyword, schema[keyword])
    )
    if isinstance(value, dict):
        yield from (
            f"{path}.{name}: required"
            for name in schema.get("required", ())
            if name not in value
        )
        for name in sorted(value):
            subschema = schema.get("properties", {}).get(
                name, schema.get("additionalProperties", True)
            )
            yield from iter_violations(value[name], subschema, f"{path}.{name}")
    elif isinstance(value, list):
        for index, item in enumerate(value):
            yield from iter_violations(
                item, schema.get("items", True), f"{path}[{index}]"
            )


def _satisfies(value: object, keyword: str, constraint: object) -> bool:
    match keyword:
        case "type":
            return any(
                _has_type(value, name)
                for name in (
                    [constraint] if isinstance(constraint, str) else constraint
                )
            )
        case "enum":
            return canonical(value) in map(canonical, constraint)
        case "const":
            return canonical(value) == canonical(constraint)
        case "pattern":
            return (
                not isinstance(value, str) or re.search(constraint, value) is not None
            )
        case "anyOf":
            return any(
                not any(iter_violations(value, subschema)) for subschema in constraint
            )
        case _ if keyword in _LIMITS:
            value_type, measure, compare = _LIMITS[keyword]
            return not isinstance(value, value_type) or compare(
                measure(value), constraint
            )
    return True


def _has_type(value: object, type_name: str) -> bool:
    if type_name == "integer":
        return isinstance(value, Decimal) and value == value.to_integral_value()
    return isinstance(value, _TYPES[type_name])


def _canonical_number(number: Decimal) -> str:
    if not number:
        return "0"
    sign, digits, exponent = number.as_tuple()
    significant_digits = bytes(digits).rstrip(b"\0")
    normalized = Decimal(
        (
            sign,
            tuple(significant_digits),
            exponent + len(digits) - len(significant_digits),
        )
    )
    return format(normalized, "f" if -7 < normalized.adjusted() < 21 else "e")
