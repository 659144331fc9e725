"""Column expressions for video documents (rows with `snippet` and `statistics` structs)."""

from functools import reduce
from operator import getitem

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    flatten,
    lit,
    struct,
    to_json,
    transform,
    when,
)

from videolake.functions.counts import METRIC_FIELDS, service_count
from videolake.schemas import OPTIONAL_STAGED_COLUMNS, STAGED_FIELDS

REQUIRED_FIELDS = tuple(
    path for name, path in STAGED_FIELDS.items() if name not in OPTIONAL_STAGED_COLUMNS
)


def staged_columns() -> list[Column]:
    """Return the seven staged columns as raw strings, with null for missing fields."""
    return [col(path).alias(name) for name, path in STAGED_FIELDS.items()]


def metric_columns() -> list[Column]:
    """Return `views`, `likes` and `comments` as bigint columns."""
    return [
        service_count(col("statistics")[field]).alias(name)
        for name, field in METRIC_FIELDS.items()
    ]


def is_complete(document: Column | None = None) -> Column:
    """Check that `document` (default: the current row) has all required fields. Empty strings count as present."""
    all_present = lit(True)
    for path in REQUIRED_FIELDS:
        all_present &= _get_field(document, path).isNotNull()
    return all_present


def missing_fields(document: Column | None = None) -> Column:
    """Return the paths of required fields that are missing or null in `document` (default: the current row)."""
    return array_compact(
        array(
            *(
                when(_get_field(document, path).isNull(), path)
                for path in REQUIRED_FIELDS
            )
        )
    )


def missing_required_fields(documents: Column) -> Column:
    """Return the distinct paths of required fields missing from any document in the array."""
    incomplete_docs = F.filter(documents, lambda document: ~is_complete(document))
    return array_distinct(flatten(transform(incomplete_docs, missing_fields)))


def document_json(video_id: Column) -> Column:
    """Serialize the document as single-line JSON, omitting null fields and leaving non-ASCII text unescaped."""
    return to_json(
        struct(video_id.alias("id"), "snippet", "statistics"),
        {"ignoreNullFields": "true"},
    )


def _get_field(document: Column | None, path: str) -> Column:
    return col(path) if document is None else reduce(getitem, path.split("."), document)
