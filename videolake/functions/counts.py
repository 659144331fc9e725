"""Parsing and aggregation of view, like and comment counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

# Maps each engagement metric to its field in a document's `statistics` struct.
METRIC_FIELDS = {"views": "viewCount", "likes": "likeCount", "comments": "commentCount"}
METRICS = tuple(METRIC_FIELDS)


def staged_count(text: Column, count_type: str = "int") -> Column:
    """Parse a staged count, allowing a sign and surrounding whitespace. Return null on invalid input or overflow."""
    return when(text.rlike(r"\A\s*[+-]?[0-9]+\s*\z"), text.try_cast(count_type))


def service_count(text: Column) -> Column:
    """Parse a digits-only API count as a bigint. Return null on invalid input or overflow."""
    return when(text.rlike(r"\A[0-9]+\z"), text.try_cast("bigint"))


def total(count: Column | str) -> Column:
    """Sum the non-null counts as a bigint, returning 0 if there are none."""
    return coalesce(F.sum(count), lit(0))
