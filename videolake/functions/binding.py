"""Helpers that prevent Spark from evaluating an expensive expression, such as a parse, multiple times per row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def bind(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(expr)`, evaluating `expr` once regardless of how often `func` references it.

    Spark's subexpression elimination applies to projections, but not to filters, generators or CASE branches.
    """
    return transform(array(expr), func)[0]


def compute_once(expr: Column) -> Column:
    """Wrap `expr` so downstream filters do not recompute it. The result must be used as a top-level column.

    Predicate pushdown inlines a projected expression into every filter on it, but does not inline generator output.
    """
    return explode(array(expr))
