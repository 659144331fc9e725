"""Helpers for attaching results to an input DataFrame without column name collisions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, md5, struct, unhex

from videolake.operators.lookup import lookup_join


def content_hash(column_name: str = "text") -> Column:
    """Return a column's 128-bit MD5 hash for use as a join or grouping key. Null is treated as empty."""
    return unhex(md5(coalesce(col(column_name).cast("binary"), lit(b""))))


def pack_row_struct(
    df: DataFrame, extra_columns: Mapping[str, Column], exclude: tuple[str, ...] = ()
) -> DataFrame:
    """Nest all columns except `exclude` in a `row` struct, so `extra_columns` can be added without name collisions."""
    quoted_names = (
        "`" + name.replace("`", "``") + "`" for name in df.drop(*exclude).columns
    )
    return df.select(
        struct(*quoted_names).alias("row"),
        *(expr.alias(name) for name, expr in extra_columns.items())
    )


def join_results(
    df: DataFrame,
    join_keys: Mapping[str, Column],
    results: DataFrame,
    columns: Mapping[str, Column],
) -> DataFrame:
    """Left join the materialized `results` on `join_keys` and add `columns` computed from the joined row.

    The new columns overwrite any with the same names and can reference the other input columns as `row.NAME`.
    """
    joined = lookup_join(
        pack_row_struct(df, join_keys, tuple(columns)), results, list(join_keys)
    )
    return joined.select("row.*", *(expr.alias(name) for name, expr in columns.items()))


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Evaluate a struct once and add its fields as top-level columns, overwriting any with the same names."""
    field_names = df.select(struct_column).schema[0].dataType.fieldNames()
    return pack_row_struct(df, {"fields": struct_column}, tuple(field_names)).select(
        "row.*", "fields.*"
    )
