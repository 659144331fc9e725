"""Fixtures for the training-data operators."""

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, lit

# Column names that collide with the operators' internal columns or require escaping.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "fields",
        "key",
        "content",
        "count",
        "size",
        "number",
        "changes",
        "label",
        "words",
        "seed",
        "group",
    ),
    *("_salt", "_blocks", "_right_key", "a.b", "a`b"),
)


@pytest.fixture(scope="session")
def with_extras() -> Callable[..., DataFrame]:
    """Helper that adds columns an operator must tolerate: `CONFLICTING_COLUMNS`, a map column and any given names."""

    def add_extra_columns(df: DataFrame, *names: str) -> DataFrame:
        extra_cols = (
            lit("extra").alias(name)
            for name in (*CONFLICTING_COLUMNS, *names)
            if name not in df.columns
        )
        return df.select("*", create_map(lit("k"), lit(1)).alias("meta"), *extra_cols)

    return add_extra_columns


def preserves_extra_columns(rows: list) -> bool:
    """Return whether the extra columns are unchanged in all collected rows."""
    return all(
        row["meta"] == {"k": 1}
        and all(row[name] == "extra" for name in CONFLICTING_COLUMNS)
        for row in rows
    )
