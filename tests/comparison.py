"""Helpers for order-insensitive row comparison and query plan inspection."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from videolake import catalog
from videolake.schemas import TABLE_SCHEMAS
from videolake.sources.lake import table_path


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the data lake tables registered as views."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(table_path(data_dir, name))
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def run_reference_sql(name: str, data_dir: str) -> list[dict]:
    """Run one of the library's SQL files in DuckDB and return the rows."""
    with connect(data_dir) as connection:
        return (
            connection.sql(catalog.load_sql_definitions()[name])
            .to_arrow_table()
            .to_pylist()
        )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by `explain("formatted")`."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def shuffled_bytes(collected: DataFrame) -> int:
    """Return the total uncompressed shuffle size. The DataFrame must have been collected with AQE disabled."""

    def sum_exchange_bytes(node) -> int:
        node_bytes = (
            node.metrics().apply("dataSize").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_bytes + sum(
            sum_exchange_bytes(node.children().apply(i))
            for i in range(node.children().size())
        )

    return sum_exchange_bytes(collected._jdf.queryExecution().executedPlan())


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `result` has the same column names, types and rows as `sql` returns in DuckDB."""
    actual = result.toArrow()
    with connect(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"unmatched: {(actual[len(expected) :] or expected[len(actual) :])[:3]}"


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    def floats_last_key(row: tuple) -> tuple:
        floats = [value for value in row if isinstance(value, float)]
        return [repr(value) for value in row if not isinstance(value, float)], floats

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=floats_last_key,
    )


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
