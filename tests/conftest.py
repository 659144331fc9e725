"""Shared SparkSession and test data fixtures."""

import os
from collections.abc import Callable, Iterable, Iterator

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tests.builders import TINY_LIMITS, write_lake, write_rows
from tests.odd_lake import make_edge_case_tables
from videolake.schemas import TABLE_SCHEMAS
from videolake.session import build_session, session_settings

pytest.register_assert_rewrite("tests.comparison")

# Each Hypothesis example runs a Spark job, so use few examples and batch many values into each.
settings.register_profile(
    "spark",
    max_examples=12,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "videolake-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.default.parallelism": "3",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a time zone with DST to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_lake() -> str:
    """Path to the smallest sample data lake."""
    return _sample_path("sf0.001")


@pytest.fixture(scope="session")
def medium_lake() -> str:
    """Path to a sample data lake with enough videos for accuracy tests."""
    return _sample_path("sf0.01")


@pytest.fixture(scope="session")
def odd_lake(spark, tmp_path_factory) -> str:
    """Path to a small data lake of edge cases: nulls, duplicates, malformed response bodies and unusual text."""
    return write_lake(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture
def make_lake(spark, tmp_path_factory) -> Callable[..., str]:
    """Factory that writes a data lake from the given table rows, leaving all other tables empty."""
    return lambda **tables: write_lake(tmp_path_factory.mktemp("lake"), tables)


@pytest.fixture(scope="session")
def frame(spark, tmp_path_factory) -> Callable[[str, Iterable], DataFrame]:
    """Factory that builds a Parquet-backed DataFrame from tuples or dicts, given a table name or DDL schema."""

    def make_df(schema: str, rows: Iterable) -> DataFrame:
        schema = TABLE_SCHEMAS.get(schema, schema)
        path = tmp_path_factory.mktemp("frame") / "rows.parquet"
        write_rows(path, schema, rows)
        return spark.read.schema(schema).parquet(str(path))

    return make_df


@pytest.fixture(scope="session")
def evaluate(frame) -> Callable[..., list]:
    """Helper that applies a column function to each input value and collects the results."""

    def apply_to_values(
        column_fn: Callable[[Column], Column],
        values: Iterable,
        data_type: str = "string",
    ) -> list:
        df = frame(f"value {data_type}", [(value,) for value in values])
        return [row[0] for row in df.select(column_fn(col("value"))).collect()]

    return apply_to_values


@pytest.fixture
def hot_keys(spark) -> Iterator[None]:
    """Lower the size thresholds to force the hot-key and non-broadcast code paths."""
    with session_settings(spark, TINY_LIMITS):
        yield


@pytest.fixture(params=["plain", "hot"])
def any_skew(request) -> None:
    """Run the test twice: with default settings and with `hot_keys`."""
    if request.param == "hot":
        request.getfixturevalue("hot_keys")


def _sample_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample lake {name}.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
