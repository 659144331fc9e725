"""The named queries, and the SQL that states what most of them return.

A query is a function of a session and a lake folder. Its SQL, in DuckDB's dialect and over the lake's
tables, lies in the `sql` folder of its package. The library never runs it: it is an independent, naive
statement of the result, against which the tests compare. `{{name}}` stands for the rows of another file.
"""

import inspect
import re
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    "videolake.plans.queries",
    "videolake.plans.steps",
    "videolake.quality.queries",
    "videolake.maintenance.queries",
    "videolake.analytics.queries",
    "videolake.streaming.queries",
    "videolake.models.queries",
)


def queries() -> dict[str, Query]:
    """Every query by name."""
    return {
        name: member
        for module in map(import_module, _QUERY_MODULES)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_sql_definitions() -> dict[str, str]:
    """Every SQL file by name, with the files that it builds on written out."""
    texts = {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }

    def expand(name: str) -> str:
        return re.sub(
            r"\{\{(\w+)\}\}", lambda use: f"(\n{expand(use[1])})", texts[name]
        )

    return {name: expand(name) for name in texts}
