"""Topological levels of calls that depend on other calls in the same turn."""

from collections.abc import Iterator
from contextlib import suppress
from functools import reduce
from graphlib import CycleError, TopologicalSorter
from itertools import count, groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from videolake.llm.tasks import map_rows
from videolake.operators.groups import estimate_group_skew
from videolake.operators.lookup import lookup_join
from videolake.storage.scratch import materialize

TURN_KEYS = ("conv_id", "turn")


def compute_call_levels(edges_df: DataFrame) -> DataFrame:
    """Materialize the topological `level` of each dependent call.

    `edges_df` must be materialized and have columns `conv_id`, `turn`, `call_id` and `needs`. A call with no
    dependencies has level 0, and any other is one level above its highest dependency. Level 0 calls and calls in or
    downstream of a cycle are omitted. Each turn is sorted in a single task if it fits. For skewed turns, iterative
    joins remove one level at a time until the remaining edges fit.
    """
    call_keys, level_dfs = [*TURN_KEYS, "call_id"], []
    for level in count():
        skew = estimate_group_skew(edges_df, *TURN_KEYS)
        regular_df, skewed_df = (
            (edges_df, None) if skew.hot is None else skew.separate(edges_df)
        )
        level_dfs.append(_topological_sort_in_tasks(regular_df, level))
        if skewed_df is None:
            break
        blocked_df = materialize(skewed_df.select(call_keys).distinct())
        edges_df = materialize(
            lookup_join(
                skewed_df,
                blocked_df.toDF(*TURN_KEYS, "needs"),
                [*TURN_KEYS, "needs"],
                "left_semi",
            )
        )
        ready_df = materialize(
            lookup_join(
                blocked_df,
                materialize(edges_df.select(call_keys).distinct()),
                call_keys,
                "left_anti",
            )
        )
        if ready_df.isEmpty():
            break
        level_dfs.append(ready_df.withColumn("level", lit(level + 1)))
    return materialize(reduce(DataFrame.union, level_dfs))


def _topological_sort_in_tasks(edges_df: DataFrame, base_level: int) -> DataFrame:
    def sort_turns(rows: Iterator[tuple]) -> Iterator[tuple]:
        for turn_key, turn_edges in groupby(rows, itemgetter(0, 1)):
            sorter = TopologicalSorter()
            for _, _, call_id, dependency_id in turn_edges:
                sorter.add(call_id, dependency_id)
            with suppress(CycleError):
                sorter.prepare()
            sorter.done(*sorter.get_ready())
            for level, ready_calls in enumerate(
                iter(sorter.get_ready, ()), base_level + 1
            ):
                yield from ((*turn_key, call_id, level) for call_id in ready_calls)
                sorter.done(*ready_calls)

    partitioned_df = (
        edges_df.select(*TURN_KEYS, "call_id", "needs")
        .repartition(*TURN_KEYS)
        .sortWithinPartitions(*TURN_KEYS)
    )
    return map_rows(
        partitioned_df,
        sort_turns,
        f"{partitioned_df.drop('needs').schema.toNullable().toDDL()}, level int",
    )
