"""Skew-aware window functions over ordered groups of any size.

A standard window processes each group in a single task. Here, hot groups are range-partitioned into
consecutive blocks that are windowed independently, with per-block summaries carrying state across boundaries.
In all operators, the `order_by` columns sort ascending and must be unique within a group.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    last,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
)

from videolake.operators.groups import GroupSkew
from videolake.operators.lookup import lookup_join
from videolake.operators.selection import top_per_group
from videolake.storage.scratch import materialize

_BLOCK = "_block"


def running_totals(
    df: DataFrame,
    skew: GroupSkew,
    order_by: Sequence[str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add an inclusive cumulative sum `running_NAME` and a group total `total_NAME` for each non-null measure."""
    if skew.hot is None:
        return _with_window_totals(df, skew.keys, order_by, measures)
    normal_df, hot_df = _split_hot_groups(df, skew, order_by)
    block_keys = [*skew.keys, _BLOCK]
    sum_columns = {name: col(f"_own_{name}") for name in measures}
    block_sums = hot_df.groupBy(block_keys).agg(
        *(F.sum(measure).alias(f"_own_{name}") for name, measure in measures.items())
    )
    offsets = _with_window_totals(block_sums, skew.keys, [_BLOCK], sum_columns).select(
        *block_keys,
        *(f"total_{name}" for name in measures),
        struct(
            *(
                (col(f"running_{name}") - sum_columns[name]).alias(name)
                for name in measures
            )
        ).alias("_earlier"),
    )
    running_window = _window(block_keys, order_by).rowsBetween(
        Window.unboundedPreceding, 0
    )
    running_sums = {
        f"running_{name}": col("_earlier")[name]
        + F.sum(measures[name]).over(running_window)
        for name in measures
    }
    hot_df = (
        lookup_join(hot_df, materialize(offsets), block_keys)
        .withColumns(running_sums)
        .drop(_BLOCK, "_earlier")
    )
    return _with_window_totals(normal_df, skew.keys, order_by, measures).unionByName(
        hot_df
    )


def with_position(
    df: DataFrame, skew: GroupSkew, order_by: Sequence[str], name: str = "pos"
) -> DataFrame:
    """Add a zero-based row number within each group."""
    numbered_df = running_totals(df, skew, order_by, {name: lit(1)})
    return numbered_df.select(*df.columns, (col(f"running_{name}") - 1).alias(name))


def with_previous_non_null(
    df: DataFrame,
    skew: GroupSkew,
    order_by: Sequence[str],
    values: Mapping[str, Column],
) -> DataFrame:
    """For each entry in `values`, add a column with its last non-null value over all preceding rows in the group."""
    if skew.hot is None:
        return df.withColumns(_previous_non_null_columns(skew.keys, order_by, values))
    normal_df, hot_df = _split_hot_groups(df, skew, order_by)
    block_keys = [*skew.keys, _BLOCK]
    last_values = hot_df.groupBy(block_keys).agg(
        *(
            max_by(value, when(value.isNotNull(), struct(*order_by))).alias(name)
            for name, value in values.items()
        )
    )
    carry_columns = _previous_non_null_columns(
        skew.keys, [_BLOCK], {name: col(name) for name in values}
    )
    initial_values = last_values.select(
        *block_keys,
        struct(*(carry_columns[name].alias(name) for name in values)).alias("_earlier"),
    )
    previous_in_block = _previous_non_null_columns(block_keys, order_by, values)
    filled_columns = {
        name: coalesce(previous_in_block[name], col("_earlier")[name])
        for name in values
    }
    hot_df = (
        lookup_join(hot_df, materialize(initial_values), block_keys)
        .withColumns(filled_columns)
        .drop(_BLOCK, "_earlier")
    )
    return normal_df.withColumns(
        _previous_non_null_columns(skew.keys, order_by, values)
    ).unionByName(hot_df)


def with_bounded_window_columns(
    df: DataFrame,
    skew: GroupSkew,
    order_by: Sequence[str],
    build_columns: Callable[[WindowSpec], dict[str, Column]],
    reach: int = 1,
) -> DataFrame:
    """Add window columns, such as lags and leads, that look at most `reach` rows back or ahead."""
    if skew.hot is None:
        return df.withColumns(build_columns(_window(skew.keys, order_by)))
    normal_df, hot_df = _split_hot_groups(df, skew, order_by)
    overlap_df = _block_overlap_rows(hot_df, skew.keys, order_by, reach).withColumn(
        "_own", lit(False)
    )
    padded_df = hot_df.withColumn("_own", lit(True)).unionByName(overlap_df)
    hot_df = (
        padded_df.withColumns(build_columns(_window([*skew.keys, _BLOCK], order_by)))
        .filter("_own")
        .drop(_BLOCK, "_own")
    )
    return normal_df.withColumns(
        build_columns(_window(skew.keys, order_by))
    ).unionByName(hot_df)


def _split_hot_groups(
    df: DataFrame, skew: GroupSkew, order_by: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into normal and hot-key rows, assigning the latter block IDs that increase in sort order."""
    normal_df, hot_df = skew.separate(df)
    partitioned_df = hot_df.repartitionByRange(
        skew.total_blocks(), *skew.keys, *order_by
    )
    # Every job resamples the range boundaries, so materialize the block IDs to keep them stable on reuse.
    return normal_df, materialize(
        partitioned_df.withColumn(_BLOCK, spark_partition_id())
    )


def _block_overlap_rows(
    hot_df: DataFrame, keys: Sequence[str], order_by: Sequence[str], reach: int
) -> DataFrame:
    """Return copies of the `reach` rows before and after each block, tagged with that block's ID."""
    block_keys = [*keys, _BLOCK]
    first_rows = top_per_group(hot_df, block_keys, order_by, reach, "_place")
    last_rows = top_per_group(
        hot_df, block_keys, [desc(name) for name in order_by], reach, "_place"
    )

    def replicate_to_neighbors(
        boundary_rows: DataFrame, start: int, end: int
    ) -> DataFrame:
        nearby_blocks = collect_set(_BLOCK).over(
            _window(keys, order_by).rowsBetween(start, end)
        )
        target_block = explode(array_remove("_nearby", col(_BLOCK)))
        return (
            boundary_rows.withColumn("_nearby", nearby_blocks)
            .withColumn(_BLOCK, target_block)
            .select(hot_df.columns)
        )

    return replicate_to_neighbors(first_rows, -reach, -1).union(
        replicate_to_neighbors(last_rows, 1, reach)
    )


def _window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(*order_by)


def _with_window_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: Mapping[str, Column],
) -> DataFrame:
    frame_ends = {"running": Window.currentRow, "total": Window.unboundedFollowing}
    return df.withColumns(
        {
            f"{prefix}_{name}": F.sum(measure).over(
                _window(keys, order_by).rowsBetween(Window.unboundedPreceding, end)
            )
            for name, measure in measures.items()
            for prefix, end in frame_ends.items()
        }
    )


def _previous_non_null_columns(
    keys: Sequence[str], order_by: Sequence[str], values: Mapping[str, Column]
) -> dict[str, Column]:
    preceding_window = _window(keys, order_by).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return {
        name: last(value, ignorenulls=True).over(preceding_window)
        for name, value in values.items()
    }
