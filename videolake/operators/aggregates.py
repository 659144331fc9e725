"""Skew-aware versions of aggregates for which Spark would process an entire group in one task."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    get,
    greatest,
    least,
    median,
    percentile_approx,
)

from videolake.operators.groups import GroupSkew, join_null_safe, estimate_group_skew
from videolake.operators.lookup import lookup_join
from videolake.operators.ordered import running_totals
from videolake.storage.scratch import materialize

# Spark's approximate percentiles have a rank error of at most 0.01%, so these two quantiles bracket the median.
_MEDIAN_BRACKET_QUANTILES = [0.49, 0.51]


def with_group_aggregates(
    df: DataFrame, skew: GroupSkew, aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add group-level aggregates to each row, using a join for hot keys and a window for all other keys."""
    windowed = {
        name: aggregate.over(Window.partitionBy(*skew.keys))
        for name, aggregate in aggregates.items()
    }
    if skew.hot is None:
        return df.withColumns(windowed)
    regular_df, hot_df = skew.separate(df)
    hot_aggregates = hot_df.groupBy(*skew.keys).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    return regular_df.withColumns(windowed).unionByName(
        lookup_join(hot_df, materialize(hot_aggregates), skew.keys)
    )


def aggregate_with_median(
    df: DataFrame,
    skew: GroupSkew,
    value: Column,
    output_column: str,
    *aggregates: Column
) -> DataFrame:
    """Return one row per group with its keys, `aggregates` and the median of non-null values as `output_column`.

    Spark's built-in median buffers all of a group's values in one task. For groups too large for that, the
    median is computed from cumulative counts over the sorted values. This materializes `df`, so pass only
    the required columns.
    """

    def aggregate_with_builtin_median(input_df: DataFrame) -> DataFrame:
        return input_df.groupBy(*skew.keys).agg(
            *aggregates, median(value).alias(output_column)
        )

    if skew.hot is None:
        return aggregate_with_builtin_median(df)
    regular_df, hot_df = skew.separate(df)
    hot_aggregates = (
        hot_df.groupBy(*skew.keys).agg(*aggregates)
        if aggregates
        else hot_df.select(*skew.keys).distinct()
    )
    hot_result = join_null_safe(
        hot_aggregates,
        _median_from_counts(hot_df, skew, value, output_column),
        skew.keys,
        "left",
    )
    return aggregate_with_builtin_median(regular_df).unionByName(hot_result)


def _median_from_counts(
    df: DataFrame, skew: GroupSkew, value: Column, output_column: str
) -> DataFrame:
    values = df.select(*skew.keys, value.alias("_value")).dropna(subset="_value")
    bounds = values.groupBy(*skew.keys).agg(
        percentile_approx("_value", _MEDIAN_BRACKET_QUANTILES).alias("_bounds")
    )
    # Clamping to the bounds preserves the median and leaves only 2% of the values to sort.
    clamped = least(greatest("_value", get("_bounds", 0)), get("_bounds", 1)).alias(
        "_value"
    )
    counts = materialize(
        lookup_join(values, materialize(bounds), skew.keys)
        .groupBy(*skew.keys, clamped)
        .count()
    )
    cumulative = running_totals(
        counts,
        estimate_group_skew(counts, *skew.keys),
        ["_value"],
        {"count": col("count")},
    )
    running_count = col("running_count")
    total_count = col("total_count")
    is_middle_value = (2 * running_count >= total_count) & (
        2 * (running_count - col("count")) <= total_count
    )
    return (
        cumulative.filter(is_middle_value)
        .groupBy(*skew.keys)
        .agg(avg(col("_value").cast("double")).alias(output_column))
    )
