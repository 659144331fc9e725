"""Tests that windows, medians and as-of joins match native Spark window results, whether or not a group is split."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    last,
    lit,
    median,
    zeroifnull,
)

from tests.comparison import assert_same_rows
from videolake.operators import ordered
from videolake.operators.aggregates import aggregate_with_median, with_group_aggregates
from videolake.operators.asof import join_as_of
from videolake.operators.groups import estimate_group_skew

GROUP_SIZES = {"hot": 90, None: 31, "empty": 14, "cold": 4, "single": 1}


@pytest.fixture(scope="module")
def rows(frame):
    """Build rows with long runs of nulls in `value`, so that forward fills must cross several blocks."""
    rng = Random(3)
    records = [
        (key, time, rng.randrange(-3, 9) if key != "empty" and time % 40 < 9 else None)
        for key, size in GROUP_SIZES.items()
        for time in range(size)
    ]
    return frame(
        "key string, time int, value bigint", rng.sample(records, len(records))
    )


@pytest.fixture
def groups(rows, any_skew):
    return estimate_group_skew(rows, "key")


@pytest.fixture
def timeline(spark):
    return Window.partitionBy("key").orderBy("time")


def test_running_totals(rows, groups, timeline):
    amount = zeroifnull("value")
    totals_df = ordered.running_totals(rows, groups, ["time"], {"sum": amount})
    expected_df = rows.select(
        "key",
        "time",
        F.sum(amount).over(timeline),
        F.sum(amount).over(Window.partitionBy("key")),
    )
    assert_same_rows(
        totals_df.select("key", "time", "running_sum", "total_sum"), expected_df
    )


def test_positions(rows, groups):
    assert_same_rows(
        ordered.with_position(rows, groups, ["time"]),
        rows.withColumn("pos", col("time")),
    )


def test_previous_non_null(rows, groups, timeline):
    preceding_window = timeline.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = rows.withColumn(
        "last", last("value", ignorenulls=True).over(preceding_window)
    )
    assert_same_rows(
        ordered.with_previous_non_null(rows, groups, ["time"], {"last": col("value")}),
        expected_df,
    )


@pytest.mark.parametrize("reach", [1, 15])
def test_bounded_window_within_and_beyond_adjacent_block(rows, groups, timeline, reach):
    def collect_neighbours(window):
        return {"around": collect_list("time").over(window.rowsBetween(-reach, reach))}

    assert_same_rows(
        ordered.with_bounded_window_columns(
            rows, groups, ["time"], collect_neighbours, reach
        ),
        rows.withColumns(collect_neighbours(timeline)),
    )


def test_hot_group_window_partitions_stay_near_size_limit(rows, hot_keys):
    def count_window_rows(window):
        return {
            "seen": count("*").over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            )
        }

    sizes_df = ordered.with_bounded_window_columns(
        rows, estimate_group_skew(rows, "key"), ["time"], count_window_rows
    )
    assert sizes_df.agg(F.max("seen")).first()[0] <= 12


def test_exact_median_with_other_aggregates(rows, groups):
    result_df = aggregate_with_median(
        rows, groups, col("value"), "median", count("*").alias("rows")
    )
    assert_same_rows(result_df, rows.groupBy("key").agg(count("*"), median("value")))


def test_exact_median_of_even_and_odd_sized_groups(rows, groups):
    medians_df = aggregate_with_median(rows, groups, col("time"), "median")
    assert_same_rows(
        medians_df, [(key, (size - 1) / 2) for key, size in GROUP_SIZES.items()]
    )


def test_exact_median_of_group_much_larger_than_quantile_sketch(spark):
    size = 1_500_000
    df = spark.range(size).select(
        lit("hot").alias("key"), (col("id") * 7_919 % size).alias("value")
    )
    skew = estimate_group_skew(df, "key")
    assert skew.hot is not None
    assert_same_rows(
        aggregate_with_median(df, skew, col("value"), "median"),
        [("hot", (size - 1) / 2)],
    )


def test_group_aggregates(rows, groups):
    result_df = with_group_aggregates(rows, groups, {"size": count("*")})
    assert_same_rows(
        result_df, [(*row, GROUP_SIZES[row.key]) for row in rows.collect()]
    )


def test_as_of_join_matches_latest_reading_at_or_before_each_row(frame, any_skew):
    events = [(event_id, "hot", event_id // 3) for event_id in range(60)] + [
        (60, "unread", 5)
    ]
    readings = [("hot", 2, "early"), ("hot", 17, "late"), ("other", 0, "unused")]
    left_df = frame("id int, key string, time int", events + events[:1] * 20)
    right_df = frame("key string, time int, name string", readings)
    groups = estimate_group_skew(
        left_df.select("key").union(right_df.select("key")), "key"
    )

    def get_name_as_of(key, time):
        return max(
            (
                (ts, name)
                for reading_key, ts, name in readings
                if reading_key == key and ts <= time
            ),
            default=(None, None),
        )[1]

    joined_df = join_as_of(left_df, right_df, groups, "time", "id", "known").select(
        "id", "known.name"
    )
    assert_same_rows(
        joined_df,
        [(event_id, get_name_as_of(key, time)) for event_id, key, time in events],
    )
