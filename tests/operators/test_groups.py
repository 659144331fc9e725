"""Tests for group skew and dimension size estimation, and the joins and row selection that rely on them."""

import re

import pytest
from pyspark.sql.functions import col, explode, lit, sequence, spark_partition_id, when

from tests.comparison import assert_same_rows, get_physical_plan
from videolake.operators.groups import estimate_group_skew
from videolake.operators.lookup import lookup_join
from videolake.operators.selection import (
    deduplicate_by_id,
    latest_per_key,
    top_per_group,
)
from videolake.operators.sizes import MAX_BROADCAST_BYTES_SETTING, fits_broadcast
from videolake.session import session_settings

FACTS = [
    *[("hot", 0)] * 20,
    *(("hot", i) for i in range(20)),
    *[(None, 1)] * 9,
    ("cold", 2),
    ("lost", 3),
]
DIMENSION = [("hot", "a"), ("hot", "b"), (None, "c"), ("cold", "d"), ("unused", "e")]


def test_sampling_detects_hot_key_with_one_third_of_rows(spark):
    df = spark.range(6_000_000).select(when(col("id") % 3 > 0, col("id")).alias("key"))
    groups = estimate_group_skew(df, "key")
    assert [row.key for row in groups.hot.collect()] == [None]
    assert 4 <= groups.total_blocks() <= 5
    assert estimate_group_skew(df.dropna(), "key").hot is None


def test_size_estimates_use_exploded_rows_not_source_file_size(frame):
    exploded_df = frame("key string", [("a",)]).withColumn(
        "copy", explode(sequence(lit(1), lit(2_000_000)))
    )
    assert estimate_group_skew(exploded_df, "key").hot is not None
    assert not fits_broadcast(exploded_df)


def test_broadcast_limit_counts_bytes_not_rows(spark, frame):
    with session_settings(spark, {MAX_BROADCAST_BYTES_SETTING: "5000"}):
        assert fits_broadcast(frame("title string", [("short",)] * 100))
        assert not fits_broadcast(frame("title string", [("long" * 2_000,)]))
        assert not fits_broadcast(frame("tags array<string>", [(["tag"] * 2_000,)]))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_nested_loop_join(frame, any_skew, how):
    matches = [
        (*fact, name) for fact in FACTS for key, name in DIMENSION if key == fact[0]
    ]
    expected = {
        "inner": matches,
        "left": [*matches, ("lost", 3, None)],
        "left_semi": FACTS[:-1],
        "left_anti": FACTS[-1:],
    }
    joined_df = lookup_join(
        frame("key string, n int", FACTS),
        frame("key string, name string", DIMENSION),
        ["key"],
        how,
    )
    assert_same_rows(joined_df, expected[how])


def test_lookup_join_salts_hot_key_when_dimension_is_too_large_to_broadcast(
    spark, frame, hot_keys
):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        joined_df = lookup_join(
            frame("key string, n int", FACTS),
            frame("key string, name string", DIMENSION),
            ["key"],
        )
        assert re.search(
            r"SortMergeJoin.*\nLeft keys .*_salt", get_physical_plan(joined_df)
        )
        key_partitions = joined_df.select(
            "key", spark_partition_id().alias("task")
        ).collect()
    assert len({row.task for row in key_partitions if row.key == "hot"}) > 1


def test_latest_per_key_returns_one_whole_row_and_ranks_nulls_lowest(frame):
    rows = [
        (None, 1, None),
        (None, 1, "a"),
        (None, None, "z"),
        ("k", None, None),
        ("k", None, None),
    ]
    latest_df = latest_per_key(
        frame("key string, n int, name string", rows), ["key"], ["n", "name"]
    )
    assert_same_rows(latest_df, [(None, 1, "a"), ("k", None, None)])


def test_top_n_and_deduplication_prune_rows_before_shuffle(frame):
    df = frame("key string, n int", FACTS)
    for result_df in (
        top_per_group(df, ["key"], ["n"], 10),
        deduplicate_by_id(df, "n"),
    ):
        assert ", Partial" in get_physical_plan(result_df)
