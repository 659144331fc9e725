"""Tests for approximate and iterative reports, validated against brute-force results."""

from collections import defaultdict
from math import exp, log1p
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import array, col, lit, struct, when

from tests.builders import make_snapshot
from tests.comparison import assert_same_rows, shuffled_bytes, run_reference_sql
from videolake.analytics import peers, queries, sketches, tags
from videolake.operators.sizes import MAX_BROADCAST_BYTES_SETTING
from videolake.schemas import TABLE_SCHEMAS
from videolake.session import session_settings


@pytest.fixture(params=["odd_lake", "sample_lake", "medium_lake", "empty"])
def lake(request, make_lake) -> str:
    return (
        make_lake()
        if request.param == "empty"
        else request.getfixturevalue(request.param)
    )


@pytest.fixture
def videos(lake) -> list[dict]:
    return run_reference_sql("latest_videos", lake)


@pytest.fixture(scope="module")
def many_videos(spark):
    """Snapshots whose cardinality exceeds sketch capacity: video n has n views, a unique tag and some common tags."""
    id_col = col("id")
    common_tags = (
        when(id_col % interval == 0, f"one in {interval}")
        for interval in (10, 170, 240)
    )
    df = spark.range(200_000).select(
        id_col.alias("snapshot_id"),
        id_col.cast("string").alias("video_id"),
        (id_col % 1_000).cast("string").alias("channel_id"),
        lit("2024-01-01").cast("timestamp_ntz").alias("fetched_at"),
        struct(array(id_col.cast("string"), *common_tags).alias("tags")).alias(
            "snippet"
        ),
        struct(id_col.cast("string").alias("viewCount")).alias("statistics"),
    )
    return spark.createDataFrame([], TABLE_SCHEMAS["video_snapshots"]).unionByName(
        df, allowMissingColumns=True
    )


def assert_peer_quality(peer_rows: list, tag_sets: dict[str, set]) -> None:
    def jaccard(left: str, right: str) -> float:
        return len(tag_sets[left] & tag_sets[right]) / len(
            tag_sets[left] | tag_sets[right]
        )

    ranks_by_channel = defaultdict(list)
    for row in sorted(peer_rows, key=lambda row: (-row.similarity, row.peer_id)):
        assert row.peer_id != row.channel_id and 0 < row.similarity == jaccard(
            row.channel_id, row.peer_id
        )
        ranks_by_channel[row.channel_id].append(row.place)
    assert all(
        ranks == [1, 2, 3, 4, 5][: len(ranks)] for ranks in ranks_by_channel.values()
    )
    top_scores = (
        sorted(jaccard(left, right) for right in tag_sets if right != left)[-5:]
        for left in tag_sets
    )
    assert sum(row.similarity for row in peer_rows) >= 0.9 * sum(map(sum, top_scores))


def test_similarity_is_exact_when_tags_exceed_array_limit(frame, any_skew):
    tag_ranges = {
        "a": range(9_000),
        "b": range(3_000, 11_000),
        "c": range(8_000, 12_000),
        "d": range(-9, 0),
    }
    tag_sets = {
        channel_id: set(map(str, tag_range))
        for channel_id, tag_range in tag_ranges.items()
    }
    snapshots = [
        make_snapshot(i, name, name, tags=list(tag_set))
        for i, (name, tag_set) in enumerate(tag_sets.items())
    ]
    assert_peer_quality(
        peers.similar_channels(frame("video_snapshots", snapshots)).collect(), tag_sets
    )


def test_peers_can_match_on_any_tag_of_large_channel(frame):
    small = [
        make_snapshot(i, f"v{i}", f"c{i}", tags=[f"t{5 * i + tag}" for tag in range(5)])
        for i in range(200)
    ]
    large = make_snapshot(-1, "v", "large", tags=[f"t{tag}" for tag in range(1000)])
    result = peers.similar_channels(frame("video_snapshots", [large, *small])).filter(
        "channel_id != 'large'"
    )
    assert_same_rows(result, [(f"c{i}", "large", 1, 0.005) for i in range(200)])


def test_tag_sets_are_not_shuffled_once_per_pair(spark, frame, monkeypatch):
    snapshots = [
        make_snapshot(i, f"v{i}", f"c{i}", tags=[f"t{i + tag}" for tag in range(300)])
        for i in range(200)
    ]
    monkeypatch.setattr(
        peers, "top_per_group", top_per_group_spy := Mock(wraps=peers.top_per_group)
    )
    with session_settings(
        spark, {MAX_BROADCAST_BYTES_SETTING: "0", "spark.sql.adaptive.enabled": "false"}
    ):
        peers.similar_channels(frame("video_snapshots", snapshots))
        symmetric_pairs = top_per_group_spy.call_args.args[0]
        naive_shuffle_bytes = len(symmetric_pairs.collect()) // 2 * 300 * 8
        assert 0 < shuffled_bytes(symmetric_pairs) < naive_shuffle_bytes / 2


def test_frequent_tags_finds_heavy_hitters_in_long_tailed_data(many_videos):
    tag_counts = dict(tags.frequent_tags(many_videos).collect())
    assert tag_counts == pytest.approx(
        {"one in 10": 20_000, "one in 170": 1_177}, abs=100
    )


def test_count_quantiles_are_accurate_at_high_cardinality(many_videos):
    (row,) = sketches.count_quantiles(many_videos).collect()
    assert row[3:] == pytest.approx((100_000, 180_000, 198_000), abs=500)
