"""Tests for tag co-occurrence pairs. All tags and IDs are synthetic."""

from unittest.mock import Mock

from tests.builders import at, make_snapshot
from tests.comparison import assert_same_rows, shuffled_bytes
from videolake.analytics import tags
from videolake.session import session_settings


def test_tag_pairs_handles_edge_cases_and_duplicate_snapshots(frame, any_skew):
    snapshots = [
        make_snapshot(1, "v1", "c1", tags=["replaced", "z"]),
        *[
            make_snapshot(
                2, "v1", "c2", at(days=1), tags=[" Z ", "z", "é", None, "", "rare"]
            )
        ]
        * 2,
        make_snapshot(3, "v2", "c2", tags=["é", "z", "🎻", "ｚ"]),
        make_snapshot(4, "v3", None, tags=["🎻", "ｚ"]),
        make_snapshot(5, None, "c1", tags=["z", "É"]),
        make_snapshot(6, "v4", tags=["replaced"]),
        make_snapshot(7, "v5", tags=[None, " "]),
        make_snapshot(8, "v6") | {"snippet": None},
    ]
    result = tags.tag_pairs(frame("video_snapshots", snapshots), min_videos=2)
    assert_same_rows(result, [("z", "é", 3, 2, 5 / 3), ("ｚ", "🎻", 2, 1, 5 / 2)])


def test_tag_strings_are_not_shuffled_once_per_pair(spark, frame, monkeypatch):
    tag_names = [f"{i:0500d}" for i in range(40)]
    snapshots = frame(
        "video_snapshots",
        [make_snapshot(i, f"v{i}", f"c{i}", tags=tag_names) for i in range(5)],
    )
    monkeypatch.setattr(
        tags, "materialize", materialize_spy := Mock(wraps=tags.materialize)
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        dfs = [
            tags.tag_pairs(snapshots),
            *(call.args[0] for call in materialize_spy.call_args_list),
        ]
        pairs, *_ = [df.collect() for df in dfs]
    assert len(pairs) == 40 * 39 // 2
    naive_shuffle_bytes = sum(pair.videos for pair in pairs) * 500
    assert 0 < sum(map(shuffled_bytes, dfs)) < naive_shuffle_bytes / 2


def test_task_count_scales_with_pair_count_and_session_config_is_restored(
    spark, frame, monkeypatch
):
    def count_output_files(num_tags: int) -> int:
        snapshots = frame(
            "video_snapshots",
            [make_snapshot(1, "v", tags=[f"t{i}" for i in range(num_tags)])],
        )
        return len(tags.tag_pairs(snapshots, min_videos=1).inputFiles())

    monkeypatch.setattr(tags, "_PAIRS_PER_TASK", 200)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "20"}):
        assert count_output_files(40) < count_output_files(60) < 20
        assert spark.conf.get("spark.sql.shuffle.partitions") == "20"
        assert spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled") == "true"
