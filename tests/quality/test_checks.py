"""Tests for data quality checks against hand-computed results. The data defects are synthetic."""

import json

from tests.builders import (
    LandingBuilder,
    at,
    csv_text,
    document,
    make_snapshot,
    videos_body,
)
from tests.comparison import assert_same_rows
from videolake.plans.transform import type_videos
from videolake.quality import queries, staged
from videolake.sources.lake import read_tables


def test_quarantine_preserves_all_rows_and_valid_rows_cast_without_nulls(
    spark, odd_lake, tmp_path
):
    staged_df, categories = read_tables(
        spark, odd_lake, "staged_videos", "video_categories"
    )
    valid_df, quarantined_df = staged.quarantine(staged_df, categories, str(tmp_path))
    assert_same_rows(valid_df.union(quarantined_df.drop("reasons")), staged_df)
    typed_rows = (
        type_videos(valid_df, categories).drop("title", "comment_count").collect()
    )
    assert typed_rows and not any(None in row for row in typed_rows)


def test_count_regression_compares_against_last_valid_count(spark, make_lake):
    snapshots = [
        make_snapshot(1, "v", fetched_at=at(days=1), viewCount="500"),
        make_snapshot(2, "v", fetched_at=at(days=2), viewCount="n/a"),
        make_snapshot(3, "v", fetched_at=at(days=3), viewCount="1"),
        make_snapshot(4, "v", fetched_at=at(days=3), viewCount="400"),
        make_snapshot(5, "v", fetched_at=at(days=0), viewCount="300"),
    ]
    regressions = queries.count_regressions(spark, make_lake(video_snapshots=snapshots))
    assert_same_rows(regressions, [(4, "views", "v", at(days=3), 400, at(days=1), 500)])


def test_private_video_is_reported_as_missing_from_response(spark, make_lake):
    landing = LandingBuilder()
    landing.whole_run(1, "c", [document("a"), document("private"), document("a")])
    landing.videos(1, ["a", "private", "a"], videos_body([document("a")]))
    landing.run(2, "never called")
    completeness = queries.run_completeness(spark, make_lake(**landing.tables))
    assert_same_rows(
        completeness, [(1, "c", 3, 3, 2, 1, 1), (2, "never called", None, 0, 0, 0, 0)]
    )


def test_archive_csv_drift_matches_rows_one_to_one(spark, make_lake):
    matching_row = ("2023-05-01T13:45:10Z", "a title", "", "10", "100", "10", "1")
    files = [
        (1, "a", "videos.json", at(), json.dumps([document("v")] * 3)),
        (
            2,
            "a",
            "videos.csv",
            at(),
            csv_text([matching_row, (*matching_row[:4], "101", "10", "1")]),
        ),
        (3, "b", "videos.csv", at(), csv_text([matching_row])),
    ]
    drift = queries.archive_csv_drift(spark, make_lake(bucket_files=files))
    assert_same_rows(drift, [("a", 3, 2, 2, 1), ("b", None, 1, None, None)])
