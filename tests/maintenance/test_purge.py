"""Tests that a video is purged only when it is missing from a complete scan newer than its latest snapshot."""

from tests.builders import LandingBuilder, at, document, page_body, make_snapshot
from tests.comparison import assert_same_rows
from videolake.maintenance.purge import purge_removed
from videolake.schemas import TABLE_SCHEMAS
from videolake.storage.tables import Table


def test_purge_deletes_only_removed_videos_and_is_idempotent(spark, frame, tmp_path):
    landing = LandingBuilder()
    landing.whole_run(1, "c", [document("listed")])
    landing.run(2, "c")
    landing.page(2, "uploads-c", "", page_body([], "never fetched"))
    snapshots = [
        make_snapshot(1, "listed"),
        make_snapshot(2, "as new", fetched_at=at(hours=1)),
        make_snapshot(3, "unscanned", "d"),
    ]
    scan_dfs = [
        frame(name, landing.tables[name]) for name in ("playlist_pages", "extract_runs")
    ]
    table = Table(spark, str(tmp_path), TABLE_SCHEMAS["video_snapshots"])

    expected_retained = [
        ("listed", "c", None, 1, 1),
        ("as new", "c", None, 1, 1),
        ("unscanned", "d", None, 1, 1),
    ]
    report_df = purge_removed(
        frame("video_snapshots", [*snapshots, *[make_snapshot(4, "gone")] * 2]),
        *scan_dfs,
        table
    )
    assert_same_rows(report_df, [*expected_retained, ("gone", "c", 1, 2, 0)])
    assert_same_rows(purge_removed(table.read(), *scan_dfs, table), expected_retained)
    assert_same_rows(table.read(), frame("video_snapshots", snapshots))
