"""Tests for fetching and refreshing against a fake API service."""

from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from tests.builders import at, document, make_snapshot, videos_body
from tests.comparison import assert_same_rows
from tests.fake_service import FakeService
from videolake.plans import fetch
from videolake.plans.extract import run_extract
from videolake.plans.fetch import fetch_runs
from videolake.plans.refresh import (
    UNNAMED_DOCUMENTS,
    append_snapshots,
    refresh_stale_videos,
)
from videolake.plans.replay import replay_runs, unfinished_runs
from videolake.plans.runs import trigger_runs
from videolake.sources.calls import Client
from videolake.sources.lake import read_table, table_path
from videolake.sources.responses import union_calls
from videolake.sources.snapshots import latest_videos

VIDEO_COUNTS = {"none": 0, "one": 1, "full": 50, "over": 51, "many": 120}


def make_runs(frame, channel_ids):
    return frame(
        "extract_runs",
        [(run_id, channel_id, at()) for run_id, channel_id in enumerate(channel_ids)],
    )


def count_landed_calls(responses) -> Counter:
    calls = union_calls(responses).collect()
    assert len({(call.resource, call.response_id) for call in calls}) == len(calls)
    return Counter((call.resource, call.http_status) for call in calls)


def test_triggered_run_ids_continue_existing_sequence(spark, frame, tmp_path, any_skew):
    lake = str(tmp_path / "lake")
    channels_df = frame("channel_id string", zip("za"))
    trigger_runs(
        frame("channel_id string", zip("abcdefghijkla")),
        lake,
        str(tmp_path / "first"),
        at(),
    )
    new_runs_df = trigger_runs(channels_df, lake, str(tmp_path / "second"), at(days=1))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        trigger_runs(channels_df, lake, str(tmp_path / "second"), at(days=1))
    assert_same_rows(new_runs_df, [(13, "a", at(days=1)), (14, "z", at(days=1))])
    assert_same_rows(
        read_table(spark, lake, "extract_runs").select("run_id"), zip(range(1, 15))
    )


def test_fetched_responses_can_be_extracted(frame, tmp_path):
    runs_df = make_runs(frame, [*VIDEO_COUNTS, "unknown"])
    service = FakeService(
        VIDEO_COUNTS,
        flaky=frozenset({"one", "80", "over-50"}),
        private=frozenset({"many-7"}),
    )
    responses = fetch_runs(runs_df, service.client(), str(tmp_path / "landing"))

    timeouts = {(resource, None): 1 for resource in ("channels", "pages", "videos")}
    assert count_landed_calls(responses) == {
        ("channels", 200): 6,
        ("pages", 200): 9,
        ("videos", 200): 7,
        **timeouts,
    }
    staged_df = run_extract(
        runs_df, responses, str(tmp_path / "archive"), str(tmp_path / "staging")
    )
    listed_ids = {
        f"{channel_id}-{i}"
        for channel_id, num_videos in VIDEO_COUNTS.items()
        for i in range(num_videos)
    }
    assert_same_rows(staged_df.select("title"), zip(listed_ids - service.private))


def test_refetch_requests_only_missing_responses(frame, tmp_path):
    runs_df = make_runs(frame, VIDEO_COUNTS)
    landing_dir = str(tmp_path)
    failing_service = FakeService(
        VIDEO_COUNTS, down=frozenset({"one", "80", "over-50"})
    )
    responses = fetch_runs(runs_df, failing_service.client(), landing_dir)
    expected_unfinished = [
        (1, "channel", "one", 0),
        (3, "batch", "over-50", 4),
        (4, "page", "80", 3),
    ]
    assert_same_rows(
        unfinished_runs(replay_runs(runs_df, responses).progress), expected_unfinished
    )

    responses = fetch_runs(runs_df, FakeService(VIDEO_COUNTS).client(), landing_dir)
    failed_calls = {(resource, 403): 1 for resource in ("channels", "pages", "videos")}
    assert count_landed_calls(responses) == {
        ("channels", 200): 5,
        ("pages", 200): 9,
        ("videos", 200): 7,
        **failed_calls,
    }
    assert unfinished_runs(replay_runs(runs_df, responses).progress).isEmpty()


def test_refresh_fetches_only_stale_videos(spark, frame, tmp_path):
    snapshot_rows = [
        make_snapshot(10**12, "c-fresh", "c", at(days=8), title="old"),
        make_snapshot(2, "c-week", "c", at(days=1), title="old"),
        make_snapshot(3, "c-stale", "c", at(), title="old"),
        make_snapshot(4, "d-refused", "d", at(), title="old"),
    ]
    lake = str(tmp_path)
    frame("video_snapshots", snapshot_rows).write.parquet(
        table_path(lake, "video_snapshots")
    )
    client = FakeService(down=frozenset({"d-refused"})).client()
    (new_snapshot,) = refresh_stale_videos(
        spark, lake, client, run_id=9, now=at(days=8)
    ).collect()

    assert (new_snapshot.video_id, new_snapshot.channel_id) == (
        "c-stale",
        "c",
    ) and new_snapshot.snapshot_id > 10**12
    titles_df = latest_videos(read_table(spark, lake, "video_snapshots")).select(
        "title"
    )
    assert_same_rows(titles_df, zip(["c-stale", "old", "old", "old"]))
    calls_df = read_table(spark, lake, "video_responses").select(
        "run_id", "requested_ids", "http_status"
    )
    assert_same_rows(calls_df, [(9, "c-stale", 200), (9, "d-refused", 403)])


def test_interrupted_fetch_preserves_completed_waves(
    spark, frame, tmp_path, monkeypatch
):
    service = FakeService({f"c{i}": 0 for i in range(12)})
    runs_df = make_runs(frame, service.videos)
    call_channels = fetch.call_channels
    allowed_waves = iter(range(2))
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(fetch, "REQUESTS_PER_TASK_AND_WAVE", 3)
        patch.setattr(
            fetch,
            "call_channels",
            lambda *args: (next(allowed_waves), call_channels(*args))[1],
        )
        fetch_runs(runs_df, service.client(), str(tmp_path), tasks=1)
    assert 0 < read_table(spark, str(tmp_path), "channel_responses").count() < 12
    responses = fetch_runs(runs_df, service.client(), str(tmp_path))
    assert count_landed_calls(responses) == {("channels", 200): 12, ("pages", 200): 12}


def test_fetch_stops_after_quota_exceeded(frame, tmp_path, monkeypatch):
    monkeypatch.setattr(fetch, "REQUESTS_PER_TASK_AND_WAVE", 3)
    client = Client(
        lambda resource, params: (429, "Quota exceeded"), first_pause_seconds=0
    )
    responses = fetch_runs(
        make_runs(frame, "abcdefghi"), client, str(tmp_path), tasks=1
    )
    assert count_landed_calls(responses) == {("channels", 429): 1}


def test_append_snapshots_is_idempotent_and_reports_documents_missing_ids(
    spark, frame, tmp_path
):
    documents = [
        *(document(f"v{i}", channelId="c") for i in range(10_001)),
        document("no channel"),
    ]
    calls_df = frame(
        "video_responses", [(10**18, 1, "", at(), 200, videos_body(documents))]
    )
    lake = str(tmp_path)
    assert_same_rows(
        append_snapshots(calls_df, lake).select("snapshot_id"), zip(range(1, 10_002))
    )
    assert_same_rows(
        spark.read.parquet(table_path(lake, UNNAMED_DOCUMENTS)),
        [(10**18, 10_001, "no channel", None)],
    )
    assert (
        append_snapshots(calls_df, lake).isEmpty()
        and append_snapshots(calls_df.limit(0), lake).isEmpty()
    )
