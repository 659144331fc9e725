"""Tests for archiving and staging extract runs and previously landed documents."""

import json
import shutil
from pathlib import Path
from unittest.mock import Mock

import pytest

from tests.builders import (
    MISSING,
    LandingBuilder,
    document,
    page_body,
    make_snapshot,
    videos_body,
)
from tests.comparison import assert_same_rows
from videolake.functions.documents import REQUIRED_FIELDS
from videolake.plans import extract, queries, staging
from videolake.sources import archive
from videolake.sources.files import read_staged_csv
from videolake.sources.lake import read_table
from videolake.sources.responses import read_responses
from videolake.storage.versions import resolve_data_path


@pytest.fixture
def outputs(tmp_path) -> tuple[str, str]:
    return str(tmp_path / "archive"), str(tmp_path / "staging")


@pytest.fixture
def run_extract(spark, make_lake, outputs):
    def run(landing: LandingBuilder, **options):
        lake = make_lake(**landing.tables)
        runs_df = read_table(spark, lake, "extract_runs")
        responses = read_responses(spark, lake)
        return extract.run_extract(runs_df, responses, *outputs, **options)

    return run


def drop_null_fields(value):
    if not isinstance(value, dict):
        return value
    return {
        name: drop_null_fields(field_value)
        for name, field_value in value.items()
        if field_value is not None
    }


def test_failed_runs_are_reported_without_blocking_other_runs(
    spark, run_extract, outputs
):
    landing = LandingBuilder()
    landing.whole_run(1, "good", [document("a", title="kept", commentCount=MISSING)])
    landing.whole_run(
        2, "hides likes", [document("b"), document("c", likeCount=MISSING, title=None)]
    )
    landing.whole_run(3, "loops", [document("d")])
    landing.page(3, "uploads-loops", "", page_body(["d"], ""))
    landing.whole_run(4, "cut short", [document("e")])
    landing.videos(4, ["e"], '{"items": [')
    landing.run(5, "never called")
    landing.whole_run(6, "no videos", [])

    expected_row = ("2023-05-01T13:45:10Z", "kept", None, "10", "100", "10", None)
    assert_same_rows(run_extract(landing), [(1, *expected_row)])
    assert_same_rows(read_staged_csv(spark, outputs[1]), [expected_row])
    assert_same_rows(
        archive.read_archive(spark, outputs[0]).select("run_id", "id"),
        [(1, "a"), (2, "b"), (2, "c")],
    )
    assert_same_rows(
        extract.failed_runs(spark, *outputs),
        [
            (2, "invalid", "snippet.title,statistics.likeCount"),
            (3, "unfetched", "loop"),
            (4, "unfetched", "batch"),
            (5, "unfetched", "channel"),
        ],
    )


def test_selected_responses_are_materialized_once_for_downstream_reads(
    spark, make_lake
):
    landing = LandingBuilder()
    landing.whole_run(1, "c", [document("a")])
    lake = make_lake(**landing.tables)
    runs_df = read_table(spark, lake, "extract_runs")
    responses = read_responses(spark, lake)
    progress_df, documents_df = extract.fetched_documents(runs_df, responses)
    assert set(documents_df.inputFiles()).isdisjoint(progress_df.inputFiles())
    assert_same_rows(
        documents_df.select("run_id", "batch_no", "item_no", "id"), [(1, 0, 0, "a")]
    )


def test_missing_fields_are_detected_without_rescanning_documents(
    spark, run_extract, outputs, monkeypatch
):
    # Synthetic runs with a null item, duplicate IDs, missing fields in two batches, a superseded response and an empty one.
    landing = LandingBuilder()
    landing.whole_run(1, "null item", [document("a")])
    landing.videos(1, ["a"], videos_body([None]))
    landing.whole_run(
        2,
        "two batches",
        [document("b", title=None)] * 50 + [document("c", likeCount=MISSING)],
    )
    landing.whole_run(3, "mended", [document("d", viewCount=MISSING)])
    landing.videos(3, ["d"], videos_body([document("d", title="")]))
    landing.whole_run(4, "taken down", [document("e", title=None)])
    landing.videos(4, ["e"], videos_body([]))
    landing.tables["video_responses"] *= 2
    expected_failures = [
        (1, "invalid", ",".join(sorted(REQUIRED_FIELDS))),
        (2, "invalid", "snippet.title,statistics.likeCount"),
    ]

    monkeypatch.setattr(
        extract,
        "_runs_with_gaps",
        validation_spy := Mock(wraps=extract._runs_with_gaps),
    )
    staged_df = run_extract(landing)
    assert_same_rows(staged_df.select("run_id", "title", "view"), [(3, None, "100")])
    assert_same_rows(extract.failed_runs(spark, *outputs), expected_failures)
    assert set(validation_spy.call_args.args[0].inputFiles()).isdisjoint(
        staged_df.inputFiles()
    )


def test_legacy_archive_without_response_index_stages_same_rows(
    spark, run_extract, outputs, tmp_path
):
    landing = LandingBuilder()
    legacy_paths = (str(tmp_path / "older"), str(tmp_path / "restaged"))
    landing.whole_run(1, "good", [document("a")])
    landing.whole_run(
        2, "hides likes", [document("b"), document("c", likeCount=MISSING)]
    )
    staged_df = run_extract(landing)
    shutil.copytree(
        outputs[0], legacy_paths[0], ignore=shutil.ignore_patterns("answers")
    )
    assert_same_rows(extract.stage_archive(spark, *legacy_paths), staged_df)
    assert_same_rows(
        extract.failed_runs(spark, *legacy_paths),
        [(2, "invalid", "statistics.likeCount")],
    )


def test_rerun_overwrites_archive_staging_and_failure_report(
    spark, run_extract, outputs
):
    first_landing = LandingBuilder()
    second_landing = LandingBuilder()
    first_landing.whole_run(1, "c", [document("a", title="old")])
    first_landing.run(2, "never called")
    second_landing.whole_run(3, "c", [document("b", title="new", likeCount=MISSING)])
    run_extract(first_landing)
    run_extract(second_landing, allow_gaps=True)
    assert_same_rows(archive.read_archive(spark, outputs[0]).select("id"), [("b",)])
    assert_same_rows(
        read_staged_csv(spark, outputs[1]).select("title", "like"), [("new", None)]
    )
    assert extract.failed_runs(spark, *outputs).isEmpty()


def test_json_array_export_is_lossless(spark, frame, tmp_path):
    landing = LandingBuilder()
    documents = [document(f"v{i}", title="音 🎻") | {"new": [None]} for i in range(7)]
    landing.whole_run(1, "c", documents)
    staging.archive_responses(
        frame("video_responses", landing.tables["video_responses"]),
        str(tmp_path / "archive"),
    )
    archive.export_arrays(
        spark, str(tmp_path / "archive"), str(tmp_path / "arrays"), per_file=3
    )

    texts = [
        file.read_text(encoding="utf-8")
        for file in (tmp_path / "arrays").glob("part-*")
    ]
    arrays = list(map(json.loads, texts))
    assert all("音 🎻" in text for text in texts) and sorted(map(len, arrays)) == [
        1,
        3,
        3,
    ]
    assert sorted(sum(arrays, []), key=lambda item: item["id"]) == documents


@pytest.mark.parametrize("lake", ["odd_lake", "sample_lake"])
def test_snapshots_are_encoded_without_null_fields(spark, request, lake):
    data_dir = request.getfixturevalue(lake)
    snapshots_by_id = {
        row.snapshot_id: row.asDict(True)
        for row in read_table(spark, data_dir, "video_snapshots").collect()
    }
    encoded_rows = queries.encode_documents_json(spark, data_dir).collect()
    assert sorted(row.snapshot_id for row in encoded_rows) == sorted(snapshots_by_id)
    for row in encoded_rows:
        snapshot = snapshots_by_id[row.snapshot_id]
        expected = drop_null_fields(
            {
                "id": snapshot["video_id"],
                "snippet": snapshot["snippet"],
                "statistics": snapshot["statistics"],
            }
        )
        fields = expected.get("snippet", {}) | expected.get("statistics", {})
        assert json.loads(row.payload) == expected and "\\u" not in row.payload.replace(
            "\\\\", ""
        )
        assert row[2:] == (
            snapshot["video_id"],
            *map(fields.get, ("title", "description", "viewCount")),
        )


def test_incomplete_snapshots_are_quarantined_or_raise_in_strict_mode(
    spark, frame, tmp_path
):
    rows = [
        make_snapshot(1, "a", title=""),
        make_snapshot(2, "b", likeCount=None),
        make_snapshot(3, "c") | {"statistics": None},
    ]
    snapshots_df = frame("video_snapshots", rows)
    path = str(tmp_path / "staging")
    with pytest.raises(staging.MissingFieldsError, match="statistics.likeCount"):
        staging.stage_snapshots(snapshots_df, path, strict=True)
    assert not Path(path).exists()

    for _ in range(2):
        staging.stage_snapshots(snapshots_df, path)
    (part_file,) = Path(resolve_data_path(spark, path)).glob("*.csv")
    assert part_file.read_text().splitlines()[1:] == [
        "2023-05-01T13:45:10Z,,,10,100,10,1"
    ]
    assert_same_rows(
        staging.read_quarantined_snapshots(spark, path).select(
            "snapshot_id", "missing_fields"
        ),
        [
            (2, ["statistics.likeCount"]),
            (3, ["statistics.viewCount", "statistics.likeCount"]),
        ],
    )
