"""Tests for publishing plain JSON and CSV files to stable paths."""

import csv
import json

import pytest

from tests.builders import LandingBuilder, document
from tests.comparison import assert_same_rows
from videolake.plans import publish
from videolake.plans.publish import FileNames, publish_runs, read_published
from videolake.sources.lake import read_table
from videolake.sources.responses import read_responses
from videolake.storage import named_files, paths

TITLE = 'Ça, "va"\r\n🎻'
CHANNELS = ["plain", "", "a/b:c=d %41+é", "..", '{[*?]}^#"\\\n']


@pytest.fixture
def publish_titles(spark, make_lake):
    """Provide a helper that publishes the same titles for each of `CHANNELS` and returns the expected records."""

    def _publish_titles(root: str, titles: list[str]) -> list[tuple]:
        landing = LandingBuilder()
        for run_id, channel_id in enumerate(CHANNELS):
            landing.whole_run(
                run_id,
                channel_id,
                [document(f"v{i}", title=title) for i, title in enumerate(titles)],
            )
        lake = make_lake(**landing.tables)
        publish_runs(
            read_table(spark, lake, "extract_runs"), read_responses(spark, lake), root
        )
        return [
            (channel, name, *row)
            for channel in CHANNELS
            for name in FileNames()
            for row in enumerate(titles)
        ]

    return _publish_titles


def read_titles(spark, root: str):
    return read_published(spark, root).select("channel_id", "file_name", "pos", "title")


def test_later_run_overwrites_only_its_channel_files(spark, make_lake, tmp_path):
    landing = LandingBuilder()
    for run_id, channel_id in enumerate(["kept", "replaced", "spoilt"]):
        landing.whole_run(run_id, channel_id, [document("v", title="old")])
    landing.whole_run(
        3, "replaced", [document(f"v{i}", title=f"{TITLE}{i}") for i in range(60)]
    )
    landing.whole_run(4, "spoilt", [document("v", title="new", likeCount=None)])
    lake = make_lake(**landing.tables)
    for predicate in ("run_id < 3", "run_id >= 3"):
        runs = read_table(spark, lake, "extract_runs").filter(predicate)
        publish_runs(
            runs,
            read_responses(spark, lake),
            str(tmp_path),
            FileNames("all.json", "flat.csv"),
        )

    def read_channel_titles(channel_id: str) -> tuple[list[str], list[str]]:
        channel_dir = tmp_path / f"channel_id={channel_id}"
        with open(channel_dir / "flat.csv", encoding="utf-8", newline="") as csv_file:
            archived = json.loads((channel_dir / "all.json").read_bytes())
            return [item["snippet"]["title"] for item in archived], [
                row["title"] for row in csv.DictReader(csv_file)
            ]

    assert read_channel_titles("kept") == (["old"], ["old"]) and read_channel_titles(
        "spoilt"
    ) == (["new"], ["old"])
    assert read_channel_titles("replaced") == ([f"{TITLE}{i}" for i in range(60)],) * 2
    assert "🎻".encode() in (tmp_path / "channel_id=replaced" / "all.json").read_bytes()
    assert (
        spark.read.json(
            str(tmp_path / "channel_id=replaced" / "all.json"), multiLine=True
        ).count()
        == 60
    )


def test_driver_does_not_rename_or_list_files(
    spark, publish_titles, tmp_path, monkeypatch
):
    for func_name in ("publish", "matching"):
        monkeypatch.setattr(
            paths, func_name, lambda *_: pytest.fail("One process handles every file.")
        )
    root = str(tmp_path / "a %20 root")
    expected = publish_titles(root, ["one", TITLE])
    assert_same_rows(read_titles(spark, root), expected)
    assert not read_published(spark, root).inputFiles()


def test_chunked_read_preserves_records_and_order(
    spark, publish_titles, tmp_path, monkeypatch
):
    expected = publish_titles(str(tmp_path), [f"{TITLE}\n\n,{i}" for i in range(60)])
    for chunk_bytes in (1, 700):
        monkeypatch.setattr(publish, "PIECE_BYTES", chunk_bytes)
        assert_same_rows(read_titles(spark, str(tmp_path)), expected)


def test_native_spark_io_is_compatible_with_direct_task_io(
    spark, publish_titles, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(named_files, "_tasks_reach", lambda *_: False)
        expected = publish_titles(str(tmp_path), ["old"])
    assert_same_rows(read_titles(spark, str(tmp_path)), expected)
    expected = publish_titles(str(tmp_path), [TITLE * 100, "new"])
    monkeypatch.setattr(named_files, "_tasks_reach", lambda *_: False)
    assert_same_rows(read_titles(spark, str(tmp_path)), expected)
