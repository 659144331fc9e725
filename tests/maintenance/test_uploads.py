"""Tests for tables built from bucket uploads. All files, including the malformed ones, are synthetic."""

import json
import os

from tests.builders import at, csv_text, document
from tests.comparison import assert_same_rows
from videolake import catalog
from videolake.maintenance import uploads
from videolake.sources.bucket import read_bucket
from videolake.storage import versions


def make_uploads(frame, file_name: str, *contents: str):
    """Build a DataFrame of successive versions of one file, with file IDs starting at 0."""
    return frame(
        "bucket_files",
        [
            (file_id, "a", file_name, at(days=file_id), text)
            for file_id, text in enumerate(contents)
        ],
    )


def staged(*titles: str) -> str:
    return csv_text(("2022-07-04", title) for title in titles)


def test_reports_wrong_header_and_isolates_unclosed_quotes_per_file(frame, tmp_path):
    files_df = make_uploads(
        frame,
        "videos.csv",
        staged("x") + 'a,"never closed\n',
        "title\nx\n",
        staged("good"),
    )
    imported_df, rejected_df = uploads.import_staged_files(files_df, str(tmp_path))
    assert_same_rows(
        imported_df.filter("file_id > 0").select("file_id", "title"), [(2, "good")]
    )
    assert_same_rows(rejected_df.select("file_id", "outcome"), [(1, "wrong_header")])


def test_reports_and_skips_corrupt_archive(frame, tmp_path):
    archives = [
        json.dumps([document(video_id)]) for video_id in ("oldest", "older", "cut")
    ]
    files_df = make_uploads(frame, "videos.json", *archives[:2], archives[2][:-1])
    videos_df, corrupt_df = uploads.backfill_from_archives(files_df, str(tmp_path))
    assert_same_rows(
        videos_df.select("file_id", "video_id", "views"), [(1, "older", 100)]
    )
    assert_same_rows(corrupt_df.select("file_id", "outcome"), [(2, "damaged")])


def test_rejected_category_files_and_records_are_reported(frame, tmp_path):
    files_df = make_uploads(
        frame,
        "categories.csv",
        "id,title\n1,Other\n,No id\n2,\n3,New\n1,Same\n2,B\n",
        "key,name\n3,X\n",
    )
    categories_df = frame("video_categories", [("1", "Same"), ("2", "B"), ("2", "A")])
    merged_df, rejected_df = uploads.merge_category_files(
        files_df, categories_df, str(tmp_path)
    )
    assert_same_rows(
        merged_df,
        [("1", "Same", "unchanged"), ("2", "B", "updated"), ("3", "New", "inserted")],
    )
    expected_rejections = [
        (0, 1, "missing_id"),
        (0, 2, "missing_title"),
        (1, None, "wrong_header"),
    ]
    assert_same_rows(
        rejected_df.select("file_id", "record_no", "outcome"), expected_rejections
    )


def test_skips_files_already_in_ledger(spark, frame, tmp_path):
    table = uploads.StagedFileTable(spark, str(tmp_path))
    assert (
        table.load(make_uploads(frame, "videos.csv", staged("first"), "wrong header"))
        == 2
    )
    assert (
        table.load(
            make_uploads(frame, "videos.csv", staged("altered"), staged("repaired"))
        )
        == 0
    )
    assert len(table.folder.versions()) == 1
    assert_same_rows(table.read().select("title"), [("first",)])
    assert_same_rows(
        table.ledger().select("file_id", "outcome"),
        [(0, "accepted"), (1, "wrong_header")],
    )


def test_reuploaded_file_replaces_rows_for_its_folder(spark, tmp_path):
    def upload(folder: str, content: str, mtime: int) -> None:
        file = tmp_path / "bucket" / folder / "videos.csv"
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(content)
        os.utime(file, (mtime, mtime))

    table = uploads.StagedFileTable(spark, str(tmp_path / "table"))
    for folder in ("replaced", "emptied", "untouched"):
        upload(folder, staged(folder), 1)
    assert table.load(read_bucket(spark, str(tmp_path / "bucket"))) == 3
    upload("replaced", staged("two\nlines"), 2)
    upload("emptied", "\n", 2)
    assert table.load(read_bucket(spark, str(tmp_path / "bucket"))) == 2
    assert_same_rows(table.read().select("title"), [("two\nlines",), ("untouched",)])


def test_bytes_read_scale_with_new_files_not_bucket_size(spark, tmp_path):
    def get_bytes_read() -> int:
        return sum(
            fs_stats.getBytesRead()
            for fs_stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        )

    table = uploads.StagedFileTable(spark, str(tmp_path / "table"))
    bytes_per_load = []
    for folder, content in (
        ("large", "wrong header " * 300_000),
        ("small [1] 100%", staged("new")),
    ):
        (tmp_path / "bucket" / folder).mkdir(parents=True)
        (tmp_path / "bucket" / folder / "videos.csv").write_text(content)
        bytes_before = get_bytes_read()
        assert table.load_bucket(str(tmp_path / "bucket")) == 1
        bytes_per_load.append(get_bytes_read() - bytes_before)
    assert bytes_per_load[1] < bytes_per_load[0] / 20
    assert_same_rows(table.read().select("title"), [("new",)])
