"""Tests for data drift in extracts and schema drift in documents."""

import pytest

from tests.builders import at
from tests.comparison import assert_same_rows
from videolake.quality.drift import audited_load
from videolake.quality.responses import profile_document_fields
from videolake.sources.files import read_result_parquet
from videolake.sources.warehouse import WarehouseTable


def videos(*view_counts: int | None) -> list[tuple]:
    return [
        ("a title", "EN", None, 9, "Music", count, 1, None) for count in view_counts
    ]


@pytest.mark.parametrize("limit, rows", [(0.5, 8), (0.25, 4)])
def test_audited_load_appends_or_quarantines_entire_extract(
    spark, frame, tmp_path, limit, rows
):
    table = WarehouseTable.temporary(spark)
    extract = videos(99, None, 100, -10)
    table.append(frame("warehouse_videos", videos(10, None, 10, 10)))
    report = audited_load(
        table, frame("warehouse_videos", extract), str(tmp_path), limit
    )
    assert_same_rows(
        report.filter("distance > 0"), [("view_count", 0.5, rows == 8, rows)]
    )
    if rows == 4:
        assert_same_rows(read_result_parquet(spark, str(tmp_path)), extract)


def test_duplicate_json_key_is_counted_once_per_document(frame):
    # The response body is synthetic.
    body = '{"items": [{"snippet": {"title": "a", "title": "b"}}, {"snippet": "{\\"no object\\": 1}"}, 7]}'
    stats = profile_document_fields(
        frame("video_responses", [(1, 1, "", at(), 200, body)])
    )
    assert_same_rows(
        stats.select("path", "document_count", "share"),
        [("snippet", 2, 1.0), ("snippet.title", 1, 0.5)],
    )
