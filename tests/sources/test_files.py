"""Tests for the CSV and Parquet files passed between stages. The edge-case strings are synthetic."""

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from tests.builders import csv_text
from tests.comparison import assert_same_rows
from tests.odd_lake import TITLES
from videolake.schemas import STAGED_COLUMNS
from videolake.sources import files

FIELD = st.none() | st.text('a #,"\\\n\r\t\x00﻿音🎻', max_size=5)
ROWS = [("2022-07-04", title, None, "10", "1", "2", None) for title in TITLES]


def as_staged(rows: list[tuple]) -> list[tuple]:
    return [tuple(field or None for field in row) for row in rows]


@given(st.lists(st.tuples(*[FIELD] * 7), min_size=20))
def test_staged_csv_round_trips_arbitrary_text(spark, frame, tmp_path_factory, rows):
    rows = [*rows, STAGED_COLUMNS, (None,) * 7]
    path = str(tmp_path_factory.mktemp("staged") / "videos")
    files.write_staged_csv(frame("staged_videos", rows), path)
    assert_same_rows(files.read_staged_csv(spark, path), as_staged(rows))


def test_staged_csv_uses_standard_dialect(spark, frame, tmp_path):
    files.write_staged_csv(frame("staged_videos", ROWS), str(tmp_path / "ours"))
    (part_file,) = (tmp_path / "ours").glob("*.csv")
    assert part_file.read_bytes().decode() == csv_text(ROWS)


@given(st.lists(st.tuples(*[FIELD] * 7), min_size=20), st.sampled_from(["\n", "\r\n"]))
def test_reads_lf_and_crlf_line_endings(spark, tmp_path_factory, rows, line_end):
    rows = [*rows, ("a\rb", "a\r\nb", "\r", "", "", "", "\r")]
    file = tmp_path_factory.mktemp("staged") / "videos.csv"
    file.write_bytes(csv_text(rows, line_end=line_end).encode())
    assert_same_rows(files.read_staged_csv(spark, str(file)), as_staged(rows))


def test_staged_csv_is_split_into_files_for_parallel_reads(spark, frame, tmp_path):
    files.write_staged_csv(
        frame("staged_videos", ROWS), str(tmp_path / "parts"), rows_per_file=5
    )
    staged_df = files.read_staged_csv(spark, str(tmp_path / "parts"))
    assert len(staged_df.inputFiles()) == 4
    assert_same_rows(staged_df, as_staged(ROWS))


def test_csv_without_multiline_fields_supports_splittable_read(spark, tmp_path):
    rows = [row for row in ROWS if "\n" not in (row[1] or "")]
    (tmp_path / "videos.csv").write_bytes(csv_text(rows).encode())
    assert_same_rows(
        files.read_staged_csv(spark, str(tmp_path / "videos.csv"), splittable=True),
        as_staged(rows),
    )


def test_header_mismatch_raises(spark, tmp_path):
    (tmp_path / "videos.csv").write_bytes(
        csv_text(ROWS, header=STAGED_COLUMNS[::-1]).encode()
    )
    with pytest.raises(Exception, match="CSV header does not conform"):
        files.read_staged_csv(spark, str(tmp_path)).collect()


def test_reads_category_csv_with_bom_and_crlf(spark, tmp_path):
    categories = [("010", 'Pots, "Pans"'), ("2", " Café ")]
    (tmp_path / "list.csv").write_bytes(
        csv_text(categories, ("id", "title"), "\r\n").encode("utf-8-sig")
    )
    assert_same_rows(
        files.read_category_csv(spark, str(tmp_path / "list.csv")), categories
    )


@pytest.mark.parametrize("write", [files.write_result_csv, files.write_result_parquet])
def test_result_writer_supports_single_file_and_never_overwrites(
    spark, tmp_path, write
):
    df = spark.range(100, numPartitions=4)
    path = tmp_path / "result"
    write(df, str(path), single_file=True)
    part_files = list(path.glob("part-*"))
    assert len(part_files) == 1
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write(df, str(path))
    assert list(path.glob("part-*")) == part_files


def test_result_reader_ignores_non_parquet_files(spark, tmp_path):
    files.write_result_parquet(spark.range(10), str(tmp_path / "result"))
    (tmp_path / "result" / "DONE.txt").write_text("not Parquet")
    assert files.read_result_parquet(spark, str(tmp_path / "result")).count() == 10
