"""Tests for the typed and text transforms against hand-computed results."""

from datetime import date

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.types import StructType

from tests.builders import csv_text
from tests.comparison import assert_same_rows, get_physical_plan
from videolake import schemas
from videolake.plans import transform

CATEGORIES = [("10", "Music"), ("23", "Comedy"), ("34", "Comedy")]
# The malformed values are synthetic.
STAGED_ROWS = [
    ("2022-05-01T13:45:10Z", "plain", "en", "10", "1200", "30", "4"),
    ("2021-12-31T23:59:59Z", "optional absent", None, "23", "0", "0", None),
    ("2020-02-29T00:00:00Z", "音楽 🎻", "en-US", "34", "2147483647", "007", "0"),
    ("2021-03-14T02:30:00Z", "gap and overflow", "EN", "99", "2147483648", "1", "1"),
    ("2022-06-01T08:00:00.250Z", 'say "hi", ok', "de", "010", "5", "2", "1"),
    ("junk", "malformed", "en", None, "abc", "-5", "1e3"),
    ("2022-07-04", "date only", "en", "10", "1", "1", "1"),
]
EXPECTED_TYPED_ROWS = [
    ("plain", "EN", date(2022, 5, 1), 13, "Music", 1200, 30, 4),
    ("optional absent", "None", date(2021, 12, 31), 23, "Comedy", 0, 0, None),
    ("音楽 🎻", "None", date(2020, 2, 29), 0, "Comedy", 2147483647, 7, 0),
    ("gap and overflow", "None", date(2021, 3, 14), 2, None, None, 1, 1),
    ('say "hi", ok', "None", date(2022, 6, 1), 8, None, 5, 2, 1),
    ("malformed", "EN", None, None, None, None, -5, None),
    ("date only", "EN", date(2022, 7, 4), 0, "Music", 1, 1, 1),
]
EXPECTED_TEXT_ROWS = [
    ("plain", "1200", "30", "4", "2022-05-01", "13:45:10", 13, "Music", "EN"),
    ("optional absent", "0", "0", None, "2021-12-31", "23:59:59", 23, "Comedy", "None"),
    (
        "音楽 🎻",
        "2147483647",
        "007",
        "0",
        "2020-02-29",
        "00:00:00",
        0,
        "Comedy",
        "None",
    ),
    (
        "gap and overflow",
        "2147483648",
        "1",
        "1",
        "2021-03-14",
        "02:30:00",
        2,
        None,
        "None",
    ),
    ('say "hi", ok', "5", "2", "1", "2022-06-01", "08:00:00.250", 8, None, "None"),
    ("malformed", "abc", "-5", "1e3", "junk", None, None, None, "EN"),
    ("date only", "1", "1", "1", "2022-07-04", None, 0, "Music", "EN"),
]


@pytest.fixture
def job_paths(tmp_path) -> list[str]:
    (tmp_path / "videos.csv").write_bytes(csv_text(STAGED_ROWS).encode())
    (tmp_path / "categories.csv").write_bytes(
        csv_text(CATEGORIES, schemas.CATEGORY_COLUMNS).encode()
    )
    return [str(tmp_path / name) for name in ("videos.csv", "categories.csv", "result")]


def test_typed_job(spark, job_paths):
    transform.run_typed_job(spark, *job_paths)
    output_df = spark.read.parquet(job_paths[-1])
    assert output_df.schema == StructType.fromDDL(schemas.WAREHOUSE_SCHEMA)
    assert_same_rows(output_df, EXPECTED_TYPED_ROWS)


def test_text_job(spark, job_paths):
    result = transform.run_text_job(spark, *job_paths)
    assert_same_rows(result, EXPECTED_TEXT_ROWS)
    assert_same_rows(
        spark.read.csv(job_paths[-1], result.schema, header=True, enforceSchema=False),
        EXPECTED_TEXT_ROWS,
    )


@pytest.mark.parametrize("job", [transform.run_typed_job, transform.run_text_job])
def test_rerun_fails_if_output_exists(spark, job_paths, job):
    job(spark, *job_paths)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        job(spark, *job_paths)


@pytest.mark.parametrize(
    "content", ["", "\n", csv_text([])], ids=["empty", "blank", "header"]
)
def test_empty_input_writes_empty_output_with_full_schema(
    spark, job_paths, tmp_path, content
):
    (tmp_path / "videos.csv").write_text(content)
    transform.run_typed_job(spark, *job_paths)
    output_df = spark.read.parquet(job_paths[-1])
    assert (output_df.count(), output_df.schema) == (
        0,
        StructType.fromDDL(schemas.WAREHOUSE_SCHEMA),
    )


def test_bigint_counts_avoid_int32_overflow(spark, job_paths):
    typed_df = transform.run_typed_job(spark, *job_paths, count_type="bigint")
    assert max(row.view_count or 0 for row in typed_df.collect()) == 2**31


def test_duplicate_category_id_fans_out_join(frame):
    categories = frame("video_categories", [*CATEGORIES, ("10", "Songs")])
    typed_df = transform.type_videos(
        frame("staged_videos", STAGED_ROWS[:2]), categories
    )
    assert_same_rows(
        typed_df.select("yt_category"), [("Music",), ("Songs",), ("Comedy",)]
    )


@pytest.mark.parametrize("step", [transform.type_videos, transform.text_videos])
def test_plan_uses_broadcast_join_without_shuffles_or_python_udfs(frame, step):
    plan = get_physical_plan(
        step(frame("staged_videos", STAGED_ROWS), frame("video_categories", CATEGORIES))
    )
    assert "BroadcastHashJoin" in plan
    assert "partitioning" not in plan and "Python" not in plan
