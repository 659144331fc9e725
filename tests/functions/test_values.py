"""Tests for parsing counts and timestamps from strings. The invalid values are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import array, col

from videolake.functions import counts, times
from videolake.functions.id_sets import id_count, id_bitmap_agg, bitmap_word_index
from videolake.session import session_settings


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def any_cast_mode(request, spark):
    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def test_staged_count_accepts_sign_and_whitespace(evaluate, any_cast_mode):
    valid = {
        "007": 7,
        " 5\t": 5,
        "+5": 5,
        "-5": -5,
        "2147483647": 2**31 - 1,
        "-2147483648": -(2**31),
    }
    invalid = [None, "", " ", "2147483648", "1.9", "1e3", "1,204", "- 5", "0x10", "١٢"]
    assert evaluate(counts.staged_count, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_service_count_accepts_only_digits(evaluate, any_cast_mode):
    valid = {"0": 0, "007": 7, "9223372036854775807": 2**63 - 1}
    invalid = [None, "", " 5", "5\n", "+5", "-5", "9223372036854775808"]
    assert evaluate(counts.service_count, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_staged_time_requires_valid_date(evaluate, any_cast_mode):
    valid = {
        "2022-07-04": datetime(2022, 7, 4),
        " 2022-07-04T01:02:03Z ": datetime(2022, 7, 4, 1, 2, 3),
        "2020-02-29 23:59:59.9999999": datetime(2020, 2, 29, 23, 59, 59, 999_999),
        # This time falls in a DST gap, so it does not exist in the session time zone.
        "2021-03-14T02:30:00Z": datetime(2021, 3, 14, 2, 30),
    }
    invalid = [
        None,
        "",
        "now",
        "2022-07",
        "2021-02-29",
        "2021-12-31T24:00:00Z",
        "2022-07-04T10:00:00+07:00",
    ]
    assert evaluate(times.staged_time, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_service_time_requires_full_utc_timestamp(evaluate, any_cast_mode):
    values = [
        "2023-05-01T13:45:10.25Z",
        "2023-05-01",
        "2023-05-01T13:45:10",
        "2023-02-30T10:00:00Z",
    ]
    assert evaluate(times.service_time, values) == [
        datetime(2023, 5, 1, 13, 45, 10, 250_000),
        None,
        None,
        None,
    ]


def test_split_date_time_does_not_validate_input(evaluate):
    parts = evaluate(
        lambda text: array(*times.split_date_time(text)),
        ["2022-05-01T13:45:10Z", "junk", "To be"],
    )
    assert parts == [["2022-05-01", "13:45:10"], ["junk", None], ["", "o"]]


def test_calendar_arithmetic_ignores_session_time_zone(evaluate):
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 0, 5),
        datetime(1969, 12, 31, 23, 59, 59, 500_000),
    ]

    def apply_to_timestamps(column_fn):
        return evaluate(column_fn, timestamps, "timestamp_ntz")

    assert apply_to_timestamps(times.hour_start) == [
        datetime(2024, 3, 10, 2),
        datetime(1969, 12, 31, 23),
    ]
    assert apply_to_timestamps(times.week_start) == [
        date(2024, 3, 4),
        date(1969, 12, 29),
    ]
    assert apply_to_timestamps(times.epoch_seconds) == [1_710_037_800, -1]
    assert apply_to_timestamps(times.without_fraction) == [
        ts.replace(microsecond=0) for ts in timestamps
    ]


def test_id_bitmaps_count_distinct_ids(frame):
    ids = [*range(-70, 200), 2**63 - 1, -(2**63)]
    grouped_by_word = frame("id bigint", zip(ids * 3)).groupBy(bitmap_word_index("id"))
    bitmaps = grouped_by_word.agg(
        id_bitmap_agg("id").alias("all"),
        id_bitmap_agg("id", col("id") < 0).alias("negative"),
    )
    assert bitmaps.agg(id_count("all"), id_count("negative")).first() == (len(ids), 71)
