"""Tests for whole-file CSV parsing, validated against Python's `csv.writer`."""

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Column
from pyspark.sql.functions import transform

from tests.builders import csv_text
from videolake.functions.csv_text import csv_fields, split_csv_records

RECORDS = st.lists(
    st.lists(st.text('ab ,"\\\n\r音🎻', max_size=6), min_size=2, max_size=4),
    min_size=1,
    max_size=5,
)


def parsed(content: Column) -> Column:
    return transform(split_csv_records(content), csv_fields)


@given(st.lists(RECORDS, min_size=15), st.sampled_from(["\n", "\r\n"]))
def test_records_round_trip(evaluate, files, line_end):
    assert (
        evaluate(
            parsed, [csv_text(records[1:], records[0], line_end) for records in files]
        )
        == files
    )


def test_blank_lines_are_skipped_and_trailing_newline_is_optional(evaluate):
    assert evaluate(parsed, ["", "\n\r\n", "\na,b\r\n\r\n,\nc"]) == [
        [],
        [],
        [["a", "b"], ["", ""], ["c"]],
    ]


def test_multi_megabyte_field_is_not_truncated(evaluate):
    field = 'say "hi",\n' * 200_000
    assert evaluate(parsed, [csv_text([], [field, *"x" * 20_000])]) == [
        [[field, *"x" * 20_000]]
    ]
