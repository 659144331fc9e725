"""Tests for filtering landed API responses. All IDs and response bodies are synthetic."""

from pyspark.sql.functions import assert_true, col

from tests.comparison import assert_same_rows
from videolake.sources.responses import make_run_filter


def test_run_filter_does_not_evaluate_runs_for_empty_input(frame):
    failing_runs = frame("run_id bigint", [(1,)]).filter(
        assert_true(col("run_id") < 0).isNull()
    )
    empty_df = frame("run_id bigint, title string", [])
    filtered_df = empty_df.transform(make_run_filter(failing_runs))
    assert filtered_df.schema == empty_df.schema and filtered_df.collect() == []


def test_run_filter_is_unaffected_by_null_and_duplicate_run_ids(frame, any_skew):
    df = frame(
        "run_id bigint, title string",
        [(1, "a"), (1, "a"), (2, "b"), (3, None), (4, "c"), (None, "d")],
    )
    runs = frame("run_id bigint", [(1,), (3,), (3,), (None,)])
    assert_same_rows(
        df.transform(make_run_filter(runs)), [(1, "a"), (1, "a"), (3, None)]
    )
    assert df.transform(make_run_filter(runs.limit(0))).isEmpty()
