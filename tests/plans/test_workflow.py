"""End-to-end workflow tests, including resuming after an interruption."""

import re

import pytest

from tests.builders import MISSING, LandingBuilder, document
from tests.comparison import assert_same_rows, get_physical_plan
from videolake.plans.workflow import STAGES, ResumableWorkflow, run_workflow
from videolake.sources.lake import read_table
from videolake.sources.responses import read_responses
from videolake.sources.warehouse import WarehouseTable
from videolake.storage import paths

EXPECTED_REPORT = [
    (1, "loaded", 3, 3, 5),
    (2, "invalid", 1, 0, 0),
    (3, "unfetched", 0, 0, 0),
    (4, "loaded", 0, 0, 0),
]


@pytest.fixture
def inputs(spark, make_lake) -> tuple:
    landing = LandingBuilder()
    landing.whole_run(
        1, "good", [document("a"), document("a"), document("b", categoryId="99")]
    )
    landing.whole_run(2, "hides likes", [document("c", likeCount=MISSING)])
    landing.run(3, "never called")
    landing.whole_run(4, "no videos", [])
    lake = make_lake(
        **landing.tables, video_categories=[("10", "Music"), ("10", "Songs")]
    )
    runs, categories = (
        read_table(spark, lake, name) for name in ("extract_runs", "video_categories")
    )
    return runs, read_responses(spark, lake), categories


@pytest.fixture
def stop_before_recording(monkeypatch):
    """Provide a helper that fails a stage after it writes its output but before it writes its commit marker."""
    create_marker = paths.create_marker

    def inject_failure(stage: str) -> None:
        def create_marker_or_fail(spark, path):
            if f"/{stage}/" in path:
                raise InterruptedError
            create_marker(spark, path)

        monkeypatch.setattr(paths, "create_marker", create_marker_or_fail)

    return inject_failure


def test_failure_skips_downstream_stages_and_rerun_does_not_load_twice(
    spark, inputs, tmp_path, stop_before_recording, monkeypatch
):
    table = WarehouseTable.temporary(spark)
    args = (
        *inputs,
        *(str(tmp_path / name) for name in ("archive", "staging", "typed")),
        table,
    )
    stop_before_recording("archive")
    with pytest.raises(InterruptedError):
        run_workflow(*args)
    assert [path.name for path in tmp_path.iterdir()] == ["archive"]

    monkeypatch.undo()
    run_workflow(*args)
    with pytest.raises(FileExistsError):
        run_workflow(*args)
    assert table.read().count() == 5


def test_runs_load_once_despite_failure_in_every_stage(
    spark, inputs, tmp_path, stop_before_recording, monkeypatch
):
    table = WarehouseTable.temporary(spark)

    def make_workflow() -> ResumableWorkflow:
        return ResumableWorkflow(*inputs, str(tmp_path), table)

    for stage in STAGES:
        stop_before_recording(stage)
        with pytest.raises(InterruptedError):
            make_workflow().run()
    monkeypatch.undo()
    assert make_workflow().run() == ["load"]
    assert make_workflow().run() == []
    assert_same_rows(make_workflow().report(), EXPECTED_REPORT)


def test_resume_completes_partial_load(spark, inputs, tmp_path):
    workflow = ResumableWorkflow(
        *inputs, str(tmp_path), WarehouseTable.temporary(spark)
    )
    assert workflow.run(stop_after="typed") == ["archive", "staging", "typed"]
    typed_df = spark.read.parquet(workflow.folders["typed"].latest())
    workflow.table.append(typed_df.limit(3))
    workflow.run()
    assert_same_rows(workflow.table.read(), typed_df)


def test_report_uses_two_joins_and_handles_null_and_duplicate_run_ids(
    spark, inputs, frame, tmp_path
):
    table = WarehouseTable.temporary(spark)
    ResumableWorkflow(*inputs, str(tmp_path), table).run()
    table.append(frame("run_id bigint", [(None,), (99,)]).to(table.read().schema))
    runs = frame("run_id bigint", [(1,), (1,), (2,), (3,), (4,), (None,)])
    report = ResumableWorkflow(runs, *inputs[1:], str(tmp_path), table).report()
    plan = get_physical_plan(report)
    assert_same_rows(
        report, [*EXPECTED_REPORT, EXPECTED_REPORT[0], (None, "loaded", 0, 0, 0)]
    )
    assert len(re.findall(r"^\(\d+\) \w+Join", plan, re.MULTILINE)) == 2
