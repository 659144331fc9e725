"""End-to-end CLI tests, from API fetch to warehouse load. The service URL is fake."""

import shlex

import pytest

from tests.builders import csv_text
from tests.fake_service import FakeService
from videolake import catalog, cli, schemas


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a helper that runs a CLI command with `~` expanded to `tmp_path` and returns its stdout."""
    (tmp_path / "categories.csv").write_text(
        csv_text([("10", "Music")], schemas.CATEGORY_COLUMNS)
    )

    def run_command(command: str) -> str:
        cli.main([arg.replace("~", str(tmp_path)) for arg in shlex.split(command)])
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def fetched(run, tmp_path, monkeypatch) -> str:
    """Fetch one valid and one unknown channel, and return the CLI options that point to the fetched data."""
    monkeypatch.setattr(cli, "HttpFetch", lambda url, key: FakeService({"good": 60}))
    (tmp_path / "channels.txt").write_text("good \n\nunknown\n")
    run("trigger --channels ~/channels.txt --lake ~/lake --output ~/runs")
    input_args = "--runs ~/runs --lake ~/lake"
    assert "channel" in run(f"fetch {input_args} --service-url https://service.example")
    return input_args


def test_workflow_runs_stage_by_stage(spark, run, fetched, tmp_path):
    assert "unfetched" in run(
        f"extract {fetched} --archive ~/archive --staging ~/staging"
    )
    run("export-arrays --archive ~/archive --output ~/arrays")
    run(
        "text --staged ~/staging --categories ~/categories.csv --output ~/text --single-file"
    )
    run("typed --staged ~/staging --categories ~/categories.csv --output ~/typed")
    run("load --result ~/typed --table by_stages")
    (text_file,) = (tmp_path / "text").glob("*.csv")
    assert len(text_file.read_text().splitlines()) == 61
    assert spark.read.json(str(tmp_path / "arrays")).count() == 60
    assert spark.table("by_stages").filter("yt_category = 'Music'").count() == 60
    assert {file.suffix for file in (tmp_path / "arrays").glob("part-*")} == {".json"}
    assert run("current --path ~/staging").split() == [
        f"{tmp_path}/staging/00000001/data"
    ]


def test_load_merge_and_compact_operate_on_same_table(spark, run, tmp_path):
    def read_titles(table_name: str) -> list[str]:
        return sorted(row.title for row in spark.table(table_name).collect())

    for title in "abc":
        (tmp_path / f"{title}.csv").write_text(
            csv_text([("2022-07-04", title, "en", "10")])
        )
        run(
            f"typed --staged ~/{title}.csv --categories ~/categories.csv --output ~/{title}"
        )
    for command in (
        "load --result ~/a",
        "load --result ~/a",
        "compact",
        "load --result ~/b",
        "compact",
    ):
        run(f"{command} --table single --location ~/table")
    assert read_titles("single") == ["a", "b"]
    assert run("superseded --path ~/table").split() == [
        f"{tmp_path}/table/_rewrites/00000001"
    ]

    assert "inserted" in run("merge --result ~/c --table forgotten --location ~/table")
    assert "true" in run("audit-load --result ~/a --table forgotten --held ~/held")
    assert read_titles("forgotten") == ["a", "a", "b", "c"]
    assert spark.read.parquet(run("current --path ~/table").strip()).count() == 4


def test_run_command_loads_channels_into_warehouse(spark, run, fetched):
    base_cmd = "run --channels ~/channels.txt --categories ~/categories.csv"
    live_cmd = f"{base_cmd} --lake ~/live --work-dir ~/first --table started --service-url https://service.example"
    for cmd in (
        live_cmd,
        live_cmd,
        f"{base_cmd} --lake ~/again --work-dir ~/second --table replayed --recorded ~/lake",
    ):
        assert {"loaded", "unfetched"} <= set(run(cmd).replace("|", " ").split())
    for table in ("started", "replayed"):
        assert spark.table(table).groupBy("channel_id").count().collect() == [
            ("good", 60)
        ]


def test_publish_schedule_and_purge_commands(spark, run, fetched, tmp_path):
    assert (
        run(f"publish {fetched} --bucket ~/raw --csv-name flat.csv")
        .split()[1]
        .endswith("/channel_id=*/flat.csv")
    )
    assert (
        len(
            (tmp_path / "raw" / "channel_id=good" / "flat.csv").read_text().splitlines()
        )
        == 61
    )
    run("schedule --lake ~/lake --output ~/plan --calls-per-day 3")
    schedule = spark.read.parquet(str(tmp_path / "plan")).select(
        "channel_id", "first_day", "last_day"
    )
    assert sorted(schedule.collect()) == [("good", 0, 1), ("unknown", 0, 0)]
    run(f"add-snapshots {fetched}")
    assert "60" in run("purge --lake ~/lake --table-path ~/purged")


def test_workflow_commands_run_end_to_end(spark, run, fetched):
    input_args = f"{fetched} --categories ~/categories.csv"
    run(
        f"workflow {input_args} --archive ~/archive --staging ~/staging --result ~/typed --table at_once"
    )
    resumable_cmd = f"resumable-workflow {input_args} --work-dir ~/work --table resumed --location ~/resumed"
    assert "archive, staging, typed, load" in run(resumable_cmd)
    assert "none" in run(resumable_cmd)
    assert spark.table("at_once").count() == spark.table("resumed").count() == 60


def test_refresh_adds_snapshots_only_for_stale_videos(run, fetched):
    run(f"add-snapshots {fetched}")
    refresh_cmd = (
        "refresh --lake ~/lake --service-url https://service.example --run-id 0"
    )
    assert run(refresh_cmd) == "New snapshots: 0\n"
    assert run(f"{refresh_cmd} --max-age-hours 0") == "New snapshots: 60\n"


def test_table_stream_and_query_commands(spark, run, odd_lake, tmp_path):
    run(
        f"update current-videos --new-rows {odd_lake}/video_snapshots.parquet --table-path ~/current"
    )
    run("export-table current-videos --table-path ~/current --output ~/exported")
    run(f"query channel_scorecard --lake {odd_lake} --output ~/scorecard")
    run(f"stream response-flatten --inbox {odd_lake} --output ~/flattened")
    exported, scorecard, documents = (
        spark.read.parquet(str(tmp_path / name)).collect()
        for name in ("exported", "scorecard", "flattened/documents")
    )
    assert documents and len(exported) == sum(channel.videos for channel in scorecard)


def test_ingests_incoming_staged_files(spark, run, tmp_path):
    (tmp_path / "bucket" / "channel").mkdir(parents=True)
    (tmp_path / "bucket" / "channel" / "videos.csv").write_text(
        csv_text([("2022-07-04", "a title", "en", "10")])
    )
    assert (
        run("load-bucket --bucket ~/bucket --table-path ~/files")
        == "Files handled: 1\n"
    )
    run(
        "stream-typed --inbox ~/bucket/channel --categories ~/categories.csv --output ~/typed"
    )
    assert [
        row.yt_category
        for row in spark.read.parquet(str(tmp_path / "typed" / "videos")).collect()
    ] == ["Music"]


def test_list_prints_every_query_with_description(run):
    lines = run("list").splitlines()
    assert [line.partition(": ")[0] for line in lines] == list(catalog.queries())
    assert all(line.endswith(".") for line in lines)


def test_missing_required_option_exits(run):
    with pytest.raises(SystemExit):
        run("typed --staged ~/staging")
