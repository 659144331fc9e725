"""Command-line interface. Each command is a function whose parameters after `spark` become its CLI options."""

import argparse
import inspect
import logging
import os
import typing
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, trim
from pyspark.sql.types import StructType

from videolake import catalog, schemas
from videolake.analytics.sketches import PollingCoverage
from videolake.maintenance import warehouse
from videolake.maintenance.channels import ChannelDimension
from videolake.maintenance.purge import purge_removed
from videolake.maintenance.uploads import StagedFileTable
from videolake.maintenance.videos import CurrentVideos, DailyStatistics
from videolake.plans.extract import failed_runs, run_extract
from videolake.plans.fetch import fetch_runs, land_recorded_runs
from videolake.plans.publish import FileNames, publish_runs
from videolake.plans.refresh import (
    STALE_AFTER_HOURS,
    append_snapshots,
    refresh_stale_videos,
)
from videolake.plans.replay import replay_runs, unfinished_runs
from videolake.plans.runs import trigger_runs
from videolake.plans.schedule import CALLS_PER_DAY, schedule_channels
from videolake.plans.transform import run_text_job, run_typed_job
from videolake.plans.workflow import ResumableWorkflow, load_channels, run_workflow
from videolake.quality.drift import MAX_DISTANCE, audited_load
from videolake.session import build_session
from videolake.sources import archive as archives
from videolake.sources.bucket import ARCHIVE_FILE, STAGED_FILE
from videolake.sources.calls import Client, HttpFetch, utc_now
from videolake.sources.files import (
    read_category_csv,
    read_result_parquet,
    write_result_parquet,
)
from videolake.sources.lake import read_table, read_table_or_empty, read_tables
from videolake.sources.responses import (
    RESPONSE_TABLES,
    Responses,
    make_run_filter,
    read_responses,
)
from videolake.sources.warehouse import (
    WarehouseTable,
    resolve_table_path,
    get_rewrite_versions,
)
from videolake.storage.tables import Table
from videolake.storage.versions import VersionedFolder, resolve_data_path
from videolake.streaming.ingest import ResponseFlatten, TypedAppend
from videolake.streaming.polling import HourlyIntake, PollSessions
from videolake.streaming.service import CallErrorWindows, ListingDetailJoin
from videolake.streaming.views import ChannelTotals, ViewMilestones

API_KEY_ENV_VAR = "VIDEOLAKE_API_KEY"

# Tables maintained by `update`, each paired with its source table in the lake.
UPDATED_TABLES = {
    "current-videos": (CurrentVideos, "video_snapshots"),
    "daily-statistics": (DailyStatistics, "video_snapshots"),
    "polling-coverage": (PollingCoverage, "video_snapshots"),
    "channels": (ChannelDimension, "channel_responses"),
    "staged-files": (StagedFileTable, "bucket_files"),
}
STREAMS = {
    "response-flatten": ResponseFlatten,
    "channel-totals": ChannelTotals,
    "view-milestones": ViewMilestones,
    "call-error-windows": CallErrorWindows,
    "listing-detail-join": ListingDetailJoin,
    "hourly-intake": HourlyIntake,
    "poll-sessions": PollSessions,
}


def run(
    spark: SparkSession,
    channels: str,
    lake: str,
    categories: str,
    work_dir: str,
    table: str,
    location: str = "",
    service_url: str = "",
    recorded: str = "",
    tasks: int = 0,
    calls_per_second: float = 0.0,
) -> None:
    """Run the end-to-end pipeline from a channel list to the warehouse. Rerun to resume after an interruption."""
    if bool(service_url) == bool(recorded):
        raise SystemExit("Give either --service-url or --recorded.")

    def land_responses(runs: DataFrame, landing_dir: str) -> Responses:
        if service_url:
            return fetch_runs(
                runs,
                _build_client(spark, service_url, tasks, calls_per_second),
                landing_dir,
                tasks,
            )
        recorded_runs_df = read_table(spark, recorded, "extract_runs")
        return land_recorded_runs(
            runs, recorded_runs_df, read_responses(spark, recorded), landing_dir
        )

    inputs = (
        _read_channels(spark, channels),
        land_responses,
        read_category_csv(spark, categories),
    )
    _show_counts(
        load_channels(
            *inputs, lake, work_dir, WarehouseTable(spark, table, location), utc_now()
        ),
        "status",
    )


def trigger(spark: SparkSession, channels: str, lake: str, output: str) -> None:
    """Register a run in the lake for each listed channel, and write the new runs for downstream commands."""
    trigger_runs(_read_channels(spark, channels), lake, output, utc_now())


def schedule(
    spark: SparkSession, lake: str, output: str, calls_per_day: int = CALLS_PER_DAY
) -> None:
    """Schedule the next extraction of each channel in the lake within the daily API quota."""
    runs_df = read_table(spark, lake, "extract_runs")
    write_result_parquet(
        schedule_channels(runs_df, read_responses(spark, lake), calls_per_day), output
    )


def fetch(
    spark: SparkSession,
    runs: str,
    lake: str,
    service_url: str,
    tasks: int = 0,
    calls_per_second: float = 0.0,
) -> None:
    """Call the API for the given runs and land every response in the lake. Rerun to complete failed runs."""
    runs_df = _read_table(spark, runs, "extract_runs")
    responses = fetch_runs(
        runs_df, _build_client(spark, service_url, tasks, calls_per_second), lake, tasks
    )
    _show_counts(unfinished_runs(replay_runs(runs_df, responses).progress), "stage")


def add_snapshots(spark: SparkSession, runs: str, lake: str) -> None:
    """Append the runs' fetched documents to the lake's snapshot table for use by refreshes and reports."""
    _, responses = _read_runs_and_responses(spark, runs, lake)
    append_snapshots(responses.videos, lake)


def refresh(
    spark: SparkSession,
    lake: str,
    service_url: str,
    run_id: int,
    max_age_hours: int = STALE_AFTER_HOURS,
    tasks: int = 0,
    calls_per_second: float = 0.0,
) -> None:
    """Refetch stale videos from the API, and append the calls and new snapshots to the lake."""
    client = _build_client(spark, service_url, tasks, calls_per_second)
    new_snapshots_df = refresh_stale_videos(
        spark, lake, client, run_id, utc_now(), max_age_hours, tasks
    )
    print("New snapshots:", new_snapshots_df.count())


def extract(
    spark: SparkSession,
    runs: str,
    lake: str,
    archive: str,
    staging: str,
    allow_gaps: bool = False,
) -> None:
    """Archive the runs' landed documents as JSON and stage them as CSV, replacing earlier output."""
    run_extract(
        *_read_runs_and_responses(spark, runs, lake), archive, staging, allow_gaps
    )
    _show_counts(failed_runs(spark, archive, staging), "status", "cause")


def publish(
    spark: SparkSession,
    runs: str,
    lake: str,
    bucket: str,
    json_name: str = ARCHIVE_FILE,
    csv_name: str = STAGED_FILE,
) -> None:
    """Write the JSON archive and staged CSV to per-channel folders with fixed file names, and print the paths."""
    patterns = publish_runs(
        *_read_runs_and_responses(spark, runs, lake),
        bucket,
        FileNames(json_name, csv_name),
    )
    print(*patterns, sep="\n")


def export_arrays(
    spark: SparkSession,
    archive: str,
    output: str,
    per_file: int = archives.DOCUMENTS_PER_ARRAY,
) -> None:
    """Export an archive as files that each contain one JSON array."""
    archives.export_arrays(spark, archive, output, per_file)


def typed(
    spark: SparkSession,
    staged: str,
    categories: str,
    output: str,
    single_file: bool = False,
    splittable: bool = False,
    wide_counts: bool = False,
) -> None:
    """Transform staged CSV and the category CSV into the typed Parquet result."""
    run_typed_job(
        spark,
        staged,
        categories,
        output,
        single_file,
        splittable,
        "bigint" if wide_counts else "int",
    )


def text(
    spark: SparkSession,
    staged: str,
    categories: str,
    output: str,
    single_file: bool = False,
    splittable: bool = False,
) -> None:
    """Transform staged CSV and the category CSV into the text CSV result."""
    run_text_job(spark, staged, categories, output, single_file, splittable)


def load(spark: SparkSession, result: str, table: str, location: str = "") -> None:
    """Append a typed result to a catalog table."""
    WarehouseTable(spark, table, location).load(result)


def audit_load(
    spark: SparkSession,
    result: str,
    table: str,
    held: str,
    location: str = "",
    max_distance: float = MAX_DISTANCE,
) -> None:
    """Append a typed result to a catalog table, or quarantine it if its distribution drifts from the table's."""
    audited_load(
        WarehouseTable(spark, table, location),
        read_result_parquet(spark, result),
        held,
        max_distance,
    ).show()


def workflow(
    spark: SparkSession,
    runs: str,
    lake: str,
    categories: str,
    archive: str,
    staging: str,
    result: str,
    table: str,
    location: str = "",
) -> None:
    """Run the extract, staging, type conversion and load steps in sequence."""
    inputs = (
        *_read_runs_and_responses(spark, runs, lake),
        read_category_csv(spark, categories),
    )
    run_workflow(
        *inputs, archive, staging, result, WarehouseTable(spark, table, location)
    )
    _show_counts(failed_runs(spark, archive, staging), "status", "cause")


def resumable_workflow(
    spark: SparkSession,
    runs: str,
    lake: str,
    categories: str,
    work_dir: str,
    table: str,
    location: str = "",
) -> None:
    """Run the workflow with checkpoints so it can resume after any interruption, loading each run exactly once."""
    inputs = (
        *_read_runs_and_responses(spark, runs, lake),
        read_category_csv(spark, categories),
    )
    pipeline = ResumableWorkflow(
        *inputs, work_dir, WarehouseTable(spark, table, location)
    )
    print("Stages run:", ", ".join(pipeline.run()) or "none")
    _show_counts(pipeline.report(), "status")


def merge(spark: SparkSession, result: str, table: str, location: str = "") -> None:
    """Upsert a typed result into a catalog table, replacing reloaded videos."""
    df = read_result_parquet(spark, result)
    _show_counts(
        warehouse.merge_extract(_open_warehouse(spark, table, location, df.schema), df),
        "action",
    )


def compact(spark: SparkSession, table: str, location: str = "") -> None:
    """Deduplicate a catalog table to one row per video."""
    target_table = _open_warehouse(
        spark, table, location, StructType.fromDDL(schemas.WAREHOUSE_SCHEMA)
    )
    _show_counts(warehouse.compact(target_table), "copies")


def purge(spark: SparkSession, lake: str, table_path: str) -> None:
    """Write the lake's snapshots to a table, excluding videos that their channels have removed."""
    snapshots, pages, runs = read_tables(
        spark, lake, "video_snapshots", "playlist_pages", "extract_runs"
    )
    report = purge_removed(
        snapshots,
        pages,
        runs,
        Table(spark, table_path, schemas.TABLE_SCHEMAS["video_snapshots"]),
    )
    _show_counts(report.withColumn("removed", col("removed_by").isNotNull()), "removed")


def update(
    spark: SparkSession, kind: Literal[*UPDATED_TABLES], new_rows: str, table_path: str
) -> None:
    """Merge newly landed Parquet rows into one of the maintained tables."""
    table_class, source_table = UPDATED_TABLES[kind]
    table_class(spark, table_path).load(_read_table(spark, new_rows, source_table))


def load_bucket(spark: SparkSession, bucket: str, table_path: str) -> None:
    """Incrementally load new staged CSV files from a bucket into the staged files table."""
    print("Files handled:", StagedFileTable(spark, table_path).load_bucket(bucket))


def export_table(
    spark: SparkSession, kind: Literal[*UPDATED_TABLES], table_path: str, output: str
) -> None:
    """Export the current rows of a maintained table as plain Parquet."""
    table_class, _ = UPDATED_TABLES[kind]
    write_result_parquet(table_class(spark, table_path).read(), output)


def current(spark: SparkSession, path: str) -> None:
    """Print the current data path of a versioned output or catalog table location."""
    print(resolve_data_path(spark, resolve_table_path(spark, path)))


def superseded(spark: SparkSession, path: str) -> None:
    """List the superseded folders of a versioned output so a retention policy can expire them."""
    for output in (
        VersionedFolder(spark, path),
        get_rewrite_versions(spark, path),
        DailyStatistics(spark, path),
    ):
        for folder in output.superseded():
            print(folder)


def stream(
    spark: SparkSession,
    job: Literal[*STREAMS],
    inbox: str,
    output: str,
    interval: str = "",
) -> None:
    """Stream incoming Parquet files. Stops after the available files unless a trigger interval is given."""
    STREAMS[job](spark, inbox, output).run(interval)


def stream_typed(
    spark: SparkSession, inbox: str, categories: str, output: str, interval: str = ""
) -> None:
    """Convert incoming staged CSV files to typed rows and append them to a Parquet table exactly once."""
    TypedAppend(spark, inbox, output, read_category_csv(spark, categories)).run(
        interval
    )


def query(
    spark: SparkSession, name: Literal[*catalog.queries()], lake: str, output: str = ""
) -> None:
    """Run a named query over a lake folder. Shows its first rows, or writes all of them as Parquet."""
    result_df = catalog.queries()[name](spark, lake)
    if output:
        write_result_parquet(result_df, output)
    else:
        result_df.show()


COMMANDS = (
    run,
    trigger,
    schedule,
    fetch,
    add_snapshots,
    refresh,
    extract,
    publish,
    export_arrays,
    typed,
    text,
    load,
    audit_load,
    workflow,
    resumable_workflow,
    merge,
    compact,
    purge,
    update,
    load_bucket,
    export_table,
    current,
    superseded,
    stream,
    stream_typed,
    query,
)

OPTION_HELP = {
    "allow_gaps": "stage a missing field as null instead of failing its run",
    "archive": "versioned folder of the JSON archive",
    "bucket": "folder with one subfolder of uploads per channel",
    "calls_per_day": "the service's daily allowance",
    "calls_per_second": "the most calls that all tasks together start in a second; by default no limit",
    "categories": "CSV file with the header id,title",
    "channels": "text file with one channel id per line",
    "csv_name": "name of each channel's staged file",
    "held": "versioned folder for results that are held back",
    "inbox": "folder in which the files arrive",
    "interval": "keep running, with a batch this often, such as '1 minute'",
    "json_name": "name of each channel's archive file",
    "lake": "folder with one NAME.parquet per table",
    "location": "the folder under which the catalog table keeps its files",
    "max_age_hours": "how old a video's last poll may be",
    "max_distance": "the share of rows by which a column's distribution may differ",
    "new_rows": "Parquet file or folder with the newly landed rows",
    "output": "folder to write to",
    "path": "a versioned folder",
    "per_file": "the most documents in one file",
    "recorded": "another lake, whose landed responses answer in place of the service",
    "result": "folder of the typed Parquet result",
    "run_id": "the run under which the calls are landed",
    "runs": "Parquet file or folder with the runs, as trigger writes them",
    "service_url": f"the service's base address; an API key is read from ${API_KEY_ENV_VAR}",
    "single_file": "write one data file instead of one per task",
    "splittable": "let many tasks share one staged file; no field may hold a line break",
    "staged": "staged CSV file, folder or versioned folder",
    "staging": "versioned folder of the staged CSV",
    "table": "name of the catalog table",
    "table_path": "versioned folder of the table",
    "tasks": "the most requests in flight; by default the cluster's cores",
    "wide_counts": "type counts as 64-bit numbers",
    "work_dir": "folder for the stages' output and the record of those finished",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    if command:
        logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
        logging.getLogger("videolake").setLevel(logging.INFO)
        command(build_session(f"videolake {command.__name__}"), **options)
    else:
        for name, named_query in catalog.queries().items():
            print(f"{name}: {named_query.__doc__}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="videolake", description="Spark jobs for video metadata."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the named queries.").set_defaults(
        command=None
    )
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            _add_option(subparser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    name = parameter.name
    annotation = parameter.annotation
    default = parameter.default
    flag = f"--{name.replace('_', '-')}"
    if choices := typing.get_args(annotation):
        parser.add_argument(
            name, choices=choices, metavar=name.upper(), help="one of: %(choices)s"
        )
    elif annotation is bool:
        parser.add_argument(flag, action="store_true", help=OPTION_HELP[name])
    else:
        parser.add_argument(
            flag,
            type=annotation,
            required=default is parameter.empty,
            default=default,
            help=OPTION_HELP[name],
        )


def _build_client(
    spark: SparkSession, service_url: str, tasks: int, calls_per_second: float
) -> Client:
    interval = (
        (tasks or spark.sparkContext.defaultParallelism) / calls_per_second
        if calls_per_second
        else 0.0
    )
    return Client(
        HttpFetch(service_url, os.environ.get(API_KEY_ENV_VAR)),
        min_interval_seconds=interval,
    )


def _read_channels(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.text(path)
        .select(trim("value").alias("channel_id"))
        .filter(col("channel_id") != "")
    )


def _read_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    return spark.read.schema(schemas.TABLE_SCHEMAS[table]).parquet(path)


def _open_warehouse(
    spark: SparkSession, name: str, location: str, schema: StructType
) -> WarehouseTable:
    table = WarehouseTable(spark, name, location)
    table.create_if_absent(schema)
    return table


def _read_runs_and_responses(
    spark: SparkSession, runs: str, lake: str
) -> tuple[DataFrame, Responses]:
    runs_df = _read_table(spark, runs, "extract_runs")
    response_dfs = (read_table_or_empty(spark, lake, name) for name in RESPONSE_TABLES)
    return runs_df, Responses(*map(make_run_filter(runs_df), response_dfs))


def _show_counts(df: DataFrame, *group_cols: str) -> None:
    df.groupBy(*group_cols).count().orderBy(desc("count")).show(truncate=False)
