"""Pipeline jobs that read from a data lake directory and write their output to scratch storage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, lit

from videolake import schemas
from videolake.functions.documents import staged_columns
from videolake.operators.cursors import (
    COMPLETE,
    SCAN_KEYS,
    explode_listed_ids,
    walk_pages,
)
from videolake.plans import (
    extract,
    fetch,
    publish,
    refresh,
    replay,
    schedule,
    staging,
    transform,
    workflow,
)
from videolake.sources import archive, files
from videolake.sources.calls import utc_now
from videolake.sources.lake import export_table_csv, read_table, read_tables
from videolake.sources.responses import Responses, select_page_responses, read_responses
from videolake.sources.snapshots import flatten_snapshots
from videolake.sources.warehouse import WarehouseTable
from videolake.storage.scratch import new_scratch_path


def extract_and_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive and stage every run's videos, and return the staged rows of successful runs."""
    runs = read_table(spark, data_dir, "extract_runs")
    work_dir = new_scratch_path(spark, "extract")
    return extract.run_extract(
        runs,
        read_responses(spark, data_dir),
        f"{work_dir}/archive",
        f"{work_dir}/staging",
    )


def extract_allowing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive and stage every fully fetched run, setting missing document fields to null."""
    runs = read_table(spark, data_dir, "extract_runs")
    work_dir = new_scratch_path(spark, "extract")
    responses = read_responses(spark, data_dir)
    return extract.run_extract(
        runs, responses, f"{work_dir}/archive", f"{work_dir}/staging", allow_gaps=True
    )


def extract_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive and stage every run's videos, and return failed runs with the failing stage or fields."""
    runs = read_table(spark, data_dir, "extract_runs")
    work_dir = new_scratch_path(spark, "extract")
    extract.run_extract(
        runs,
        read_responses(spark, data_dir),
        f"{work_dir}/archive",
        f"{work_dir}/staging",
    )
    return extract.failed_runs(spark, f"{work_dir}/archive", f"{work_dir}/staging")


def typed_parquet_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform the staged video and category CSV files into typed Parquet output."""
    staged_path, categories_path = (
        export_table_csv(spark, data_dir, name)
        for name in ("staged_videos", "video_categories")
    )
    return transform.run_typed_job(
        spark, staged_path, categories_path, new_scratch_path(spark, "typed")
    )


def text_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform the staged video and category CSV files into text CSV output."""
    staged_path, categories_path = (
        export_table_csv(spark, data_dir, name)
        for name in ("staged_videos", "video_categories")
    )
    return transform.run_text_job(
        spark, staged_path, categories_path, new_scratch_path(spark, "text")
    )


def warehouse_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform the staged videos, append them to a copy of the warehouse table, and return the full table."""
    table = _warehouse_copy(spark, data_dir)
    result_path = new_scratch_path(spark, "typed")
    staged, categories = read_tables(
        spark, data_dir, "staged_videos", "video_categories"
    )
    files.write_result_parquet(transform.type_videos(staged, categories), result_path)
    table.load(result_path)
    return table.read()


def workflow_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract, stage, transform and load all runs into a copy of the warehouse table, and return the full table."""
    table = _warehouse_copy(spark, data_dir)
    work_dir = new_scratch_path(spark, "workflow")
    runs, categories = read_tables(spark, data_dir, "extract_runs", "video_categories")
    responses = read_responses(spark, data_dir)
    workflow.run_workflow(
        runs,
        responses,
        categories,
        f"{work_dir}/archive",
        f"{work_dir}/staging",
        f"{work_dir}/typed",
        table,
    )
    return table.read()


def workflow_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop and resume the workflow twice, rerun it after completion, and return each run's status and row counts."""
    table = WarehouseTable.temporary(spark)
    work_dir = new_scratch_path(spark, "workflow")
    runs, categories = read_tables(spark, data_dir, "extract_runs", "video_categories")
    responses = read_responses(spark, data_dir)
    for stop_after in (workflow.STAGING, workflow.TYPED, workflow.LOAD, workflow.LOAD):
        pipeline = workflow.ResumableWorkflow(
            runs, responses, categories, work_dir, table
        )
        pipeline.run(stop_after)
    return pipeline.report()


def channels_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each channel's latest recorded responses into a new warehouse table, and return its rows and statuses."""
    table = WarehouseTable.temporary(spark)
    work_dir = new_scratch_path(spark, "workflow")
    recorded_runs, categories = read_tables(
        spark, data_dir, "extract_runs", "video_categories"
    )

    def land_recorded_responses(runs: DataFrame, landing_dir: str) -> Responses:
        return fetch.land_recorded_runs(
            runs, recorded_runs, read_responses(spark, data_dir), landing_dir
        )

    outcomes = workflow.load_channels(
        recorded_runs,
        land_recorded_responses,
        categories,
        f"{work_dir}/lake",
        work_dir,
        table,
        utc_now(),
    )
    loaded = table.read().select(
        "channel_id", lit(workflow.LOADED).alias("status"), *schemas.WAREHOUSE_COLUMNS
    )
    not_loaded = outcomes.filter(col("status") != workflow.LOADED).drop("run_id")
    return loaded.unionByName(not_loaded, allowMissingColumns=True)


def publish_channel_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each channel's JSON archive and staged CSV under fixed file names, then read them back."""
    output_dir = new_scratch_path(spark, "published")
    publish.publish_runs(
        read_table(spark, data_dir, "extract_runs"),
        read_responses(spark, data_dir),
        output_dir,
    )
    return publish.read_published(spark, output_dir)


def schedule_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule each channel's next extract within a quota of 100 API calls per day, least recently fetched first."""
    return schedule.schedule_channels(
        read_table(spark, data_dir, "extract_runs"), read_responses(spark, data_dir)
    )


def archive_raw_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the fetched documents with all their fields, then read the archive back."""
    path = new_scratch_path(spark, "archive")
    staging.archive_responses(read_table(spark, data_dir, "video_responses"), path)
    documents = archive.read_archive_payloads(
        spark, path, archive.RESPONSE_LINEAGE_SCHEMA, schemas.VIDEO_ID_ITEM_SCHEMA
    )
    return documents.select(
        "response_id",
        "item_no",
        "run_id",
        col("document.id").alias("video_id"),
        "payload",
    )


def export_json_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the archive with one JSON array per file, and return the flattened documents."""
    work_dir = new_scratch_path(spark, "export")
    staging.archive_responses(
        read_table(spark, data_dir, "video_responses"), f"{work_dir}/archive"
    )
    archive.export_arrays(spark, f"{work_dir}/archive", f"{work_dir}/arrays")
    return archive.read_json_arrays(spark, f"{work_dir}/arrays").select(
        col("id").alias("video_id"), *staged_columns()
    )


def encode_documents_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the snapshots as JSON documents, then read back the payloads and selected fields."""
    path = new_scratch_path(spark, "archive")
    staging.archive_snapshots(read_table(spark, data_dir, "video_snapshots"), path)
    return archive.read_archive_payloads(
        spark, path, archive.SNAPSHOT_LINEAGE_SCHEMA, schemas.SNAPSHOT_DOCUMENT_SCHEMA
    ).select(
        "snapshot_id",
        "payload",
        col("document.id").alias("video_id"),
        "document.snippet.title",
        "document.snippet.description",
        col("document.statistics.viewCount").alias("view"),
    )


def stage_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the snapshots that have all required fields, then read the CSV back."""
    path = new_scratch_path(spark, "staging")
    staging.stage_snapshots(read_table(spark, data_dir, "video_snapshots"), path)
    return files.read_staged_csv(spark, path)


def typed_videos_with_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the snapshots directly to typed Parquet, preserving their IDs and 64-bit counts."""
    path = new_scratch_path(spark, "typed")
    snapshots, categories = read_tables(
        spark, data_dir, "video_snapshots", "video_categories"
    )
    files.write_result_parquet(transform.type_snapshots(snapshots, categories), path)
    return files.read_result_parquet(spark, path)


def single_file_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the warehouse table as a single Parquet file, and return its rows with the data file count."""
    path = new_scratch_path(spark, "export")
    files.write_result_parquet(
        read_table(spark, data_dir, "warehouse_videos"), path, single_file=True
    )
    exported = files.read_result_parquet(spark, path)
    return exported.withColumn("data_files", lit(len(exported.inputFiles())))


def walk_playlist_cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each scan's video IDs in playlist order, flagging whether the scan completed."""
    playlist_items = explode_listed_ids(
        walk_pages(select_page_responses(read_table(spark, data_dir, "playlist_pages")))
    )
    is_complete = (col("ending") == COMPLETE).alias("complete")
    return playlist_items.select(
        *SCAN_KEYS, col("pos").cast("int"), "page_no", "video_id", is_complete
    )


def extract_resume_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request that each unfinished run must retry to resume."""
    runs = read_table(spark, data_dir, "extract_runs")
    return replay.unfinished_runs(
        replay.replay_runs(runs, read_responses(spark, data_dir)).progress
    )


def join_video_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up playlist video IDs in the stored snapshots instead of calling the API."""
    pages, snapshots = read_tables(spark, data_dir, "playlist_pages", "video_snapshots")
    return refresh.listed_video_details(pages, snapshots)


def plan_refresh_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch videos not polled for over a week into detail requests, least recently polled first."""
    return refresh.refresh_batches(read_table(spark, data_dir, "video_snapshots"))


def snapshots_from_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert extracted documents to snapshots for the polling reports, and return them with typed columns."""
    snapshots, rejected = refresh.response_snapshots(
        read_table(spark, data_dir, "video_responses")
    )
    files.write_result_parquet(
        rejected, new_scratch_path(spark, refresh.UNNAMED_DOCUMENTS)
    )
    return flatten_snapshots(snapshots).withColumn("tags", array_join("tags", ","))


def _warehouse_copy(spark: SparkSession, data_dir: str) -> WarehouseTable:
    table = WarehouseTable.temporary(spark)
    table.append(read_table(spark, data_dir, "warehouse_videos"))
    return table
