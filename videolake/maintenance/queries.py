"""Entry points that run the maintenance jobs on a data lake directory and write new tables to scratch storage."""

from pyspark.sql import DataFrame, SparkSession

from videolake import schemas
from videolake.maintenance import channels, purge, uploads, videos, warehouse
from videolake.operators.arrivals import split_by_time
from videolake.plans.transform import type_videos
from videolake.sources.files import write_result_parquet
from videolake.sources.lake import read_table, read_tables
from videolake.sources.warehouse import WarehouseTable
from videolake.storage.scratch import new_scratch_path
from videolake.storage.tables import Table


def warehouse_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged videos into a new version of the warehouse, so that reloaded videos are replaced."""
    typed_videos = type_videos(
        *read_tables(spark, data_dir, "staged_videos", "video_categories")
    )
    existing_videos = read_table(spark, data_dir, "warehouse_videos")
    return warehouse.merge_extract(
        WarehouseTable.temporary(spark), typed_videos, existing_videos
    )


def warehouse_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a new version of the warehouse, deduplicated to one row per video."""
    return warehouse.compact(
        WarehouseTable.temporary(spark), read_table(spark, data_dir, "warehouse_videos")
    )


def video_current_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current videos table from three batches of snapshots, in arrival order."""
    table = videos.CurrentVideos(spark, new_scratch_path(spark, "current"))
    for batch in split_by_time(
        read_table(spark, data_dir, "video_snapshots"), "landed_at", 3
    ):
        table.load(batch)
    return table.read()


def daily_statistics_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the end-of-day statistics table from two batches of snapshots, in arrival order."""
    table = videos.DailyStatistics(spark, new_scratch_path(spark, "daily"))
    for batch in split_by_time(
        read_table(spark, data_dir, "video_snapshots"), "landed_at", 2
    ):
        table.load(batch)
    return table.read().drop("fetched_at")


def video_metadata_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history of each video's title, category and language as validity periods (SCD Type 2)."""
    snapshots = read_table(spark, data_dir, "video_snapshots")
    return videos.rebuild_metadata_history(
        snapshots, new_scratch_path(spark, "history")
    )


def channel_dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the channel dimension from two batches of channel responses and report unresolved channels."""
    table = channels.ChannelDimension(spark, new_scratch_path(spark, "channels"))
    for batch in split_by_time(
        read_table(spark, data_dir, "channel_responses"), "fetched_at", 2
    ):
        table.load(batch)
    write_result_parquet(table.unresolved(), new_scratch_path(spark, "unresolved"))
    return table.channels()


def playlist_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the videos added to or removed from each playlist between complete scans."""
    return channels.playlist_changes(
        *read_tables(spark, data_dir, "playlist_pages", "extract_runs")
    )


def read_staged_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records of all staged CSV files in the bucket, reporting files with an unexpected header."""
    records, _ = uploads.import_staged_files(
        read_table(spark, data_dir, "bucket_files"), new_scratch_path(spark, "import")
    )
    return records


def archive_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a keyed, typed video table using only the bucket's JSON archives."""
    files = read_table(spark, data_dir, "bucket_files")
    backfilled_videos, _ = uploads.backfill_from_archives(
        files, new_scratch_path(spark, "backfill")
    )
    return backfilled_videos


def category_file_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the manually uploaded category files into a list with unique ids."""
    files, categories = read_tables(spark, data_dir, "bucket_files", "video_categories")
    merged, _ = uploads.merge_category_files(
        files, categories, new_scratch_path(spark, "categories")
    )
    return merged


def incremental_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the bucket's staged files incrementally: first those uploaded by the midpoint, then the full listing."""
    table = uploads.StagedFileTable(spark, new_scratch_path(spark, "uploads"))
    files = read_table(spark, data_dir, "bucket_files")
    first_batch, _ = split_by_time(files, "uploaded_at", 2)
    table.load(first_batch)
    table.load(files)
    return table.read()


def purge_removed_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the snapshots, excluding videos removed from their channels, and return a per-video purge report."""
    snapshots, pages, runs = read_tables(
        spark, data_dir, "video_snapshots", "playlist_pages", "extract_runs"
    )
    table = Table(
        spark,
        new_scratch_path(spark, "snapshots"),
        schemas.TABLE_SCHEMAS["video_snapshots"],
    )
    return purge.purge_removed(snapshots, pages, runs, table)
