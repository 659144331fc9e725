"""Queries that run each streaming job over all available lake data, writing output to scratch space."""

from pyspark.sql import DataFrame, SparkSession

from videolake.sources.files import ROWS_PER_STAGED_FILE, write_staged_csv
from videolake.sources.lake import read_tables
from videolake.storage.scratch import new_scratch_path
from videolake.streaming.ingest import ResponseFlatten, TypedAppend
from videolake.streaming.job import StreamJob
from videolake.streaming.polling import HourlyIntake, PollSessions
from videolake.streaming.service import CallErrorWindows, ListingDetailJoin
from videolake.streaming.views import ChannelTotals, ViewMilestones

_STAGED_BATCHES = 3


def stream_typed_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the staged rows in several micro-batches of CSV files and append each row exactly once."""
    staged_videos, categories = read_tables(
        spark, data_dir, "staged_videos", "video_categories"
    )
    files_per_batch = spark.sparkContext.defaultParallelism
    job = TypedAppend(
        spark,
        new_scratch_path(spark, "inbox"),
        new_scratch_path(spark, "stream"),
        categories,
        files_per_batch,
    )
    rows_per_file = staged_videos.count() // (_STAGED_BATCHES * files_per_batch) + 1
    write_staged_csv(staged_videos, job.inbox, min(rows_per_file, ROWS_PER_STAGED_FILE))
    job.run()
    return job.read()


def stream_response_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and flatten detail responses, routing failed or malformed ones to a dead-letter table."""
    return _run_and_read(ResponseFlatten, spark, data_dir)


def stream_channel_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain view totals per channel using the latest poll of each video."""
    return _run_and_read(ChannelTotals, spark, data_dir)


def stream_view_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when a video reaches 1,000 views and each subsequent power of ten."""
    return _run_and_read(ViewMilestones, spark, data_dir)


def stream_call_error_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the API failure rate over sliding windows."""
    return _run_and_read(CallErrorWindows, spark, data_dir)


def stream_listing_detail_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join listed video IDs to detail responses, leaving `answered_at` null if none follows within ten minutes."""
    return _run_and_read(ListingDetailJoin, spark, data_dir)


def stream_hourly_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count snapshots by fetch hour, copying those that land more than a day late to a separate table."""
    return _run_and_read(HourlyIntake, spark, data_dir)


def stream_poll_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each channel's polls into sessions."""
    return _run_and_read(PollSessions, spark, data_dir)


def _run_and_read(
    job_class: type[StreamJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    job = job_class(spark, data_dir, new_scratch_path(spark, "stream"))
    job.run()
    return job.read()
