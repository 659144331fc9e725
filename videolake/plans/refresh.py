"""Reduce API calls by reusing stored documents and refetching only stale ones."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    lit,
    make_dt_interval,
    posexplode,
    zeroifnull,
)

from videolake import schemas
from videolake.functions.json_text import parse_response_items
from videolake.functions.times import timestamp_ntz_literal
from videolake.operators.batching import batch_ids
from videolake.operators.groups import estimate_group_skew
from videolake.operators.lookup import lookup_join
from videolake.operators.ordered import running_totals, with_position
from videolake.operators.selection import deduplicate_by_id, latest_per_key
from videolake.plans.fetch import fetch_in_batches
from videolake.sources.calls import Client
from videolake.sources.lake import read_table, read_table_or_empty, table_path
from videolake.sources.responses import select_page_responses, is_successful
from videolake.sources.service import call_videos
from videolake.sources.snapshots import POLL_ORDER, latest_videos
from videolake.storage.appends import append_parquet
from videolake.storage.scratch import materialize

STALE_AFTER_HOURS = 168

# Reject table, stored alongside the snapshots, for documents missing a video or channel ID.
UNNAMED_DOCUMENTS = "unnamed_documents"


def listed_video_details(playlist_pages: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Join each playlist item to its video's latest snapshot. Unknown IDs are dropped, matching the API."""
    pages = materialize(
        select_page_responses(playlist_pages).select(
            "response_id", "run_id", "video_ids"
        )
    )
    playlist_items = pages.select(
        "response_id", "run_id", posexplode("video_ids").alias("item_no", "video_id")
    )
    polls = snapshots.select(
        "video_id",
        *POLL_ORDER,
        "snippet.title",
        col("statistics.viewCount").alias("view")
    )
    details = materialize(
        latest_per_key(polls, ["video_id"], POLL_ORDER).drop("fetched_at")
    )
    return lookup_join(playlist_items, details, ["video_id"], "inner").select(
        "response_id", "item_no", "run_id", "video_id", "snapshot_id", "title", "view"
    )


def refresh_batches(
    snapshots: DataFrame,
    max_age_hours: int = STALE_AFTER_HOURS,
    now: datetime | None = None,
) -> DataFrame:
    """Batch each channel's stale videos into detail requests, least recently polled first.

    A video is stale if last polled more than `max_age_hours` before `now`, which defaults to the latest poll overall.
    """
    reference_time = (
        timestamp_ntz_literal(now.isoformat())
        if now
        else snapshots.agg(F.max("fetched_at")).scalar()
    )
    cutoff = reference_time - make_dt_interval(hours=lit(max_age_hours))
    stale_videos = (
        latest_videos(snapshots)
        .filter(col("fetched_at") < cutoff)
        .select("channel_id", "fetched_at", "video_id")
    )
    queued = with_position(
        stale_videos,
        estimate_group_skew(snapshots, "channel_id"),
        ["fetched_at", "video_id"],
        "first_pos",
    )
    batches = batch_ids(
        queued.withColumn("video_ids", array("video_id")), ["channel_id"]
    )
    return batches.withColumnRenamed("requested_ids", "video_ids")


def response_snapshots(
    video_responses: DataFrame, first_id: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Parse successful detail responses and return `video_snapshots` rows and rejected documents.

    Snapshot IDs are assigned from `first_id` in response order, and `landed_at` is set to `fetched_at`.
    Documents missing a video or channel ID are rejected.
    """
    items = parse_response_items(col("body"), schemas.SNAPSHOT_DOCUMENT_SCHEMA).alias(
        "items"
    )
    responses = deduplicate_by_id(
        video_responses.filter(is_successful()).select(
            "response_id", "fetched_at", items
        ),
        "response_id",
    )
    responses = materialize(
        responses.withColumn("documents", zeroifnull(array_size("items")))
    )
    document_counts = responses.select("response_id", "documents", lit(0).alias("all"))
    cumulative_counts = running_totals(
        document_counts,
        estimate_group_skew(document_counts, "all"),
        ["response_id"],
        {"documents": col("documents")},
    )
    start_ids = cumulative_counts.select(
        "response_id",
        (col("running_documents") - col("documents") + first_id).alias("start"),
    )

    with_start_ids = lookup_join(
        responses, materialize(start_ids), ["response_id"], "inner"
    )
    documents = with_start_ids.select(
        "*", posexplode("items").alias("item_no", "document")
    ).select(
        "response_id",
        "item_no",
        (col("start") + col("item_no")).alias("snapshot_id"),
        col("document.id").alias("video_id"),
        col("document.snippet.channelId").alias("channel_id"),
        "fetched_at",
        col("fetched_at").alias("landed_at"),
        col("document.snippet").dropFields("channelId").alias("snippet"),
        "document.statistics",
    )
    has_required_ids = col("video_id").isNotNull() & col("channel_id").isNotNull()
    rejected = documents.filter(~has_required_ids).select(
        "response_id", "item_no", "video_id", "channel_id"
    )
    return documents.filter(has_required_ids).drop("response_id", "item_no"), rejected


def append_snapshots(video_responses: DataFrame, data_dir: str) -> DataFrame:
    """Append detail response documents as snapshots with IDs above the current maximum, and return the new rows.

    Snapshots whose `video_id` and `fetched_at` already exist in the lake are skipped. Each invocation logs its
    rejected documents to the `unnamed_documents` table.
    """
    existing = read_table_or_empty(
        video_responses.sparkSession, data_dir, "video_snapshots"
    )
    incoming, rejected = response_snapshots(
        video_responses, (existing.agg(F.max("snapshot_id")).first()[0] or 0) + 1
    )
    min_fetched_at = incoming.agg(F.min("fetched_at")).first()[0] or datetime.max
    join_keys = ["video_id", "fetched_at"]
    existing_keys = (
        existing.filter(
            col("fetched_at") >= timestamp_ntz_literal(min_fetched_at.isoformat())
        )
        .select(join_keys)
        .distinct()
    )
    new_snapshots = lookup_join(
        incoming, materialize(existing_keys), join_keys, "left_anti"
    )
    append_parquet(rejected, table_path(data_dir, UNNAMED_DOCUMENTS))
    append_parquet(new_snapshots, table_path(data_dir, "video_snapshots"))
    return new_snapshots


def refresh_stale_videos(
    spark: SparkSession,
    data_dir: str,
    client: Client,
    run_id: int,
    now: datetime,
    max_age_hours: int = STALE_AFTER_HOURS,
    num_tasks: int | None = None,
) -> DataFrame:
    """Refetch the lake's stale videos, store the responses under `run_id`, and append and return the new snapshots.

    Videos whose request fails remain stale, so the next refresh retries them.
    """
    snapshots = read_table(spark, data_dir, "video_snapshots")
    requests = refresh_batches(snapshots, max_age_hours, now).select(
        lit(run_id).cast("bigint").alias("run_id"),
        col("video_ids").alias("requested_ids"),
    )
    return append_snapshots(
        fetch_in_batches(
            requests, call_videos, client, data_dir, "video_responses", num_tasks
        ),
        data_dir,
    )
