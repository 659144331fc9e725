"""Base views over polled video snapshots, used by downstream reports and tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from videolake.functions.binding import compute_once
from videolake.functions.documents import metric_columns
from videolake.functions.text import clean_tags
from videolake.functions.times import service_time
from videolake.operators.groups import GroupSkew
from videolake.operators.selection import latest_per_key

# Sort order that determines the latest snapshot. Ingestion time is ignored.
POLL_ORDER = ("fetched_at", "snapshot_id")


def flatten_snapshots(snapshots_df: DataFrame) -> DataFrame:
    """Flatten snapshots into typed columns. Spark prunes any that a job does not use."""
    return snapshots_df.select(
        "snapshot_id",
        "video_id",
        "channel_id",
        "fetched_at",
        service_time(col("snippet.publishedAt")).alias("published_at"),
        col("snippet.title").alias("title"),
        col("snippet.description").alias("description"),
        col("snippet.tags").alias("tags"),
        col("snippet.categoryId").alias("category_id"),
        col("snippet.defaultLanguage").alias("language"),
        *metric_columns(),
    )


def latest_videos(snapshots_df: DataFrame) -> DataFrame:
    """Return the latest snapshot of each video, flattened."""
    return flatten_snapshots(latest_per_key(snapshots_df, ["video_id"], POLL_ORDER))


def get_latest_tags(snapshots_df: DataFrame) -> DataFrame:
    """Return the channel and cleaned `tags` from each video's latest snapshot."""
    tags = compute_once(clean_tags(col("tags"))).alias("tags")
    return latest_videos(snapshots_df).select("video_id", "channel_id", tags)


def get_snapshots_with_views(snapshots_df: DataFrame) -> DataFrame:
    """Return the flattened snapshots that have a valid view count."""
    return flatten_snapshots(snapshots_df).filter(col("views").isNotNull())


def deduplicate_snapshots(snapshots_df: DataFrame, video_skew: GroupSkew) -> DataFrame:
    """Keep the highest `snapshot_id` per video and `fetched_at`, so that ordering by time has no ties."""
    return latest_per_key(
        video_skew.cluster(snapshots_df), ["video_id", "fetched_at"], ["snapshot_id"]
    )
