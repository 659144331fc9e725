"""Data quality checks for the cumulative counts in video snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, when

from videolake.functions.counts import METRICS
from videolake.operators.groups import estimate_group_skew
from videolake.operators.ordered import with_previous_non_null
from videolake.sources.snapshots import flatten_snapshots, deduplicate_snapshots


def count_regressions(snapshots: DataFrame) -> DataFrame:
    """Find snapshots where a video's view, like or comment count fell below its previous non-null value."""
    by_video = estimate_group_skew(snapshots, "video_id")
    polls = flatten_snapshots(snapshots).select(
        "snapshot_id", "video_id", "fetched_at", *METRICS
    )
    lag_columns = {
        f"previous_{metric}": when(
            col(metric).isNotNull(), struct("fetched_at", col(metric).alias("count"))
        )
        for metric in METRICS
    }
    comparisons = (
        struct(
            lit(metric).alias("metric"),
            col(metric).alias("current_count"),
            col(previous).alias("previous"),
        )
        for metric, previous in zip(METRICS, lag_columns)
    )
    return (
        with_previous_non_null(
            deduplicate_snapshots(polls, by_video),
            by_video,
            ["fetched_at"],
            lag_columns,
        )
        .select("snapshot_id", "video_id", "fetched_at", inline(array(*comparisons)))
        .filter(col("current_count") < col("previous.count"))
        .select(
            "snapshot_id",
            "metric",
            "video_id",
            "fetched_at",
            "current_count",
            col("previous.fetched_at").alias("previous_at"),
            col("previous.count").alias("previous_count"),
        )
    )
