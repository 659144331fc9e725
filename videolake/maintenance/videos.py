"""Tables derived from video snapshots: current state, daily statistics and metadata history.

Snapshots are ordered by fetch time, so late arrivals, replays and batch boundaries do not affect the result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lead, max_by, struct, to_date

from videolake.operators.groups import estimate_group_skew
from videolake.operators.ordered import running_totals, with_bounded_window_columns
from videolake.operators.selection import latest_per_key
from videolake.sources.snapshots import (
    POLL_ORDER,
    flatten_snapshots,
    deduplicate_snapshots,
)
from videolake.storage.tables import DailyTable, KeyedTable, Table

_COUNTS = "views bigint, likes bigint, comments bigint"
CURRENT_SCHEMA = f"""
    video_id string, snapshot_id bigint, channel_id string, fetched_at timestamp_ntz,
    first_seen timestamp_ntz, title string, category_id string, {_COUNTS}"""
DAILY_SCHEMA = f"""
    video_id string, fetch_date date, snapshot_id bigint, channel_id string, fetched_at timestamp_ntz, {_COUNTS}"""
HISTORY_SCHEMA = """
    video_id string, version_no int, title string, category_id string, language string,
    valid_from timestamp_ntz, valid_to timestamp_ntz, snapshots bigint"""

TRACKED_METADATA = ("title", "category_id", "language")


class CurrentVideos(KeyedTable):
    """Each video's latest snapshot, and when the video was first seen."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, CURRENT_SCHEMA, ["video_id"])

    def load(self, snapshots: DataFrame) -> None:
        """Upsert new snapshots into the table by video id."""
        updates = flatten_snapshots(snapshots).withColumn(
            "first_seen", col("fetched_at")
        )
        self.merge(updates.select(self.columns), self._combine)

    def _combine(self, df: DataFrame) -> DataFrame:
        latest = max_by(
            struct(*df.drop("video_id", "first_seen").columns), struct(*POLL_ORDER)
        )
        videos = df.groupBy("video_id").agg(
            latest.alias("latest"), F.min("first_seen").alias("first_seen")
        )
        return videos.select("*", "latest.*").select(self.columns)


class DailyStatistics(DailyTable):
    """Each video's metrics from its last snapshot of each day, partitioned by fetch date."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, DAILY_SCHEMA, "fetch_date")

    def load(self, snapshots: DataFrame) -> None:
        """Upsert new snapshots, reading and overwriting only the affected date partitions."""
        updates = (
            flatten_snapshots(snapshots)
            .withColumn("fetch_date", to_date("fetched_at"))
            .select(self.columns)
        )
        days = {
            row.fetch_date for row in updates.select("fetch_date").distinct().collect()
        }
        if days:
            self.replace_days(
                latest_per_key(
                    self.read(days).unionByName(updates),
                    ["video_id", "fetch_date"],
                    POLL_ORDER,
                )
            )


def metadata_history(snapshots: DataFrame) -> DataFrame:
    """Build each video's SCD Type 2 history of title, category and language; `valid_to` is null for the current row."""
    video_skew = estimate_group_skew(snapshots, "video_id")
    order_by = ["fetched_at"]
    with_metadata = snapshots.filter(col("snippet").isNotNull())
    flattened = flatten_snapshots(with_metadata).select(
        "video_id", *POLL_ORDER, *TRACKED_METADATA
    )
    metadata = struct(*TRACKED_METADATA)
    with_change_flags = with_bounded_window_columns(
        deduplicate_snapshots(flattened, video_skew),
        video_skew,
        order_by,
        lambda window: {
            "changed": ~metadata.eqNullSafe(lag(metadata).over(window)),
            "next_poll": lead("fetched_at").over(window),
        },
    )
    return (
        running_totals(
            with_change_flags,
            video_skew,
            order_by,
            {"changes": col("changed").cast("int")},
        )
        .groupBy(
            "video_id",
            col("running_changes").cast("int").alias("version_no"),
            *TRACKED_METADATA,
        )
        .agg(
            F.min("fetched_at").alias("valid_from"),
            max_by("next_poll", "fetched_at").alias("valid_to"),
            count("*").alias("snapshots"),
        )
    )


def rebuild_metadata_history(snapshots: DataFrame, path: str) -> DataFrame:
    """Fully rebuild and return the history table at `path`, since a late snapshot can renumber all later versions."""
    return Table(snapshots.sparkSession, path, HISTORY_SCHEMA).replace(
        metadata_history(snapshots)
    )
