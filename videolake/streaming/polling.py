"""Poller monitoring from the snapshot stream: hourly ingestion counts and polling sessions per channel.

Duplicate snapshots can arrive at any time, so both jobs store bitmaps of snapshot IDs rather than counts.
"""

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, lag
from pyspark.sql.streaming import DataStreamWriter

from videolake.functions.id_sets import id_count, id_bitmap_agg, bitmap_word_index
from videolake.functions.times import (
    SECONDS_PER_DAY,
    epoch_seconds,
    hour_start,
    seconds_between,
)
from videolake.schemas import TABLE_SCHEMAS
from videolake.storage.tables import KeyedTable
from videolake.streaming.copies import deduplicate_stream
from videolake.streaming.job import StreamJob, build_append_writer, build_upsert_writer

MAX_DELAY_SECONDS = SECONDS_PER_DAY
SESSION_GAP_SECONDS = 30 * 60


class HourlyIntake(StreamJob):
    """Counts snapshots by fetch hour and copies those that landed over a day after fetching to a separate table."""

    @cached_property
    def hours(self) -> KeyedTable:
        """Bitmaps of on-time and late snapshot IDs per hour."""
        schema = "hour_start timestamp_ntz, word bigint, on_time bigint, late bigint, max_delay_seconds bigint"
        return KeyedTable(
            self.spark, f"{self.output}/hours", schema, ["hour_start", "word"]
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        snapshots = self.stream("video_snapshots")
        delay = seconds_between(col("fetched_at"), col("landed_at"))
        is_late = delay > MAX_DELAY_SECONDS
        hourly_stats = snapshots.groupBy(
            hour_start(col("fetched_at")).alias("hour_start"),
            bitmap_word_index("snapshot_id"),
        ).agg(
            id_bitmap_agg("snapshot_id", ~is_late).alias("on_time"),
            id_bitmap_agg("snapshot_id", is_late).alias("late"),
            F.max(floor(delay).cast("bigint")).alias("max_delay_seconds"),
        )
        late_snapshots = deduplicate_stream(snapshots.filter(is_late), "snapshot_id")
        return {
            "hours": build_upsert_writer(hourly_stats, self.hours),
            "late": build_append_writer(late_snapshots, f"{self.output}/late"),
        }

    def read(self) -> DataFrame:
        count_aggs = (id_count(name).alias(name) for name in ("on_time", "late"))
        max_delay = F.max("max_delay_seconds").alias("max_delay_seconds")
        return self.hours.read().groupBy("hour_start").agg(*count_aggs, max_delay)

    def late_snapshots(self) -> DataFrame:
        """Return the late snapshots with all their original columns."""
        return self.spark.read.schema(TABLE_SCHEMAS["video_snapshots"]).parquet(
            f"{self.output}/late"
        )


class PollSessions(StreamJob):
    """Groups each channel's polls into sessions separated by gaps of more than 30 minutes.

    Spark's session windows require a watermark, which would drop late polls and delay the latest sessions.
    Instead, the stream aggregates by channel and 30-minute slot, whose polls always belong to one session. A late
    poll updates only its own slot, and adjacent slots are combined on read, so sessions can merge at any time.
    """

    @cached_property
    def slots(self) -> KeyedTable:
        """Snapshot ID bitmaps and first and last fetch times per channel and 30-minute slot."""
        schema = """
            channel_id string, slot bigint, word bigint,
            first_fetch timestamp_ntz, last_fetch timestamp_ntz, ids bigint"""
        return KeyedTable(
            self.spark, f"{self.output}/slots", schema, ["channel_id", "slot", "word"]
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        slot = floor(epoch_seconds(col("fetched_at")) / SESSION_GAP_SECONDS).alias(
            "slot"
        )
        polls_by_slot = self.stream("video_snapshots").groupBy(
            "channel_id", slot, bitmap_word_index("snapshot_id")
        )
        slot_stats = polls_by_slot.agg(
            F.min("fetched_at").alias("first_fetch"),
            F.max("fetched_at").alias("last_fetch"),
            id_bitmap_agg("snapshot_id").alias("ids"),
        )
        return {"slots": build_upsert_writer(slot_stats, self.slots)}

    def read(self) -> DataFrame:
        time_range_aggs = (
            F.min("first_fetch").alias("first_fetch"),
            F.max("last_fetch").alias("last_fetch"),
        )
        # Each window partition has one row per 30-minute slot, regardless of the channel's poll volume.
        channel_window = Window.partitionBy("channel_id").orderBy("slot")
        gap_seconds = seconds_between(
            lag("last_fetch").over(channel_window), col("first_fetch")
        )
        return (
            self.slots.read()
            .groupBy("channel_id", "slot")
            .agg(*time_range_aggs, id_count("ids").alias("snapshots"))
            .withColumn("after_pause", gap_seconds > SESSION_GAP_SECONDS)
            .withColumn("session", count_if("after_pause").over(channel_window))
            .groupBy("channel_id", "session")
            .agg(*time_range_aggs, F.sum("snapshots").alias("snapshots"))
            .drop("session")
        )
