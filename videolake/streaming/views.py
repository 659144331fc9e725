"""View count metrics from the snapshot stream: totals per channel and milestones per video."""

from collections.abc import Iterator
from functools import cached_property
from uuid import uuid4

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnull,
    lit,
    pmod,
    struct,
    timestamp_add,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType, StructField, StructType

from videolake.functions.times import epoch_micros, timestamp_ntz_literal
from videolake.operators.lookup import lookup_join
from videolake.operators.selection import latest_per_key
from videolake.sources.snapshots import POLL_ORDER, get_snapshots_with_views
from videolake.storage.scratch import materialize_parquet
from videolake.storage.tables import KeyedTable
from videolake.streaming.copies import keep_latest_per_batch
from videolake.streaming.job import StreamJob, build_upsert_writer

MILESTONES = tuple(10**power for power in range(3, 10))

# Schema of a poll in the state store. Fields are ordered so that tuple comparison sorts polls chronologically.
_POLL_SCHEMA = (
    "fetched_micros bigint, snapshot_id bigint, channel_id string, views bigint"
)

# Accessing a state store entry costs far more than processing a video in it, so videos are hashed into shards.
# A checkpoint is only valid for the shard count it was created with.
_STATE_SHARDS = 16_384


class ChannelTotals(StreamJob):
    """Maintains each channel's video count and total views using the latest poll of each video.

    The latest polls are kept in sharded state, and a micro-batch accesses only the shards for its videos.
    Totals are updated incrementally from the resulting deltas, which avoids re-aggregating large channels.
    """

    @cached_property
    def totals(self) -> KeyedTable:
        """Totals per channel, including channels with no remaining videos."""
        schema = "channel_id string, videos bigint, views bigint, as_of timestamp_ntz"
        return KeyedTable(self.spark, f"{self.output}/totals", schema, ["channel_id"])

    def writers(self) -> dict[str, DataStreamWriter]:
        fetched_micros = epoch_micros(col("fetched_at")).alias("fetched_micros")
        polls = get_snapshots_with_views(self.stream("video_snapshots"))
        polls = polls.select(
            "video_id", fetched_micros, "snapshot_id", "channel_id", "views"
        )
        changelog = _build_poll_changelog(
            keep_latest_per_batch(polls, "video_id", ["fetched_micros", "snapshot_id"])
        )
        return {"totals": changelog.writeStream.foreachBatch(self._store)}

    def read(self) -> DataFrame:
        return self.totals.read().where(col("videos") > 0)

    def _store(self, changelog: DataFrame, batch_id: int) -> None:
        """Write the changelog and upsert the totals. The batch ID makes the upsert idempotent on replay."""
        materialized_changelog = materialize_parquet(
            changelog, f"{self.output}/moves/{batch_id:08d}-{uuid4().hex}"
        )
        self.totals.upsert(
            self._moved_totals(materialized_changelog), f"batch-{batch_id}"
        )

    def _moved_totals(self, changelog: DataFrame) -> DataFrame:
        sign = col("sign")
        deltas = changelog.select(
            "channel_id", sign, sign * col("views"), when(sign > 0, col("fetched_at"))
        )
        previous_totals = self.totals.read(matching=changelog)
        if not changelog.where("leaves").isEmpty():
            # A video that changed channels may have set its old channel's `as_of`, so recompute it from the changelog.
            old_channels = (
                changelog.where("leaves").select("channel_id", "leaves").distinct()
            )
            previous_totals = previous_totals.join(old_channels, "channel_id", "left")
            previous_totals = previous_totals.withColumn(
                "as_of", when(isnull("leaves"), col("as_of"))
            ).drop("leaves")
            full_changelog = self.spark.read.schema(changelog.schema).parquet(
                f"{self.output}/moves/*"
            )
            history = lookup_join(
                full_changelog, old_channels.drop("leaves"), ["channel_id"], "left_semi"
            )
            latest_changes = latest_per_key(
                history.withColumn("ends", sign < 0),
                ["channel_id", "video_id"],
                [*POLL_ORDER, "ends"],
            )
            deltas = deltas.union(
                latest_changes.where(sign > 0).select(
                    "channel_id", lit(0), lit(0), "fetched_at"
                )
            )
        total_aggs = (
            F.sum("videos").alias("videos"),
            F.sum("views").alias("views"),
            F.max("as_of").alias("as_of"),
        )
        return previous_totals.union(deltas).groupBy("channel_id").agg(*total_aggs)


def _build_poll_changelog(polls: DataFrame) -> DataFrame:
    """Emit each video's new latest poll with `sign` 1, and retract the poll it replaces with `sign` -1.

    `leaves` is true on a retraction when the new poll belongs to a different channel.
    """
    fields = StructType.fromDDL(f"video_id string, {_POLL_SCHEMA}").fields
    state_schema = StructType(
        [StructField(field.name, ArrayType(field.dataType)) for field in fields]
    )
    output_schema = StructType.fromDDL(
        f"video_id string, {_POLL_SCHEMA}, sign int, leaves boolean"
    )

    def update_latest_polls(
        _: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        video_ids, *poll_columns = state.getOption or [()]
        stored_polls = dict(zip(video_ids, zip(*poll_columns)))
        updated_polls = {}
        changes = []
        for pdf in pdfs:
            video_ids, *poll_columns = (
                pdf[name].tolist() for name in state_schema.names
            )
            for video_id, poll in zip(video_ids, zip(*poll_columns)):
                if poll > (
                    updated_polls.get(video_id) or stored_polls.get(video_id, ())
                ):
                    updated_polls[video_id] = poll
        for video_id, new_poll in updated_polls.items():
            changes.append((video_id, *new_poll, 1, False))
            if old_poll := stored_polls.get(video_id):
                changes.append((video_id, *old_poll, -1, old_poll[2] != new_poll[2]))
        if changes:
            stored_polls |= updated_polls
            state.update((list(stored_polls), *map(list, zip(*stored_polls.values()))))
            yield pd.DataFrame(changes, columns=output_schema.names, dtype=object)

    polls_by_shard = polls.withColumn(
        "shard", pmod(xxhash64("video_id"), lit(_STATE_SHARDS))
    ).groupBy("shard")
    changelog = polls_by_shard.applyInPandasWithState(
        update_latest_polls,
        output_schema,
        state_schema,
        "append",
        GroupStateTimeout.NoTimeout,
    )
    fetched_at = timestamp_add(
        "microsecond", "fetched_micros", timestamp_ntz_literal("1970-01-01")
    )
    return changelog.withColumn("fetched_at", fetched_at).drop("fetched_micros")


class ViewMilestones(StreamJob):
    """Reports when each video reached 1,000 views, 10,000 and so on, for milestones reached after its first poll.

    Each video's state holds the times of its first poll and its first poll at or above each milestone. These are
    min aggregates, so duplicates have no effect, and a late poll corrects or retracts earlier results.
    """

    @cached_property
    def videos(self) -> KeyedTable:
        """Each video's reported milestones."""
        schema = "video_id string, passed array<struct<milestone: bigint, reached_at: timestamp_ntz>>"
        return KeyedTable(self.spark, f"{self.output}/videos", schema, ["video_id"])

    def writers(self) -> dict[str, DataStreamWriter]:
        milestone_aggs = (
            struct(
                lit(milestone).cast("bigint").alias("milestone"),
                F.min(when(col("views") >= milestone, col("fetched_at"))).alias(
                    "reached_at"
                ),
            )
            for milestone in MILESTONES
        )
        polls_by_video = get_snapshots_with_views(
            self.stream("video_snapshots")
        ).groupBy("video_id")
        milestone_times = polls_by_video.agg(
            F.min("fetched_at").alias("first_poll"),
            array(*milestone_aggs).alias("reached"),
        )
        passed_milestones = F.filter(
            "reached", lambda milestone: milestone["reached_at"] > col("first_poll")
        )
        return {
            "videos": build_upsert_writer(
                milestone_times.withColumn("passed", passed_milestones), self.videos
            )
        }

    def read(self) -> DataFrame:
        return self.videos.read().select("video_id", inline("passed"))
