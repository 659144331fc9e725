"""API monitoring from the response streams: failure rates and listed video IDs with no detail response."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, array_distinct, col, explode, lit, when
from pyspark.sql.streaming import DataStreamWriter

from videolake.functions.id_sets import id_count, id_bitmap_agg, bitmap_word_index
from videolake.functions.times import epoch_micros, seconds_between
from videolake.operators.asof import join_as_of
from videolake.operators.groups import estimate_group_skew
from videolake.sources import responses
from videolake.sources.calls import REFUSED_STATUSES
from videolake.storage.tables import KeyedTable
from videolake.streaming.job import StreamJob, build_append_writer, build_upsert_writer

ALERT_MIN_FAILURES = 2
ALERT_CALLS_PER_FAILURE = 5

RESPONSE_WINDOW_SECONDS = 10 * 60

_VIDEO_EVENT_SCHEMA = "response_id bigint, run_id bigint, fetched_at timestamp_ntz, video_id string, is_listing boolean"


class CallErrorWindows(StreamJob):
    """Counts API calls and failures across all resources in one-hour windows that slide every 15 minutes.

    Late and duplicate calls can arrive at any time, so the windows store bitmaps of call IDs rather than counts.
    """

    @cached_property
    def windows(self) -> KeyedTable:
        """ID bitmaps of all calls, failed calls and refused calls per window and resource."""
        schema = "window_start timestamp_ntz, resource string, word bigint, calls bigint, failed bigint, refused bigint"
        return KeyedTable(
            self.spark,
            f"{self.output}/windows",
            schema,
            ["window_start", "resource", "word"],
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        calls = responses.union_calls(
            responses.Responses(*map(self.stream, responses.RESPONSE_TABLES))
        )
        window = F.window("fetched_at", "60 minutes", "15 minutes")
        window_stats = calls.groupBy(
            window, "resource", bitmap_word_index("response_id")
        ).agg(
            id_bitmap_agg("response_id").alias("calls"),
            id_bitmap_agg("response_id", ~responses.is_successful()).alias("failed"),
            id_bitmap_agg(
                "response_id", col("http_status").isin(*REFUSED_STATUSES)
            ).alias("refused"),
        )
        return {
            "windows": build_upsert_writer(
                window_stats.withColumn("window_start", col("window.start")),
                self.windows,
            )
        }

    def read(self) -> DataFrame:
        count_aggs = (
            id_count(name).alias(name) for name in ("calls", "failed", "refused")
        )
        failure_count = col("failed")
        should_alert = (failure_count >= ALERT_MIN_FAILURES) & (
            failure_count * ALERT_CALLS_PER_FAILURE >= col("calls")
        )
        return (
            self.windows.read()
            .groupBy("window_start")
            .agg(*count_aggs)
            .withColumn("alert", should_alert)
        )


class ListingDetailJoin(StreamJob):
    """Joins each listed video ID to its first detail response from the same run within the next ten minutes.

    A stream-stream outer join requires a watermark, which would drop late rows and delay the latest unmatched
    ones. It would also pair every listing with every response in range. Instead, IDs from both streams are
    appended as they arrive and matched on read with an as-of join by run and video. This takes a single sort,
    which is split across tasks for skewed keys.
    """

    def writers(self) -> dict[str, DataStreamWriter]:
        listings = _extract_video_events(
            self.stream("playlist_pages"),
            responses.parse_page_video_ids(),
            is_listing=True,
        )
        details = _extract_video_events(
            self.stream("video_responses"),
            responses.parse_returned_video_ids(),
            is_listing=False,
        )
        return {
            "mentions": build_append_writer(
                listings.union(details), f"{self.output}/mentions"
            )
        }

    def read(self) -> DataFrame:
        stored_events = self.spark.read.schema(_VIDEO_EVENT_SCHEMA).parquet(
            f"{self.output}/mentions"
        )
        # Negate the timestamp so the backward as-of join finds the first response at or after each listing.
        events = stored_events.withColumn("backwards", -epoch_micros(col("fetched_at")))
        listings = events.filter("is_listing").withColumnRenamed(
            "fetched_at", "listed_at"
        )
        details = events.filter(~col("is_listing")).drop("response_id")
        group_skew = estimate_group_skew(stored_events, "run_id", "video_id")
        joined = join_as_of(
            listings, details, group_skew, "backwards", "response_id", "next"
        )
        next_response_at = col("next.fetched_at")
        answered_at = when(
            seconds_between(col("listed_at"), next_response_at)
            <= RESPONSE_WINDOW_SECONDS,
            next_response_at,
        )
        return joined.select(
            "response_id",
            "video_id",
            "run_id",
            "listed_at",
            answered_at.alias("answered_at"),
        )


def _extract_video_events(
    calls: DataFrame, video_ids: Column, is_listing: bool
) -> DataFrame:
    video_id = explode(array_distinct(array_compact(video_ids))).alias("video_id")
    events = calls.filter(responses.is_successful()).select(
        "response_id", "run_id", "fetched_at", video_id
    )
    return events.withColumn("is_listing", lit(is_listing))
