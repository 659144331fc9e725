"""The channel dimension table and playlist change detection between extracts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    inline,
    lag,
    lead,
    lit,
    struct,
    when,
)

from videolake.functions.binding import compute_once
from videolake.functions.counts import service_count
from videolake.operators.cursors import COMPLETE, SCAN_KEYS, walk_pages
from videolake.operators.groups import estimate_group_skew
from videolake.operators.lookup import lookup_join
from videolake.operators.ordered import with_bounded_window_columns
from videolake.operators.selection import latest_per_key
from videolake.sources.responses import (
    parse_first_channel,
    select_page_responses,
    is_successful,
    get_uploads_playlist_id,
)
from videolake.storage.scratch import materialize
from videolake.storage.tables import KeyedTable

CHANNEL_SCHEMA = """
    channel_id string, usable boolean, response_id bigint, fetched_at timestamp_ntz, uploads_playlist_id string,
    title string, country string, subscribers bigint, videos bigint, views bigint"""


class ChannelDimension(KeyedTable):
    """Dimension table holding each channel's latest usable response (one with an uploads playlist id).

    Channels with no usable response keep their latest attempt so they can be reported as unresolved.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, CHANNEL_SCHEMA, ["channel_id"])

    def load(self, channel_responses: DataFrame) -> None:
        """Upsert newly landed responses. An unusable response never overwrites a usable one."""
        channel = col("channel")
        updates = channel_responses.withColumn(
            "channel", compute_once(when(is_successful(), parse_first_channel()))
        ).select(
            "channel_id",
            get_uploads_playlist_id(channel).isNotNull().alias("usable"),
            "response_id",
            "fetched_at",
            get_uploads_playlist_id(channel).alias("uploads_playlist_id"),
            "channel.snippet.title",
            "channel.snippet.country",
            service_count(channel["statistics"]["subscriberCount"]).alias(
                "subscribers"
            ),
            service_count(channel["statistics"]["videoCount"]).alias("videos"),
            service_count(channel["statistics"]["viewCount"]).alias("views"),
        )
        self.merge(
            updates,
            lambda combined: latest_per_key(
                combined, self.keys, ["usable", "fetched_at", "response_id"]
            ),
        )

    def channels(self) -> DataFrame:
        """Return the resolved channels with their uploads playlist and summary statistics."""
        return self.read().filter("usable").drop("usable", "response_id")

    def unresolved(self) -> DataFrame:
        """Return the latest attempt for each channel that has no usable response."""
        return (
            self.read()
            .filter(~col("usable"))
            .select("channel_id", "response_id", "fetched_at")
        )


def playlist_changes(playlist_pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the videos `added` to or `removed` from each playlist since its previous complete scan.

    Incomplete scans are skipped, since any videos they did not fetch would appear to be removed.
    """
    complete_scan_pages = walk_pages(select_page_responses(playlist_pages)).filter(
        col("ending") == COMPLETE
    )
    pages = materialize(complete_scan_pages.select(*SCAN_KEYS, "page_no", "video_ids"))
    first_pages = pages.filter(col("page_no") == 0)
    scans = with_bounded_window_columns(
        first_pages.join(runs, "run_id").select(*SCAN_KEYS, "triggered_at"),
        estimate_group_skew(first_pages, "playlist_id"),
        ["triggered_at", "run_id"],
        lambda window: {
            "before": lag("run_id").over(window),
            "after": lead("run_id").over(window),
        },
    )

    # Compare each listed video against the previous and next scans. It is a change if the other scan omits it.
    comparisons = array(
        _change_struct("before", "run_id", "added"),
        _change_struct("run_id", "after", "removed"),
    )
    return (
        lookup_join(pages, materialize(scans), SCAN_KEYS, "inner")
        .select("playlist_id", "video_ids", inline(comparisons))
        .dropna(subset=["previous_run_id", "run_id"])
        .withColumn("video_id", explode(array_compact("video_ids")))
        .groupBy("playlist_id", "run_id", "video_id", "previous_run_id")
        .agg(F.min("change").alias("change"), F.max("change").alias("other"))
        .filter(col("change") == col("other"))
        .drop("other")
    )


def _change_struct(previous_run_col: str, run_col: str, change_type: str) -> Column:
    run_ids = (
        col(previous_run_col).alias("previous_run_id"),
        col(run_col).alias("run_id"),
    )
    return struct(*run_ids, lit(change_type).alias("change"))
