"""Purge the snapshots of videos that have been removed from their channel."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, struct

from videolake.operators.cursors import COMPLETE, SCAN_KEYS, walk_pages
from videolake.operators.lookup import lookup_join
from videolake.operators.selection import latest_per_key
from videolake.plans.runs import RUN_ORDER
from videolake.sources.responses import select_page_responses
from videolake.sources.snapshots import POLL_ORDER
from videolake.storage.scratch import materialize
from videolake.storage.tables import Table


def purge_removed(
    snapshots: DataFrame, playlist_pages: DataFrame, runs: DataFrame, table: Table
) -> DataFrame:
    """Overwrite `table` with `snapshots`, excluding removed videos. `snapshots` may be read from `table` itself.

    A video is removed if its channel's latest complete scan began after its last poll and does not list it.
    Incomplete or older scans are not evidence of removal. The table version is replaced atomically, and the
    previous version's files become `superseded`, to be expired by a retention policy.

    Returns each video's `channel_id`, the run that detected its removal (`removed_by`), `rows_before` and `rows_after`.
    """
    last_poll = F.max(struct(*POLL_ORDER, "channel_id")).alias("last")
    videos = snapshots.groupBy("video_id").agg(
        last_poll, count("*").alias("rows_before")
    )
    videos = materialize(
        videos.select("video_id", "last.channel_id", "last.fetched_at", "rows_before")
    )
    removed = materialize(_find_removed_videos(videos, playlist_pages, runs))

    retained_snapshots = table.replace(
        lookup_join(snapshots, removed, ["video_id"], "left_anti")
    )
    retained_counts = retained_snapshots.groupBy("video_id").agg(
        count("*").alias("rows_after")
    )
    report = (
        videos.join(removed, "video_id", "left")
        .join(retained_counts, "video_id", "left")
        .fillna({"rows_after": 0})
    )
    return report.select(
        "video_id", "channel_id", "removed_by", "rows_before", "rows_after"
    )


def _find_removed_videos(
    videos: DataFrame, playlist_pages: DataFrame, runs: DataFrame
) -> DataFrame:
    complete_scan_pages = walk_pages(select_page_responses(playlist_pages)).filter(
        col("ending") == COMPLETE
    )
    pages = materialize(complete_scan_pages.select(*SCAN_KEYS, "page_no", "video_ids"))
    complete_scans = (
        pages.filter(col("page_no") == 0).select(*SCAN_KEYS).join(runs, "run_id")
    )
    latest_scans = materialize(
        latest_per_key(complete_scans, ["channel_id"], [*RUN_ORDER, "playlist_id"])
    )

    listed = lookup_join(pages, latest_scans, SCAN_KEYS, "inner").select(
        "channel_id", explode("video_ids").alias("video_id")
    )
    candidates = lookup_join(videos, latest_scans, ["channel_id"], "inner").filter(
        col("triggered_at") > col("fetched_at")
    )
    missing = candidates.join(
        listed.distinct().hint("merge"), ["channel_id", "video_id"], "left_anti"
    )
    return missing.select("video_id", col("run_id").alias("removed_by"))
