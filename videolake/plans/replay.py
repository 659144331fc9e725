"""Replay extract runs against their stored responses: channel lookup, then playlist pages, then detail batches."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exists, lit, struct, when, zeroifnull

from videolake.operators.batching import batch_ids
from videolake.operators.cursors import (
    COMPLETE,
    FIRST_TOKEN,
    LOOP,
    SCAN_KEYS,
    summarize_scans,
    walk_pages,
)
from videolake.schemas import VIDEO_REQUEST_KEY
from videolake.session import run_concurrently
from videolake.sources.responses import (
    Responses,
    select_page_responses,
    select_valid_response_ids,
    resolve_uploads_playlists,
)
from videolake.storage.scratch import materialize

# The stages at which a run can be blocked.
AT_CHANNEL = "channel"
AT_PAGE = "page"
AT_LOOP = "loop"
AT_BATCH = "batch"


class Replay(NamedTuple):
    """Run progress reconstructed from stored responses.

    `progress` has one row per run: its `playlist_id` and, if it cannot finish, the blocking `stage` and `request`
    and the number of requests `answered` up to that point. `batches` has the detail requests of every
    complete scan, with the `response_id` of a valid response or null.
    """

    progress: DataFrame
    batches: DataFrame


def replay_runs(runs: DataFrame, responses: Responses) -> Replay:
    """Replay each run against its own responses."""
    return replay_details(
        *replay_listings(runs, responses), select_valid_response_ids(responses.videos)
    )


def replay_listings(runs: DataFrame, responses: Responses) -> list[DataFrame]:
    """Materialize and return each run's uploads playlist and traversed pages."""
    return run_concurrently(
        runs.sparkSession,
        lambda: materialize(resolve_uploads_playlists(runs, responses.channels)),
        lambda: materialize(walk_listings(responses.pages)),
    )


def replay_details(
    playlists: DataFrame, pages: DataFrame, valid_responses: DataFrame
) -> Replay:
    """Replay the detail requests using the output of `replay_listings` and the valid detail responses."""
    batches = materialize(match_responses(detail_requests(pages), valid_responses))
    return Replay(_progress(playlists, pages, batches), batches)


def unfinished_runs(progress: DataFrame) -> DataFrame:
    """Return the blocked runs, each with the request it must retry to resume."""
    return progress.filter(col("stage").isNotNull()).select(
        "run_id", "stage", "request", "answered"
    )


def walk_listings(playlist_pages: DataFrame) -> DataFrame:
    """Follow playlist pagination for an extract, treating any page with a missing video ID as invalid."""
    has_all_ids = ~exists("video_ids", lambda video_id: video_id.isNull())
    return walk_pages(
        select_page_responses(playlist_pages).withColumn(
            "video_ids", when(has_all_ids, col("video_ids"))
        )
    )


def detail_requests(pages: DataFrame) -> DataFrame:
    """Batch the video IDs of each complete scan into detail requests."""
    return batch_ids(pages.filter(col("ending") == COMPLETE), SCAN_KEYS)


def match_responses(batches: DataFrame, valid_responses: DataFrame) -> DataFrame:
    """Add the `response_id` of each batch's valid response, or null if there is none."""
    return batches.join(valid_responses, list(VIDEO_REQUEST_KEY), "left")


def _progress(playlists: DataFrame, pages: DataFrame, batches: DataFrame) -> DataFrame:
    pending_batches = batches.filter(col("response_id").isNull())
    first_pending = pending_batches.groupBy(*SCAN_KEYS).agg(
        F.min(struct("batch_no", "requested_ids")).alias("gap")
    )
    stage = (
        when(col("playlist_id").isNull(), AT_CHANNEL)
        .when(col("ending") == LOOP, AT_LOOP)
        .when(~col("ending").eqNullSafe(COMPLETE), AT_PAGE)
        .when(col("gap").isNotNull(), AT_BATCH)
    )
    request = (
        when(col("stage") == AT_CHANNEL, col("channel_id"))
        .when(col("stage") == AT_BATCH, col("gap.requested_ids"))
        .when(col("stage").isNotNull(), coalesce("stop_token", lit(FIRST_TOKEN)))
    )
    answered_count = (
        col("playlist_id").isNotNull().cast("int")
        + zeroifnull("pages")
        + zeroifnull("gap.batch_no")
    )
    return (
        playlists.join(
            summarize_scans(pages).join(first_pending, list(SCAN_KEYS), "left"),
            list(SCAN_KEYS),
            "left",
        )
        .withColumn("stage", stage)
        .select(
            *SCAN_KEYS,
            "stage",
            request.alias("request"),
            answered_count.cast("int").alias("answered")
        )
    )
