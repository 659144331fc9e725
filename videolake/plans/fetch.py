"""Fetch channels from the live API and write every call, including failures, to the landing tables.

Each stage is incremental and requests only what is missing from the landed responses. Refetching the same
runs therefore makes no API calls for completed runs and resumes incomplete ones where they stopped.
"""

import logging
import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, lower, pmod

from videolake import schemas
from videolake.operators.cursors import BROKEN, FIRST_TOKEN, SCAN_KEYS, summarize_scans
from videolake.operators.lookup import lookup_join
from videolake.plans.replay import detail_requests, match_responses, walk_listings
from videolake.plans.runs import latest_runs
from videolake.sources.calls import QUOTA_ERROR_KEYWORD, REFUSED_STATUSES, Client
from videolake.sources.lake import read_table_or_empty, table_path
from videolake.sources.responses import (
    RESPONSE_TABLES,
    Responses,
    make_run_filter,
    select_valid_response_ids,
    resolve_uploads_playlists,
)
from videolake.sources.service import call_channels, call_pages, call_videos
from videolake.storage.appends import append_parquet
from videolake.storage.scratch import materialize, new_scratch_path

# Responses are persisted after about this many requests per task, which limits the work lost on interruption.
REQUESTS_PER_TASK_AND_WAVE = 200

_log = logging.getLogger(__name__)


def fetch_runs(
    runs: DataFrame, client: Client, landing_dir: str, tasks: int | None = None
) -> Responses:
    """Fetch the runs into the three response tables under `landing_dir`, and return their responses.

    `tasks` limits concurrent requests and defaults to the cluster's core count. Only successful tasks commit
    their output, so a task retry repeats requests but never writes duplicate rows.
    """
    spark = runs.sparkSession
    run_filter = make_run_filter(runs)

    def read_landed(table: str) -> DataFrame:
        return read_table_or_empty(spark, landing_dir, table).transform(run_filter)

    unresolved_runs = resolve_uploads_playlists(
        runs, read_landed("channel_responses")
    ).filter(col("playlist_id").isNull())
    fetch_in_batches(
        unresolved_runs, call_channels, client, landing_dir, "channel_responses", tasks
    )

    playlists = resolve_uploads_playlists(
        runs, read_landed("channel_responses")
    ).filter(col("playlist_id").isNotNull())
    pending_pages = _next_pages(playlists, read_landed("playlist_pages"))
    fetch_in_batches(
        pending_pages, call_pages, client, landing_dir, "playlist_pages", tasks
    )

    requests = detail_requests(walk_listings(read_landed("playlist_pages")))
    batches = match_responses(
        requests, select_valid_response_ids(read_landed("video_responses"))
    )
    pending_requests = (
        batches.filter(col("response_id").isNull())
        .select(*schemas.VIDEO_REQUEST_KEY)
        .distinct()
    )
    fetch_in_batches(
        pending_requests, call_videos, client, landing_dir, "video_responses", tasks
    )
    return Responses(*map(read_landed, RESPONSE_TABLES))


def land_recorded_runs(
    runs: DataFrame, recorded_runs: DataFrame, recorded: Responses, landing_dir: str
) -> Responses:
    """Like `fetch_runs`, but reuse the responses of each channel's latest recorded run instead of calling the API."""
    run_mapping = latest_runs(recorded_runs).join(
        runs.select("channel_id", col("run_id").alias("new_run")), "channel_id"
    )
    run_mapping = materialize(run_mapping.select("run_id", "new_run"))
    run_filter = make_run_filter(runs)

    def land_table(table: str, calls: DataFrame) -> DataFrame:
        existing_calls = read_table_or_empty(
            runs.sparkSession, landing_dir, table
        ).transform(run_filter)
        if not existing_calls.isEmpty():
            return existing_calls
        reused_calls = lookup_join(calls, run_mapping, ["run_id"], "inner").withColumn(
            "run_id", col("new_run")
        )
        call_no = col("response_id") - (calls.agg(F.min("response_id")).first()[0] or 0)
        return land_calls(
            reused_calls.withColumn("call_no", call_no).drop("new_run", "response_id"),
            landing_dir,
            table,
        )

    return Responses(*map(land_table, RESPONSE_TABLES, recorded))


def fetch_in_batches(
    requests: DataFrame,
    call_api: Callable[[DataFrame, Client, int], DataFrame],
    client: Client,
    landing_dir: str,
    table: str,
    tasks: int | None = None,
) -> DataFrame:
    """Send requests in bounded batches, persisting each before starting the next, and return the landed responses.

    Remaining batches are skipped once the API reports that the quota is exhausted.
    """
    spark = requests.sparkSession
    tasks = tasks or spark.sparkContext.defaultParallelism
    first_id = _next_response_id(spark, landing_dir, table)
    requests = materialize(requests)
    num_batches = math.ceil(requests.count() / (tasks * REQUESTS_PER_TASK_AND_WAVE))
    queue_path = new_scratch_path(spark, "requests")
    batched_requests = requests.withColumn(
        "wave", pmod(F.hash("*"), max(1, num_batches))
    )
    batched_requests.write.partitionBy("wave").parquet(queue_path)
    queued_requests = spark.read.schema(batched_requests.schema).parquet(queue_path)

    is_quota_error = col("http_status").isin(*REFUSED_STATUSES) & lower(
        "body"
    ).contains(QUOTA_ERROR_KEYWORD)
    for batch_index in range(num_batches):
        landed_calls = land_calls(
            call_api(queued_requests.filter(col("wave") == batch_index), client, tasks),
            landing_dir,
            table,
        )
        if not landed_calls.filter(is_quota_error).isEmpty():
            _log.warning(
                "The quota is used up after %d of %d waves for %s. Fetch again later.",
                batch_index + 1,
                num_batches,
                table,
            )
            break
    return read_table_or_empty(spark, landing_dir, table).filter(
        col("response_id") >= first_id
    )


def land_calls(calls: DataFrame, landing_dir: str, table: str) -> DataFrame:
    """Execute the calls, append them to `table` with IDs above its current maximum, and return the appended rows."""
    first_id = _next_response_id(calls.sparkSession, landing_dir, table)
    calls_with_ids = calls.select(
        (col("call_no") + first_id).alias("response_id"), "*"
    ).drop("call_no")
    append_parquet(calls_with_ids, table_path(landing_dir, table))
    return read_table_or_empty(calls.sparkSession, landing_dir, table).filter(
        col("response_id") >= first_id
    )


def _next_response_id(spark: SparkSession, landing_dir: str, table: str) -> int:
    return (
        read_table_or_empty(spark, landing_dir, table)
        .agg(F.max("response_id"))
        .first()[0]
        or 0
    ) + 1


def _next_pages(playlists: DataFrame, playlist_pages: DataFrame) -> DataFrame:
    """Return the first missing page of each new or broken scan."""
    scans = playlists.join(
        summarize_scans(walk_listings(playlist_pages)), list(SCAN_KEYS), "left"
    )
    incomplete_scans = scans.filter(coalesce("ending", lit(BROKEN)) == BROKEN)
    return incomplete_scans.withColumn(
        "page_token", coalesce("stop_token", lit(FIRST_TOKEN))
    )
