"""Schedule each channel's next extract within the daily API quota."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    greatest,
    lit,
    when,
    zeroifnull,
)

from videolake.functions.counts import service_count
from videolake.operators.batching import BATCH_SIZE
from videolake.operators.groups import estimate_group_skew
from videolake.operators.ordered import running_totals
from videolake.operators.selection import latest_per_key
from videolake.plans.replay import replay_runs
from videolake.sources.responses import Responses, parse_first_channel, is_successful
from videolake.storage.scratch import materialize

CALLS_PER_DAY = 100


def schedule_channels(
    runs: DataFrame, responses: Responses, calls_per_day: int = CALLS_PER_DAY
) -> DataFrame:
    """Queue all channels by last completed extract, oldest first, and assign their API calls to days.

    A channel needs one lookup, plus a page request and a detail request per 50 of its last reported `videos`; an
    empty channel still needs one page request. The result includes `last_fetched`, `videos`, `calls`,
    `calls_before` (calls queued ahead of the channel), and the zero-based `first_day` and `last_day`.
    """
    run_status = replay_runs(runs, responses).progress.select(
        "run_id", col("stage").isNull().alias("finished")
    )
    last_fetched = F.max(when(col("finished"), col("triggered_at"))).alias(
        "last_fetched"
    )
    channels = runs.join(run_status, "run_id").groupBy("channel_id").agg(last_fetched)

    num_batches = ceil(zeroifnull("videos") / BATCH_SIZE)
    with_video_counts = channels.join(
        _declared_video_counts(responses.channels), "channel_id", "left"
    )
    queue = materialize(
        with_video_counts.withColumns(
            {"calls": 1 + greatest(num_batches, lit(1)) + num_batches, "all": lit(0)}
        )
    )
    sort_keys = ["last_fetched", "channel_id"]
    cumulative_calls = running_totals(
        queue, estimate_group_skew(queue, "all"), sort_keys, {"calls": col("calls")}
    )
    calls_before = col("running_calls") - col("calls")
    last_call_index = col("running_calls") - 1
    call_indexes = {"first_day": calls_before, "last_day": last_call_index}
    return cumulative_calls.select(
        *("channel_id", "last_fetched", "videos", "calls"),
        calls_before.alias("calls_before"),
        *(
            call_function("div", index, lit(calls_per_day)).alias(name)
            for name, index in call_indexes.items()
        ),
    )


def _declared_video_counts(channel_responses: DataFrame) -> DataFrame:
    """Return each channel's latest reported video count that is a valid 32-bit integer."""
    video_count = (
        service_count(parse_first_channel()["statistics"]["videoCount"])
        .try_cast("int")
        .cast("bigint")
    )
    valid_counts = (
        channel_responses.filter(is_successful())
        .withColumn("videos", video_count)
        .dropna(subset="videos")
    )
    return latest_per_key(
        valid_counts, ["channel_id"], ["fetched_at", "response_id"]
    ).select("channel_id", "videos")
