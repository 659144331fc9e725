"""Calling the service from many tasks at once.

The frames here call the service again whenever they are computed, so write each one before using it.
`tasks` is the most requests that are in flight at a time. Every attempt gets a `call_no` of its own, which
is higher than that of earlier attempts at the same request.
"""

from collections.abc import Callable, Iterator
from itertools import batched, count

import pandas as pd
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from videolake import schemas
from videolake.sources import calls
from videolake.sources.calls import Client

# The client travels to the executors by value, so the package need not be installed there.
cloudpickle.register_pickle_by_value(calls)

_CALLS_PER_BATCH = 100


def call_channels(requests: DataFrame, client: Client, tasks: int) -> DataFrame:
    """Look up the `channel_id` of each `run_id`; one row per attempt."""
    return _execute_requests(
        requests.select(*schemas.CHANNEL_REQUEST_KEY), client.channel, tasks
    )


def call_pages(requests: DataFrame, client: Client, tasks: int) -> DataFrame:
    """Page through each run's `playlist_id` from `page_token` on; one row per attempt.

    A page's token is known only from the page before, so each playlist is read by one task, which streams
    its pages out. Playlists run in parallel.
    """
    return _execute_requests(
        requests.select(*schemas.PAGE_REQUEST_KEY), client.pages, tasks
    )


def call_videos(requests: DataFrame, client: Client, tasks: int) -> DataFrame:
    """Fetch the documents of each run's `requested_ids`; one row per attempt. A run's batches spread over all tasks."""
    return _execute_requests(
        requests.select(*schemas.VIDEO_REQUEST_KEY), client.videos, tasks
    )


def _execute_requests(
    requests: DataFrame, call: Callable[..., Iterator[tuple]], tasks: int
) -> DataFrame:
    schema = StructType(
        [
            *requests.schema,
            *StructType.fromDDL(f"{schemas.CALL_RESULT_SCHEMA}, call_no bigint"),
        ]
    )
    names = schema.names

    def call_partition(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        numbers = count(TaskContext.get().partitionId(), step=tasks)
        for frame in frames:
            rows = frame.itertuples(index=False, name=None)
            attempts = (
                (run_id, *attempt, next(numbers))
                for run_id, *request in rows
                for attempt in call(*request)
            )
            for batch in batched(attempts, _CALLS_PER_BATCH):
                yield pd.DataFrame(batch, columns=names).astype(
                    {"http_status": "Int32"}
                )

    return requests.repartition(tasks).mapInPandas(call_partition, schema)
