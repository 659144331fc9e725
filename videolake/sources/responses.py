"""Read raw API responses and parse their bodies.

A request may have many attempts. The successful response with the highest `response_id` is used,
even if its body is malformed.
"""

from collections.abc import Callable, Sequence
from functools import cache, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    col,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
)

from videolake import schemas
from videolake.functions.binding import compute_once
from videolake.functions.json_text import (
    parse_response,
    response_item_texts,
    parse_response_items,
)
from videolake.operators.lookup import lookup_join
from videolake.operators.selection import latest_per_key
from videolake.operators.sizes import repartition_if_small
from videolake.sources.lake import read_table
from videolake.storage.scratch import materialize

RESPONSE_TABLES = ("channel_responses", "playlist_pages", "video_responses")
REQUEST_KEYS = (
    schemas.CHANNEL_REQUEST_KEY,
    schemas.PAGE_REQUEST_KEY,
    schemas.VIDEO_REQUEST_KEY,
)


class Responses(NamedTuple):
    """Raw responses from the three API resources."""

    channels: DataFrame
    pages: DataFrame
    videos: DataFrame


class ParsedDetails:
    """Successful video detail responses, parsed once and materialized with a `call_no` that is unique even for duplicates.

    Deduplication runs on a narrow projection, and documents are read back only for the selected responses.
    `summaries` are additional small columns, derived from each response's `items` in the same pass.
    """

    def __init__(
        self,
        video_responses: DataFrame,
        item_schema: str = schemas.VIDEO_ITEM_SCHEMA,
        **summaries: Column
    ):
        body = col("body")
        item_count = array_size("items")
        items = compute_once(parse_response_items(body, item_schema))
        calls_df = repartition_if_small(
            video_responses.filter(is_successful())
        ).withColumn("items", items)
        calls_df = calls_df.withColumns(
            {
                "readable": item_count.isNotNull(),
                "payloads": response_item_texts(body, item_count),
            }
        )
        calls_df = calls_df.drop("body").withColumns(summaries)
        self.calls = materialize(
            calls_df.withColumn("call_no", monotonically_increasing_id())
        )
        self.summaries = list(summaries)

    def answers(self) -> DataFrame:
        """Like `select_valid_response_ids`, but also return `call_no` and the summary columns."""
        projected_df = self.calls.select(
            *schemas.VIDEO_REQUEST_KEY,
            "response_id",
            "call_no",
            "readable",
            *self.summaries
        )
        return (
            latest_per_key(
                projected_df, schemas.VIDEO_REQUEST_KEY, ["response_id", "call_no"]
            )
            .filter("readable")
            .drop("readable")
        )

    def documents(self, selected_calls_df: DataFrame) -> DataFrame:
        """Return the parsed documents and raw `payload` for each `call_no` in the materialized `selected_calls_df`."""
        joined_df = lookup_join(self.calls, selected_calls_df, ["call_no"], "inner")
        exploded_items = posexplode(arrays_zip("items", "payloads")).alias(
            "item_no", "document"
        )
        documents_df = joined_df.select(
            "response_id",
            "run_id",
            *selected_calls_df.drop("call_no").columns,
            exploded_items
        )
        return documents_df.select(
            "*", "document.items.*", col("document.payloads").alias("payload")
        ).drop("document")


def read_responses(spark: SparkSession, data_dir: str) -> Responses:
    """Read the three response tables from the data lake."""
    return Responses(*(read_table(spark, data_dir, name) for name in RESPONSE_TABLES))


def make_run_filter(runs_df: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a DataFrame to the given runs.

    Run ids increase over time, so a range predicate lets the scan skip historical files. The runs
    are not read until there are rows to filter.
    """

    @cache
    def get_range_predicate() -> Column:
        min_run_id, max_run_id = runs_df.agg(F.min("run_id"), F.max("run_id")).first()
        return col("run_id").between(lit(min_run_id), lit(max_run_id))

    def filter_by_runs(df: DataFrame) -> DataFrame:
        if df.isEmpty():
            return df.limit(0)
        return lookup_join(
            df.filter(get_range_predicate()),
            runs_df.select("run_id"),
            ["run_id"],
            "left_semi",
        )

    return filter_by_runs


def is_successful() -> Column:
    """Check for HTTP status 200. Timeouts have a null status and evaluate to false."""
    return col("http_status").eqNullSafe(200)


def parse_first_channel() -> Column:
    """Parse the first item of a channel response; null if the body is malformed or has no items."""
    return get(parse_response_items(col("body"), schemas.CHANNEL_ITEM_SCHEMA), 0)


def get_uploads_playlist_id(channel: Column) -> Column:
    """Return the id of a channel's uploads playlist."""
    return channel["contentDetails"]["relatedPlaylists"]["uploads"]


def parse_page_video_ids() -> Column:
    """Parse a page's video ids, with null elements for missing ids; null if the body is malformed."""
    return _page()["items"]["contentDetails"]["videoId"]


def parse_returned_video_ids() -> Column:
    """Parse the document ids in a video detail response; null if the body is malformed."""
    return parse_response_items(col("body"), schemas.VIDEO_ID_ITEM_SCHEMA)["id"]


def answers(
    calls_df: DataFrame, request_key: Sequence[str], *parsed_cols: Column
) -> DataFrame:
    """Return the latest successful `response_id` and `parsed_cols` per request, without shuffling the raw bodies."""
    return latest_per_key(
        calls_df.filter(is_successful()).select(
            *request_key, "response_id", *parsed_cols
        ),
        request_key,
        ["response_id"],
    )


def resolve_uploads_playlists(
    runs_df: DataFrame, channel_responses: DataFrame
) -> DataFrame:
    """Return each run's `channel_id` and uploads `playlist_id`, which is null if the response has none."""
    playlists_df = answers(
        channel_responses,
        schemas.CHANNEL_REQUEST_KEY,
        get_uploads_playlist_id(parse_first_channel()).alias("playlist_id"),
    )
    return runs_df.join(playlists_df, list(schemas.CHANNEL_REQUEST_KEY), "left").select(
        "run_id", "channel_id", "playlist_id"
    )


def select_page_responses(playlist_pages: DataFrame) -> DataFrame:
    """Return the latest successful response per page request, with `next_token` and `video_ids`."""
    latest_df = answers(playlist_pages, schemas.PAGE_REQUEST_KEY, _page().alias("page"))
    page_cols = {
        "next_token": col("page.nextPageToken"),
        "video_ids": col("page.items.contentDetails.videoId"),
    }
    return latest_df.withColumns(page_cols).drop("page")


def select_valid_response_ids(video_responses: DataFrame) -> DataFrame:
    """Return the latest successful `response_id` per detail request, unless that response's body is malformed."""
    latest_df = answers(
        video_responses,
        schemas.VIDEO_REQUEST_KEY,
        parse_returned_video_ids().isNotNull().alias("readable"),
    )
    return latest_df.filter("readable").drop("readable")


def extract_video_documents(video_responses: DataFrame) -> DataFrame:
    """Explode the latest successful detail responses into documents: source keys, `id`, `snippet` and `statistics`."""
    items = parse_response_items(col("body"), schemas.VIDEO_ITEM_SCHEMA).alias("items")
    latest_df = answers(video_responses, schemas.VIDEO_REQUEST_KEY, items)
    documents_df = latest_df.select(
        "response_id", "run_id", posexplode("items").alias("item_no", "document")
    )
    return documents_df.select("response_id", "item_no", "run_id", "document.*")


def extract_document_payloads(video_responses: DataFrame) -> DataFrame:
    """Return one row per document in the given detail responses, with its source keys and full JSON `payload`."""
    exploded_payloads = posexplode(response_item_texts(col("body"))).alias(
        "item_no", "payload"
    )
    return video_responses.select("*", exploded_payloads).select(
        "response_id", "item_no", "run_id", "payload"
    )


def union_calls(responses: Responses) -> DataFrame:
    """Union the calls to all resources, without their bodies. `request` is an array of the request's parameter values."""
    resource_dfs = (
        calls_df.select(
            lit(resource).alias("resource"),
            "response_id",
            "run_id",
            array(*(name for name in request_key if name != "run_id")).alias("request"),
            "fetched_at",
            "http_status",
        )
        for (resource, calls_df), request_key in zip(
            responses._asdict().items(), REQUEST_KEYS
        )
    )
    return reduce(DataFrame.union, resource_dfs)


def _page() -> Column:
    return parse_response(col("body"), schemas.PLAYLIST_ITEM_SCHEMA)
