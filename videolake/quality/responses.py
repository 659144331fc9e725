"""Data quality checks and usage metrics for API responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bool_or,
    coalesce,
    col,
    concat,
    count_distinct,
    count_if,
    explode,
    flatten,
    json_object_keys,
    lit,
    to_date,
    transform,
    when,
    zeroifnull,
)

from videolake.functions.counts import service_count
from videolake.functions.documents import missing_fields
from videolake.functions.json_slices import extract_member
from videolake.functions.json_text import response_item_texts
from videolake.operators.aggregates import with_group_aggregates
from videolake.operators.groups import estimate_group_skew
from videolake.operators.selection import deduplicate_by_id
from videolake.schemas import CHANNEL_REQUEST_KEY, VIDEO_REQUEST_KEY
from videolake.sources.responses import (
    Responses,
    union_calls,
    extract_video_documents,
    answers,
    parse_first_channel,
    select_page_responses,
    parse_returned_video_ids,
    is_successful,
)
from videolake.storage.scratch import materialize

# Nested objects whose keys are also included in the field profile.
NESTED_OBJECTS = ("snippet", "statistics")


def required_field_violations(video_responses: DataFrame) -> DataFrame:
    """Return one row per missing required field in each fetched document."""
    violations = extract_video_documents(video_responses).withColumn(
        "missing_field", explode(missing_fields())
    )
    return violations.select(
        "response_id", "item_no", "missing_field", "run_id", col("id").alias("video_id")
    )


def run_completeness(runs: DataFrame, responses: Responses) -> DataFrame:
    """Count each run's videos: declared by the channel, listed in playlist pages, and returned or not by the API."""
    declared = service_count(parse_first_channel()["statistics"]["videoCount"]).alias(
        "declared"
    )
    details = answers(
        responses.videos,
        VIDEO_REQUEST_KEY,
        parse_returned_video_ids().alias("video_ids"),
    )

    def explode_video_ids(df: DataFrame, is_listing: bool) -> DataFrame:
        ids = explode(array_compact("video_ids")).alias("video_id")
        return df.select("run_id", ids, lit(is_listing).alias("is_listing"))

    videos = (
        explode_video_ids(select_page_responses(responses.pages), True)
        .union(explode_video_ids(details, False))
        .groupBy("run_id", "video_id")
        .agg(
            count_if("is_listing").alias("listings"),
            bool_or(~col("is_listing")).alias("is_returned"),
        )
    )
    counts = {
        "listed": F.sum("listings"),
        "distinct_listed": count_if(col("listings") > 0),
        "returned": count_if("is_returned"),
        "unanswered": count_if(~col("is_returned")),
    }
    run_counts = videos.groupBy("run_id").agg(
        *(count.alias(name) for name, count in counts.items())
    )
    return (
        runs.join(run_counts, "run_id", "left")
        .join(
            answers(responses.channels, CHANNEL_REQUEST_KEY, declared),
            list(CHANNEL_REQUEST_KEY),
            "left",
        )
        .select(
            "run_id",
            "channel_id",
            "declared",
            *(zeroifnull(name).alias(name) for name in counts),
        )
    )


def profile_document_fields(video_responses: DataFrame) -> DataFrame:
    """Return each observed field path with its document count, share, and first and last seen timestamps."""
    documents = F.filter(
        response_item_texts(col("body")), lambda item: item.startswith("{")
    )
    calls = video_responses.filter(is_successful()).select(
        "response_id", "fetched_at", transform(documents, _field_paths).alias("shapes")
    )
    # There are few distinct document schemas, so aggregate by schema before exploding the field paths.
    schema_counts = materialize(
        deduplicate_by_id(calls, "response_id")
        .select("fetched_at", explode("shapes").alias("paths"))
        .groupBy("paths")
        .agg(
            F.count("*").alias("documents"),
            F.min("fetched_at").alias("first"),
            F.max("fetched_at").alias("last"),
        )
    )
    by_path = schema_counts.withColumn("path", explode("paths")).groupBy("path")
    field_stats = by_path.agg(
        F.sum("documents").alias("document_count"),
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
    )
    share = col("document_count") / schema_counts.agg(F.sum("documents")).scalar()
    return field_stats.select(
        "path", "document_count", share.alias("share"), "first_seen", "last_seen"
    )


def daily_call_usage(responses: Responses) -> DataFrame:
    """Count API calls, failures, retries, unrecovered failures and runs by resource and day."""
    calls = union_calls(responses)
    by_request = estimate_group_skew(calls, "resource", "run_id", "request")
    call_id = col("response_id")
    aggregates = {
        "first_call": F.min(call_id),
        "last_success": F.max(when(is_successful(), call_id)),
    }
    is_recovered = coalesce(col("last_success") > call_id, lit(False))
    return (
        with_group_aggregates(
            by_request.cluster(calls).distinct(), by_request, aggregates
        )
        .groupBy("resource", to_date("fetched_at").alias("call_date"))
        .agg(
            F.count("*").alias("calls"),
            count_if(~is_successful()).alias("failed"),
            count_if(call_id > col("first_call")).alias("retries"),
            count_if(~is_successful() & ~is_recovered).alias("unrecovered"),
            count_distinct("run_id").alias("runs"),
        )
    )


def _field_paths(document: Column) -> Column:
    def get_nested_paths(name: str) -> Column:
        keys = json_object_keys(extract_member(document, name))
        return transform(keys, lambda key: concat(lit(f"{name}."), key))

    path_arrays = array(
        json_object_keys(document), *(get_nested_paths(name) for name in NESTED_OBJECTS)
    )
    return array_distinct(flatten(array_compact(path_arrays)))
