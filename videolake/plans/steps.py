"""Individual workflow steps, run against a data lake directory to inspect their output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode, zeroifnull

from videolake import schemas
from videolake.functions import times
from videolake.functions.documents import staged_columns
from videolake.functions.text import recode_language
from videolake.operators.selection import deduplicate_by_id
from videolake.plans import replay, transform
from videolake.sources import files, responses
from videolake.sources.lake import export_table_csv, read_table
from videolake.storage.scratch import new_scratch_path


def resolve_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's uploads playlist, or null if the channel response has none."""
    runs = read_table(spark, data_dir, "extract_runs")
    return responses.resolve_uploads_playlists(
        runs, read_table(spark, data_dir, "channel_responses")
    )


def explode_video_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each page response's video IDs in page order, including pages that no cursor points to."""
    pages = responses.select_page_responses(
        read_table(spark, data_dir, "playlist_pages")
    )
    return pages.select(
        *schemas.PAGE_REQUEST_KEY, posexplode("video_ids").alias("item_no", "video_id")
    )


def batch_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build detail requests of up to 50 IDs each for every complete scan."""
    return replay.detail_requests(
        replay.walk_listings(read_table(spark, data_dir, "playlist_pages"))
    )


def explode_video_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full JSON payload of each document in every successful detail response."""
    successful_responses = read_table(spark, data_dir, "video_responses").filter(
        responses.is_successful()
    )
    return responses.extract_document_payloads(
        deduplicate_by_id(successful_responses, "response_id")
    )


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each complete scan's batch responses into one row per returned video, keeping duplicates."""
    video_responses = read_table(spark, data_dir, "video_responses")
    returned_ids = responses.answers(
        video_responses,
        schemas.VIDEO_REQUEST_KEY,
        responses.parse_returned_video_ids().alias("video_ids"),
    )
    matched_batches = batch_ids(spark, data_dir).join(
        returned_ids, list(schemas.VIDEO_REQUEST_KEY)
    )
    return matched_batches.select(
        "run_id",
        "playlist_id",
        "batch_no",
        posexplode("video_ids").alias("item_no", "video_id"),
    )


def flatten_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every fetched document into the seven staged columns, without validating required fields."""
    documents = responses.extract_video_documents(
        read_table(spark, data_dir, "video_responses")
    )
    return documents.select("response_id", "item_no", *staged_columns())


def optional_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every fetched document's language and comment count, with null where the API omitted them."""
    return flatten_videos(spark, data_dir).select(
        "response_id", "item_no", *schemas.OPTIONAL_STAGED_COLUMNS
    )


def scan_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged videos from CSV with the reader used by the transforms."""
    return files.read_staged_csv(
        spark, export_table_csv(spark, data_dir, "staged_videos")
    )


def scan_category_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the categories from CSV with the reader used by the transforms, and count staged videos per category."""
    categories = files.read_category_csv(
        spark, export_table_csv(spark, data_dir, "video_categories")
    )
    video_counts = (
        _read_staged(spark, data_dir).groupBy(col("category").alias("id")).count()
    )
    return categories.join(video_counts, "id", "left").select(
        "id", "title", zeroifnull("count").alias("videos")
    )


def scan_parquet_glob(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the warehouse rows as the load step does, from an output directory that also contains marker files."""
    path = new_scratch_path(spark, "typed")
    files.write_result_parquet(read_table(spark, data_dir, "warehouse_videos"), path)
    return files.read_result_parquet(spark, path)


def clean_iso_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged publish time and its cleaned string without `T` and `Z`."""
    return _read_staged(spark, data_dir).select(
        "publish", times.clean_iso_text(col("publish")).alias("cleaned")
    )


def split_date_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged publish time and its unvalidated date and time strings."""
    date, time = times.split_date_time(col("publish"))
    return _read_staged(spark, data_dir).select(
        "publish", date.alias("publish_date"), time.alias("publish_time")
    )


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged publish time and its parsed timestamp."""
    return _read_staged(spark, data_dir).select(
        "publish", times.staged_time(col("publish")).alias("published_at")
    )


def extract_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged publish time and its date."""
    return derive_columns(spark, data_dir).select("publish", "publish_date")


def extract_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged publish time and its hour."""
    return derive_columns(spark, data_dir).select("publish", "publish_hour")


def derive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the publish date and hour to the staged rows."""
    return transform.with_publish_date_and_hour(_read_staged(spark, data_dir))


def cast_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's staged counts and their values cast to 32-bit integers."""
    typed = transform.with_typed_counts(_read_staged(spark, data_dir))
    return typed.select(*transform.COUNT_COLUMNS.values(), *transform.COUNT_COLUMNS)


def normalize_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged language and its normalized warehouse code."""
    return _read_staged(spark, data_dir).select(
        "language", recode_language(col("language")).alias("lang")
    )


def join_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the category name to the staged rows."""
    return transform.with_category_name(
        _read_staged(spark, data_dir), read_table(spark, data_dir, "video_categories")
    )


def rename_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's title and its category title, which the lookup renames to avoid a column name collision."""
    return join_category(spark, data_dir).select("title", "yt_category")


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed rows before writing, with the join key and superseded string columns dropped."""
    return transform.type_videos(
        _read_staged(spark, data_dir), read_table(spark, data_dir, "video_categories")
    )


def _read_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staged_videos")
