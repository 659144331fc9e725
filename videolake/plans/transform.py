"""Transform staged rows into typed output for the warehouse or into text output.

Neither transform drops rows or shuffles the videos. Unparseable values become null.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, hour, to_date

from videolake.functions.counts import staged_count
from videolake.functions.text import empty_to_null, recode_language
from videolake.functions.times import split_date_time, staged_time
from videolake.operators.lookup import lookup_join
from videolake.operators.selection import deduplicate_by_id
from videolake.schemas import STAGED_COLUMNS, WAREHOUSE_COLUMNS
from videolake.sources.files import (
    read_category_csv,
    read_staged_csv,
    write_result_csv,
    write_result_parquet,
)
from videolake.sources.snapshots import flatten_snapshots

# Maps each typed count column to its staged source column.
COUNT_COLUMNS = {
    "view_count": "view",
    "like_count": "like",
    "comment_count": "comments",
}


def run_typed_job(
    spark: SparkSession,
    staged_path: str,
    categories_path: str,
    output_path: str,
    single_file: bool = False,
    splittable: bool = False,
    count_type: str = "int",
) -> DataFrame:
    """Transform the staged CSV into typed Parquet and return the written rows. Fails if `output_path` exists."""
    staged = read_staged_csv(spark, staged_path, splittable=splittable)
    result = type_videos(
        staged, read_category_csv(spark, categories_path), count_type=count_type
    )
    write_result_parquet(result, output_path, single_file)
    return spark.read.schema(result.schema).parquet(output_path)


def run_text_job(
    spark: SparkSession,
    staged_path: str,
    categories_path: str,
    output_path: str,
    single_file: bool = False,
    splittable: bool = False,
) -> DataFrame:
    """Transform the staged CSV into text CSV output. Fails if `output_path` exists.

    The writer trims surrounding whitespace, but the returned rows are untrimmed.
    """
    staged = read_staged_csv(spark, staged_path, splittable=splittable)
    result = text_videos(staged, read_category_csv(spark, categories_path))
    write_result_csv(result, output_path, single_file)
    return result


def type_videos(
    staged: DataFrame,
    categories: DataFrame,
    keep: Sequence[str] = (),
    count_type: str = "int",
) -> DataFrame:
    """Return the `keep` columns, then the eight warehouse columns. Use `bigint` for counts beyond 32 bits."""
    typed = with_typed_counts(
        with_publish_date_and_hour(empty_strings_to_null(staged)), count_type
    )
    typed = typed.withColumn("language", recode_language(col("language")))
    return with_category_name(typed, categories).select(*keep, *WAREHOUSE_COLUMNS)


def text_videos(staged: DataFrame, categories: DataFrame) -> DataFrame:
    """Return the nine-column text output, with raw counts and the publish time split into date and time strings."""
    publish_date, publish_time = split_date_time(col("publish"))
    return with_category_name(empty_strings_to_null(staged), categories).select(
        "title",
        "view",
        "like",
        "comments",
        publish_date.alias("publish_date"),
        publish_time.alias("publish_time"),
        hour(staged_time(col("publish"))).alias("hour"),
        "yt_category",
        recode_language(col("language")).alias("lang"),
    )


def type_snapshots(snapshots: DataFrame, categories: DataFrame) -> DataFrame:
    """Return one typed row per snapshot, with its IDs and 64-bit counts, bypassing staging."""
    category_lookup = deduplicate_categories(categories).toDF(
        "category_id", "yt_category"
    )
    return lookup_join(
        deduplicate_by_id(flatten_snapshots(snapshots), "snapshot_id"),
        category_lookup,
        ["category_id"],
    ).select(
        "snapshot_id",
        "video_id",
        "channel_id",
        "fetched_at",
        "title",
        recode_language(col("language")).alias("language"),
        to_date("published_at").alias("publish_date"),
        hour("published_at").alias("publish_hour"),
        "yt_category",
        col("views").alias("view_count"),
        col("likes").alias("like_count"),
        col("comments").alias("comment_count"),
    )


def empty_strings_to_null(staged: DataFrame) -> DataFrame:
    """Replace empty strings with null so that rows are consistent with or without a CSV round trip."""
    return staged.withColumns(
        {name: empty_to_null(col(name)) for name in STAGED_COLUMNS}
    )


def with_publish_date_and_hour(staged: DataFrame) -> DataFrame:
    """Add `publish_date` and `publish_hour` in UTC, regardless of the session time zone."""
    published_at = staged_time(col("publish"))
    return staged.withColumns(
        {"publish_date": to_date(published_at), "publish_hour": hour(published_at)}
    )


def with_typed_counts(staged: DataFrame, count_type: str = "int") -> DataFrame:
    """Add the view, like and comment counts cast to `count_type`."""
    return staged.withColumns(
        {
            target: staged_count(col(source), count_type)
            for target, source in COUNT_COLUMNS.items()
        }
    )


def with_category_name(staged: DataFrame, categories: DataFrame) -> DataFrame:
    """Add `yt_category`, joining on string IDs. Unknown IDs yield null; duplicate IDs yield one row per match."""
    return lookup_join(staged, category_names(categories), ["category"])


def category_names(categories: DataFrame) -> DataFrame:
    """Return the category lookup table with its columns renamed to `category` and `yt_category`."""
    valid_categories = categories.filter(col("id") != "")
    return valid_categories.select(
        col("id").alias("category"), empty_to_null(col("title")).alias("yt_category")
    )


def deduplicate_categories(categories: DataFrame) -> DataFrame:
    """Return one row per category ID, keeping the title that sorts first."""
    return categories.groupBy("id").agg(F.min("title").alias("title"))
