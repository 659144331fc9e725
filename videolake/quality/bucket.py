"""Reconcile each folder's JSON archive with its staged CSV. The two files come from separate API fetches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, least, lit, when, zeroifnull

from videolake.functions.documents import staged_columns
from videolake.operators.lookup import lookup_join
from videolake.operators.selection import latest_per_key
from videolake.plans.transform import empty_strings_to_null
from videolake.schemas import STAGED_COLUMNS
from videolake.sources import bucket
from videolake.storage.scratch import materialize


def archive_csv_drift(files: DataFrame) -> DataFrame:
    """Compare each folder's latest archive and CSV, counting total rows, matching videos and identical rows.

    A count is null if a file it depends on is missing or rejected.
    """
    latest_ids = materialize(
        latest_per_key(files, ["folder", "file_name"], bucket.UPLOAD_ORDER).select(
            "file_id"
        )
    )
    latest = lookup_join(files, latest_ids, ["file_id"], "left_semi")
    archives = materialize(bucket.parse_archive_files(latest))
    staged = materialize(bucket.parse_staged_files(latest))
    json_rows = empty_strings_to_null(
        bucket.explode_archive_documents(archives).select("folder", *staged_columns())
    )
    csv_rows = bucket.csv_rows(staged, STAGED_COLUMNS).select("folder", *STAGED_COLUMNS)

    folders = (
        _union_sources(
            bucket.get_file_outcomes(archives), bucket.get_file_outcomes(staged)
        )
        .groupBy("folder")
        .agg(
            bool_or(col("is_json") & bucket.is_accepted()).alias("has_json"),
            bool_or(~col("is_json") & bucket.is_accepted()).alias("has_csv"),
        )
    )
    has_json = col("has_json")
    has_csv = col("has_csv")
    has_both = has_json & has_csv
    conditions = {
        "json_rows": has_json,
        "csv_rows": has_csv,
        "same_videos": has_both,
        "same_rows": has_both,
    }
    return folders.join(
        _count_matches(_union_sources(json_rows, csv_rows)), "folder", "left"
    ).select(
        "folder",
        *(
            when(has_inputs, zeroifnull(name)).alias(name)
            for name, has_inputs in conditions.items()
        )
    )


def _union_sources(json_df: DataFrame, csv_df: DataFrame) -> DataFrame:
    return json_df.withColumn("is_json", lit(True)).unionByName(
        csv_df.withColumn("is_json", lit(False))
    )


def _count_matches(df: DataFrame) -> DataFrame:
    """Count one-to-one matches without a join by taking the smaller of the JSON and CSV counts for each key."""
    match_count = F.sum(least("json_rows", "csv_rows"))
    row_counts = [F.sum(name).alias(name) for name in ("json_rows", "csv_rows")]
    return (
        df.groupBy("folder", *STAGED_COLUMNS)
        .agg(
            count_if("is_json").alias("json_rows"),
            count_if(~col("is_json")).alias("csv_rows"),
        )
        .groupBy("folder", "publish", "title")
        .agg(*row_counts, match_count.alias("same_rows"))
        .groupBy("folder")
        .agg(
            *row_counts,
            match_count.alias("same_videos"),
            F.sum("same_rows").alias("same_rows")
        )
    )
