"""Entry points that run the data quality checks against a lake directory."""

from pyspark.sql import DataFrame, SparkSession

from videolake.plans.transform import type_videos
from videolake.quality import bucket, counts, drift, responses, staged
from videolake.sources.lake import read_table, read_tables
from videolake.sources.responses import read_responses
from videolake.sources.warehouse import WarehouseTable
from videolake.storage.scratch import materialize, new_scratch_path


def staged_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine staged rows that fail type conversion or the category lookup, and return them with the reasons."""
    videos, categories = read_tables(
        spark, data_dir, "staged_videos", "video_categories"
    )
    _, quarantined = staged.quarantine(
        videos, categories, new_scratch_path(spark, "checked")
    )
    return quarantined


def staged_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the staged table."""
    return staged.column_profile(read_table(spark, data_dir, "staged_videos"))


def category_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which category ids are unmatched, duplicated or unused in the lookup."""
    return staged.category_coverage(
        *read_tables(spark, data_dir, "staged_videos", "video_categories")
    )


def language_recode_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the information lost by binary language recoding, especially for English variants."""
    return staged.language_recode_loss(read_table(spark, data_dir, "staged_videos"))


def required_field_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each fetched document's missing required fields, which would fail its run."""
    return responses.required_field_violations(
        read_table(spark, data_dir, "video_responses")
    )


def run_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the declared, listed and returned video counts for each run."""
    return responses.run_completeness(
        read_table(spark, data_dir, "extract_runs"), read_responses(spark, data_dir)
    )


def document_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields returned by the API to detect schema drift."""
    return responses.profile_document_fields(
        read_table(spark, data_dir, "video_responses")
    )


def daily_call_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize API calls by day and resource."""
    return responses.daily_call_usage(read_responses(spark, data_dir))


def archive_csv_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each bucket folder's JSON archive with its staged CSV."""
    return bucket.archive_csv_drift(read_table(spark, data_dir, "bucket_files"))


def count_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find snapshots where a cumulative count decreased."""
    return counts.count_regressions(read_table(spark, data_dir, "video_snapshots"))


def audit_load_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the typed staged videos into a warehouse copy unless a column has drifted, and return the audit report."""
    table = WarehouseTable.temporary(spark)
    table.append(read_table(spark, data_dir, "warehouse_videos"))
    typed = materialize(
        type_videos(*read_tables(spark, data_dir, "staged_videos", "video_categories"))
    )
    return drift.audited_load(table, typed, new_scratch_path(spark, "held"))
