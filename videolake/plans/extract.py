"""Extract landed responses to the JSON archive, then stage the archive as CSV.

Each run is atomic: a failed run is reported and contributes no rows, while other runs continue. Both
outputs are versioned folders: a rerun replaces the previous output, which stays readable until the rerun completes.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    explode,
    lit,
    sort_array,
    struct,
)

from videolake import schemas
from videolake.functions.documents import (
    missing_fields,
    missing_required_fields,
    staged_columns,
)
from videolake.operators.cursors import SCAN_KEYS
from videolake.operators.lookup import lookup_join
from videolake.plans.replay import replay_details, replay_listings
from videolake.plans.transform import empty_strings_to_null
from videolake.session import run_concurrently
from videolake.sources.archive import write_archive
from videolake.sources.files import write_staged_csv
from videolake.sources.responses import ParsedDetails, Responses
from videolake.storage import paths
from videolake.storage.scratch import new_scratch_path, materialize_parquet
from videolake.storage.versions import DATA, VersionedFolder

# Run failure statuses: a response is missing or corrupt, or a document lacks a required field.
UNFETCHED, INVALID = "unfetched", "invalid"

# Sidecar tables stored alongside the archive and the staged files.
_FIELDS = "fields"
_FIELDS_SCHEMA = f"run_id bigint, document {schemas.VIDEO_ITEM_SCHEMA}"
_PROGRESS = "runs"
_PROGRESS_SCHEMA = (
    "run_id bigint, playlist_id string, stage string, request string, answered int"
)
_RESPONSES = "answers"
_RESPONSES_SCHEMA = "run_id bigint, call_no bigint, batch_no int, gaps array<string>"
_INVALID_RUNS = "invalid_runs"
_INVALID_SCHEMA = "run_id bigint, missing_fields string"


def run_extract(
    runs: DataFrame,
    responses: Responses,
    archive_path: str,
    staging_path: str,
    allow_gaps: bool = False,
) -> DataFrame:
    """Archive and stage the runs, and return the staged rows with their `run_id`. See also `failed_runs`.

    With `allow_gaps`, a missing field, such as a hidden like count, is staged as null instead of failing its run.
    """
    archive_runs(runs, responses, archive_path)
    return stage_archive(
        runs.sparkSession, archive_path, staging_path, allow_gaps=allow_gaps
    )


def fetched_documents(
    runs: DataFrame, responses: Responses, folder: str = ""
) -> tuple[DataFrame, DataFrame]:
    """Return each run's progress and the documents of fully fetched runs, with their `batch_no` and `item_no`.

    Progress is written under `folder` (scratch space by default), along with an index of the responses containing
    these documents. The index's `gaps` column lists the required fields missing from each response's documents.
    """
    spark = runs.sparkSession
    missing_required = missing_required_fields(col("items"))
    folder = folder or new_scratch_path(spark, "replay")
    details, listings = run_concurrently(
        spark,
        lambda: ParsedDetails(responses.videos, gaps=missing_required),
        lambda: replay_listings(runs, responses),
    )
    replay = replay_details(*listings, details.answers())
    progress = materialize_parquet(replay.progress, f"{folder}/{_PROGRESS}")
    fetched_batches = lookup_join(
        replay.batches,
        progress.filter(col("stage").isNull()).select(*SCAN_KEYS),
        SCAN_KEYS,
        "left_semi",
    )
    response_index = materialize_parquet(
        fetched_batches.select("run_id", "call_no", "batch_no", "gaps"),
        f"{folder}/{_RESPONSES}",
    )
    return progress, details.documents(response_index.select("call_no", "batch_no"))


def archive_runs(runs: DataFrame, responses: Responses, archive_path: str) -> None:
    """Archive the full, unvalidated documents of every fully fetched run, and record each run's progress.

    The fields needed for staging and the list of missing fields come from the same parse and are stored
    in sidecar tables.
    """
    with VersionedFolder(runs.sparkSession, archive_path).new_version() as path:
        _, documents = fetched_documents(runs, responses, path)
        payloads = documents.select("response_id", "item_no", "run_id", "payload")
        staging_fields = documents.select(
            "run_id", struct("id", "snippet", "statistics").alias("document")
        )
        run_concurrently(
            runs.sparkSession,
            lambda: write_archive(payloads, f"{path}/{DATA}"),
            lambda: staging_fields.write.parquet(f"{path}/{_FIELDS}"),
        )


def stage_archive(
    spark: SparkSession,
    archive_path: str,
    staging_path: str,
    keep_run_id: bool = False,
    allow_gaps: bool = False,
) -> DataFrame:
    """Stage the archived runs whose documents all have the required fields, and record the rest as invalid.

    The CSV is derived from the archive version, which keeps the two consistent. The files include `run_id` as the
    first column only if `keep_run_id` is set; the returned DataFrame always includes it.
    """
    archive = VersionedFolder(spark, archive_path)
    documents = archive.read(_FIELDS_SCHEMA, _FIELDS).select("run_id", "document.*")
    missing_fields_df = _archived_missing_fields(archive, documents)
    validation_results = missing_fields_df.limit(0) if allow_gaps else missing_fields_df
    with VersionedFolder(spark, staging_path).new_version() as path:
        invalid_runs = materialize_parquet(
            _runs_with_gaps(validation_results), f"{path}/{_INVALID_RUNS}"
        )
        flattened_df = empty_strings_to_null(
            documents.select("run_id", *staged_columns())
        )
        staged_df = lookup_join(
            flattened_df, invalid_runs.select("run_id"), ["run_id"], "left_anti"
        )
        write_staged_csv(
            staged_df if keep_run_id else staged_df.drop("run_id"), f"{path}/{DATA}"
        )
    return staged_df


def failed_runs(spark: SparkSession, archive_path: str, staging_path: str) -> DataFrame:
    """Return the runs the last extract did not stage, with `status` and `cause` (failed stage or missing fields)."""
    progress = VersionedFolder(spark, archive_path).read(_PROGRESS_SCHEMA, _PROGRESS)
    invalid_runs = VersionedFolder(spark, staging_path).read(
        _INVALID_SCHEMA, _INVALID_RUNS
    )
    unfetched_runs = progress.filter(col("stage").isNotNull()).select(
        "run_id", lit(UNFETCHED), "stage"
    )
    return unfetched_runs.union(
        invalid_runs.select("run_id", lit(INVALID), "missing_fields")
    ).toDF("run_id", "status", "cause")


def _archived_missing_fields(
    archive: VersionedFolder, documents: DataFrame
) -> DataFrame:
    """Read `run_id` and `gaps` from the response index, or validate the documents if an older archive has none."""
    if archive.live() and paths.exists(archive.spark, archive.latest(_RESPONSES)):
        return archive.read(_RESPONSES_SCHEMA, _RESPONSES)
    return documents.withColumn("gaps", missing_fields())


def _runs_with_gaps(checked: DataFrame) -> DataFrame:
    missing_fields_df = checked.select("run_id", explode("gaps").alias("field"))
    return missing_fields_df.groupBy("run_id").agg(
        array_join(sort_array(collect_set("field")), ",").alias("missing_fields")
    )
