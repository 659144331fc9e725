"""Archive and stage previously ingested documents, independently of extract runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from videolake import schemas
from videolake.functions.documents import (
    document_json,
    is_complete,
    missing_fields,
    staged_columns,
)
from videolake.operators.selection import deduplicate_by_id
from videolake.sources.archive import write_archive
from videolake.sources.files import write_staged_csv
from videolake.sources.responses import ParsedDetails
from videolake.storage.scratch import materialize
from videolake.storage.versions import DATA, VersionedFolder

_QUARANTINE = "set_aside"
_QUARANTINE_SCHEMA = (
    f"snapshot_id bigint, missing_fields array<string>, {schemas.STAGED_SCHEMA}"
)


class MissingFieldsError(ValueError):
    """Raised when a document is missing a field required for staging."""


def archive_responses(video_responses: DataFrame, archive_path: str) -> None:
    """Archive the documents returned for all detail requests, replacing any existing archive."""
    details = ParsedDetails(video_responses, schemas.VIDEO_ID_ITEM_SCHEMA)
    documents = details.documents(materialize(details.answers().select("call_no")))
    with VersionedFolder(
        video_responses.sparkSession, archive_path
    ).new_version() as path:
        write_archive(
            documents.select("response_id", "item_no", "run_id", "payload"),
            f"{path}/{DATA}",
        )


def archive_snapshots(snapshots: DataFrame, archive_path: str) -> None:
    """Deduplicate snapshots and archive them as JSON documents, replacing any existing archive."""
    payload = document_json(col("video_id")).alias("payload")
    documents = deduplicate_by_id(snapshots, "snapshot_id").select(
        "snapshot_id", payload
    )
    with VersionedFolder(snapshots.sparkSession, archive_path).new_version() as path:
        write_archive(documents, f"{path}/{DATA}")


def stage_snapshots(
    snapshots: DataFrame, staging_path: str, strict: bool = False
) -> None:
    """Stage snapshots as CSV, replacing existing output. Snapshots missing a required field are quarantined.

    With `strict`, any incomplete snapshot raises `MissingFieldsError` and nothing is written.
    """
    incomplete = snapshots.filter(~is_complete())
    quarantined = incomplete.select(
        "snapshot_id", missing_fields().alias("missing_fields"), *staged_columns()
    )
    if strict and (invalid_row := quarantined.first()):
        raise MissingFieldsError(
            f"Snapshot {invalid_row.snapshot_id} lacks {', '.join(invalid_row.missing_fields)}."
        )
    with VersionedFolder(snapshots.sparkSession, staging_path).new_version() as path:
        quarantined.write.parquet(f"{path}/{_QUARANTINE}")
        write_staged_csv(
            snapshots.filter(is_complete()).select(staged_columns()), f"{path}/{DATA}"
        )


def read_quarantined_snapshots(spark: SparkSession, staging_path: str) -> DataFrame:
    """Read the snapshots quarantined by the latest staging run, with their missing fields."""
    return VersionedFolder(spark, staging_path).read(_QUARANTINE_SCHEMA, _QUARANTINE)
