"""Tables built from files uploaded to the raw bucket. Each is committed together with a report of rejected inputs."""

from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from videolake import schemas
from videolake.functions.documents import metric_columns
from videolake.functions.times import service_time
from videolake.operators.lookup import lookup_join
from videolake.operators.selection import latest_per_key
from videolake.plans.transform import deduplicate_categories
from videolake.sources import bucket
from videolake.storage.paths import without_wildcards
from videolake.storage.scratch import materialize, materialize_parquet
from videolake.storage.versions import DATA, VersionedFolder

REJECTED, LEDGER = "rejected", "ledger"

# Maximum number of paths passed to a single read.
FILES_PER_BATCH = 100_000

STAGED_ROW_SCHEMA = f"folder string, file_id bigint, {schemas.STAGED_SCHEMA}"
LEDGER_SCHEMA = (
    "file_id bigint, folder string, uploaded_at timestamp_ntz, outcome string"
)


def import_staged_files(
    files: DataFrame, output_path: str
) -> tuple[DataFrame, DataFrame]:
    """Write the records from every version of every staged CSV file. Returns the records and the rejected files."""
    parsed_files = bucket.parse_staged_files(files)
    records = bucket.csv_rows(parsed_files, schemas.STAGED_COLUMNS).select(
        "file_id", *schemas.STAGED_COLUMNS
    )
    return _store(records, bucket.get_rejected_files(parsed_files), output_path)


def backfill_from_archives(
    files: DataFrame, output_path: str
) -> tuple[DataFrame, DataFrame]:
    """Write typed video records from each folder's latest valid archive. Returns the records and the corrupt files."""
    parsed_files = materialize(bucket.parse_archive_files(files))
    latest_archives = lookup_join(
        parsed_files, _latest_accepted_files(parsed_files), ["file_id"], "left_semi"
    )
    videos = bucket.explode_archive_documents(latest_archives).select(
        "file_id",
        "item_no",
        col("id").alias("video_id"),
        col("snippet.channelId").alias("channel_id"),
        "snippet.title",
        col("snippet.categoryId").alias("category_id"),
        service_time(col("snippet.publishedAt")).alias("published_at"),
        *metric_columns(),
    )
    return _store(videos, bucket.get_rejected_files(parsed_files), output_path)


def merge_category_files(
    files: DataFrame, categories: DataFrame, output_path: str
) -> tuple[DataFrame, DataFrame]:
    """Upsert the latest uploaded record for each id into the categories and write the result.

    Returns the merged categories, with each id's `action`, and the rejected files and records.
    """
    parsed_files = bucket.parse_category_files(files)
    records = bucket.csv_rows(parsed_files, schemas.CATEGORY_COLUMNS)
    reject_reason = when(col("id").isNull(), "missing_id").when(
        col("title").isNull(), "missing_title"
    )
    invalid = records.filter(reject_reason.isNotNull()).withColumn(
        "outcome", reject_reason
    )
    updates = latest_per_key(
        records.filter(reject_reason.isNull()),
        ["id"],
        [*bucket.UPLOAD_ORDER, "record_no"],
    )

    old_title = col("old_title")
    new_title = col("title")
    action = (
        when(old_title.isNull(), "inserted")
        .when(new_title != old_title, "updated")
        .otherwise("unchanged")
    )
    merged = (
        deduplicate_categories(categories)
        .toDF("id", "old_title")
        .join(updates, "id", "full")
    )
    merged = merged.select(
        "id", coalesce(new_title, old_title).alias("title"), action.alias("action")
    )
    return _store(
        merged,
        bucket.get_rejected_files(parsed_files).unionByName(
            invalid, allowMissingColumns=True
        ),
        output_path,
    )


class StagedFileTable:
    """Incrementally loaded table of the records in each folder's latest accepted CSV file.

    Each batch commits its ledger entries and rows as one version, keeping the two consistent. Only new rows
    are written; rows from superseded files are filtered out on read and removed at the next compaction.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.folder = VersionedFolder(spark, path)

    def ledger(self) -> DataFrame:
        """Return every processed file with its outcome."""
        return self.folder.read(LEDGER_SCHEMA, LEDGER)

    def read(self) -> DataFrame:
        """Return the current rows, excluding those from superseded files."""
        return self._current(self.folder.read(STAGED_ROW_SCHEMA), self.ledger())

    def load_bucket(self, location: str) -> int:
        """Process the staged files under `location` that are not in the ledger, and return the file count.

        New files are identified from the bucket listing, so no other files are opened.
        """
        spark = self.folder.spark
        new_files = materialize(
            self._unseen(bucket.list_bucket(spark, location)).select("path")
        )
        batches = batched(
            (without_wildcards(file.path) for file in new_files.toLocalIterator()),
            FILES_PER_BATCH,
        )
        return sum(self.load(bucket.read_bucket(spark, *batch)) for batch in batches)

    def load(self, files: DataFrame) -> int:
        """Process the staged files in an uploads table that are not in the ledger, and return the file count."""
        new_ids = materialize(self._unseen(files).select("file_id"))
        file_count, min_id, max_id = new_ids.agg(
            count("*"), F.min("file_id"), F.max("file_id")
        ).first()
        if not file_count:
            return 0
        # File ids are assigned in arrival order, so the range filter lets the scan skip other uploads' content.
        new_files = lookup_join(
            files.filter(col("file_id").between(min_id, max_id)),
            new_ids,
            ["file_id"],
            "left_semi",
        )
        parsed_files = materialize(bucket.parse_staged_files(new_files))
        ledger_entries = bucket.get_file_outcomes(parsed_files)
        records = bucket.csv_rows(parsed_files, schemas.STAGED_COLUMNS).select(
            "folder", "file_id", *schemas.STAGED_COLUMNS
        )
        should_compact = self.folder.needs_compaction()
        if should_compact:
            ledger_entries = self.ledger().unionByName(ledger_entries)
            records = self._current(
                self.folder.read(STAGED_ROW_SCHEMA).unionByName(records), ledger_entries
            )
        with self.folder.new_version(should_compact) as path:
            ledger_entries.write.parquet(f"{path}/{LEDGER}")
            records.write.parquet(f"{path}/{DATA}")
        return file_count

    def _unseen(self, files: DataFrame) -> DataFrame:
        processed_ids = self.ledger().select("file_id")
        return lookup_join(
            bucket.filter_by_file_name(files, bucket.STAGED_FILE),
            processed_ids,
            ["file_id"],
            "left_anti",
        )

    @staticmethod
    def _current(records: DataFrame, ledger: DataFrame) -> DataFrame:
        return lookup_join(
            records, _latest_accepted_files(ledger), ["file_id"], "left_semi"
        )


def _latest_accepted_files(outcomes: DataFrame) -> DataFrame:
    return latest_per_key(
        outcomes.filter(bucket.is_accepted()), ["folder"], bucket.UPLOAD_ORDER
    ).select("file_id")


def _store(
    records: DataFrame, rejected: DataFrame, output_path: str
) -> tuple[DataFrame, DataFrame]:
    with VersionedFolder(records.sparkSession, output_path).new_version() as path:
        return materialize_parquet(records, f"{path}/{DATA}"), materialize_parquet(
            rejected, f"{path}/{REJECTED}"
        )
