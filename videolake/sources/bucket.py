"""Read and parse raw bucket uploads, represented as one row per file version with its full `content`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    lit,
    posexplode,
    regexp_replace,
    size,
    timestamp_add,
    unix_micros,
    when,
    xxhash64,
)

from videolake import schemas
from videolake.functions.binding import compute_once
from videolake.functions.csv_text import csv_fields, split_csv_records, strip_bom
from videolake.functions.json_text import parse_json_array
from videolake.functions.text import empty_to_null
from videolake.functions.times import timestamp_ntz_literal

STAGED_FILE = "videos.csv"
ARCHIVE_FILE = "videos.json"
CATEGORY_FILE = "categories.csv"

FILE_METADATA_COLUMNS = ("file_id", "folder", "uploaded_at")
UPLOAD_ORDER = ("uploaded_at", "file_id")

ACCEPTED = "accepted"
WRONG_HEADER = "wrong_header"
DAMAGED = "damaged"


def read_bucket(spark: SparkSession, *locations: str) -> DataFrame:
    """Recursively read the current files at `locations` into the `bucket_files` schema.

    `folder` is the full path of the parent directory. A re-uploaded file gets a new `file_id`.
    """
    files = spark.read.text(list(locations), wholetext=True, recursiveFileLookup=True)
    return files.select(*_file_metadata_columns(), col("value").alias("content"))


def list_bucket(spark: SparkSession, location: str) -> DataFrame:
    """Recursively list the metadata and `path` of each file at `location` without reading its content."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(location)
    )
    return files.select(*_file_metadata_columns(), "path")


def filter_by_file_name(bucket: DataFrame, file_name: str) -> DataFrame:
    """Return all versions of the files named `file_name`, across all folders."""
    return bucket.filter(col("file_name") == file_name)


def is_accepted() -> Column:
    """Return a predicate for parsed files that passed validation."""
    return col("outcome") == ACCEPTED


def parse_staged_files(bucket: DataFrame) -> DataFrame:
    """Return each staged CSV file with its validation `outcome` and, if accepted, its raw `records`."""
    return _parse_csv_files(
        filter_by_file_name(bucket, STAGED_FILE), col("content"), schemas.STAGED_COLUMNS
    )


def parse_category_files(bucket: DataFrame) -> DataFrame:
    """Return each category CSV file with its validation `outcome` and, if accepted, its raw `records`."""
    content = strip_bom(col("content"))
    return _parse_csv_files(
        filter_by_file_name(bucket, CATEGORY_FILE), content, schemas.CATEGORY_COLUMNS
    )


def parse_archive_files(bucket: DataFrame) -> DataFrame:
    """Return each JSON archive with its validation `outcome` and, if it is a valid array, its parsed `documents`."""
    documents = compute_once(
        parse_json_array(col("content"), schemas.VIDEO_ITEM_SCHEMA)
    )
    parsed = filter_by_file_name(bucket, ARCHIVE_FILE).select(
        *FILE_METADATA_COLUMNS, documents.alias("documents")
    )
    return parsed.withColumn(
        "outcome", when(col("documents").isNull(), DAMAGED).otherwise(ACCEPTED)
    )


def get_file_outcomes(parsed_files: DataFrame) -> DataFrame:
    """Return the metadata and validation `outcome` of each parsed file."""
    return parsed_files.select(*FILE_METADATA_COLUMNS, "outcome")


def get_rejected_files(parsed_files: DataFrame) -> DataFrame:
    """Return the files that failed validation and therefore produce no rows."""
    return get_file_outcomes(parsed_files).filter(~is_accepted())


def csv_rows(parsed_files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Explode CSV files into one row per record. Empty and missing fields become null; extra fields are dropped."""
    records = parsed_files.select(
        *FILE_METADATA_COLUMNS, posexplode("records").alias("record_no", "record")
    )
    return parse_csv_records(records, columns)


def parse_csv_records(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse each CSV `record` into `columns` and drop the raw text."""
    values = {
        name: empty_to_null(get("fields", index)) for index, name in enumerate(columns)
    }
    return (
        records.withColumn("fields", csv_fields(col("record")))
        .withColumns(values)
        .drop("record", "fields")
    )


def explode_archive_documents(parsed_files: DataFrame) -> DataFrame:
    """Explode parsed archives into one row per document, with `item_no`, `id`, `snippet` and `statistics`."""
    documents = parsed_files.select(
        *FILE_METADATA_COLUMNS, posexplode("documents").alias("item_no", "document")
    )
    return documents.select(*FILE_METADATA_COLUMNS, "item_no", "document.*")


def _file_metadata_columns() -> list[Column]:
    path = col("_metadata.file_path")
    mtime_micros = unix_micros("_metadata.file_modification_time")
    return [
        xxhash64(path, mtime_micros).alias("file_id"),
        regexp_replace(path, "/[^/]*$", "").alias("folder"),
        col("_metadata.file_name"),
        timestamp_add(
            "microsecond", mtime_micros, timestamp_ntz_literal("1970-01-01")
        ).alias("uploaded_at"),
    ]


def _parse_csv_files(
    files: DataFrame, content: Column, header: Sequence[str]
) -> DataFrame:
    """Split CSV files into records. A header mismatch rejects the file; a blank file is accepted with no records."""
    parsed = files.select(
        *FILE_METADATA_COLUMNS, compute_once(split_csv_records(content)).alias("lines")
    )
    is_valid = (size("lines") == 0) | (csv_fields(get("lines", 0)) == lit(list(header)))
    return parsed.select(
        *FILE_METADATA_COLUMNS,
        when(is_valid, ACCEPTED).otherwise(WRONG_HEADER).alias("outcome"),
        when(is_valid, F.slice("lines", 2, size("lines"))).alias("records"),
    )
