"""Publish each channel's archive and staged CSV as plain files at stable paths for downstream tools.

Each channel's folder is `ROOT/channel_id=ID`. Each file is written by a single task that streams sorted lines.
"""

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    posexplode_outer,
    replace,
    struct,
    when,
)
from pyspark.sql.types import StructType

from videolake.functions.documents import is_complete, staged_columns
from videolake.operators.lookup import lookup_join
from videolake.plans.extract import fetched_documents
from videolake.plans.runs import latest_runs
from videolake.plans.transform import empty_strings_to_null
from videolake.schemas import STAGED_SCHEMA, STAGED_COLUMNS
from videolake.sources import bucket
from videolake.sources.responses import Responses
from videolake.storage.named_files import (
    ContentSplitter,
    get_file_task_count,
    read_named_files,
    write_named_files,
)
from videolake.storage.scratch import materialize

# Large files are read in chunks of about this size, so that no single row has to hold an entire file.
PIECE_BYTES = 1 << 20

_OPENING, _RECORD, _CLOSING = range(3)
_RECORD_SCHEMA = (
    f"channel_id string, file_name string, pos int, video_id string, {STAGED_SCHEMA}"
)


class FileNames(NamedTuple):
    """Names of the archive and staged files in each channel's folder."""

    archive: str = bucket.ARCHIVE_FILE
    staged: str = bucket.STAGED_FILE


def publish_runs(
    runs: DataFrame, responses: Responses, root: str, names: FileNames = FileNames()
) -> list[str]:
    """Write each channel's JSON array and then its CSV, and return a glob pattern for each file type.

    The array contains the full documents of the channel's latest fully fetched run. The CSV uses the latest run
    that also passes required-field validation. New files overwrite existing ones; other files are left unchanged.
    """
    progress, documents = fetched_documents(runs, responses)
    fetched_runs = runs.join(
        progress.filter(col("stage").isNull()), "run_id", "left_semi"
    )
    valid_runs = fetched_runs.join(
        documents.filter(~is_complete()).select("run_id").distinct(),
        "run_id",
        "left_anti",
    )

    channels, records = _filter_latest_runs(fetched_runs, documents)
    sort_key = struct("batch_no", "item_no")
    min_sort_keys = materialize(
        records.groupBy("channel_id").agg(F.min(sort_key).alias("first"))
    )
    json_line = concat(when(sort_key == col("first"), " ").otherwise(","), "payload")
    json_records = _with_literal_line(
        lookup_join(records, min_sort_keys, ["channel_id"]), _RECORD, json_line
    )
    _publish(
        root,
        names.archive,
        json_records,
        _with_literal_line(channels, _OPENING, "[").union(
            _with_literal_line(channels, _CLOSING, "]")
        ),
    )

    channels, records = _filter_latest_runs(valid_runs, documents)
    csv_line = concat_ws(",", *map(_escape_csv_field, staged_columns()))
    _publish(
        root,
        names.staged,
        _with_literal_line(records, _RECORD, csv_line),
        _with_literal_line(channels, _OPENING, ",".join(STAGED_COLUMNS)),
    )
    return [f"{root.rstrip('/')}/channel_id=*/{name}" for name in names]


def read_published(
    spark: SparkSession, root: str, names: FileNames = FileNames()
) -> DataFrame:
    """Read all published records, with `channel_id`, `file_name`, `pos` and, for JSON archives, `video_id`.

    A file with no records produces one row of nulls.
    """

    def read_chunks(name: str, file_type: str, splitter: ContentSplitter) -> DataFrame:
        chunk_metadata = struct(
            coalesce("channel_id", lit("")).alias("channel_id"), "earlier"
        )
        upload_columns = {
            "folder": chunk_metadata,
            "file_name": lit(file_type),
            **dict.fromkeys(bucket.UPLOAD_ORDER, lit(None)),
        }
        return read_named_files(spark, root, "channel_id", name, splitter).withColumns(
            upload_columns
        )

    channel_id = col("folder.channel_id")
    pos = (col("folder.earlier") + col("pos")).cast("int")
    json_chunks = bucket.parse_archive_files(
        read_chunks(
            names.archive, bucket.ARCHIVE_FILE, _json_array_splitter(PIECE_BYTES)
        )
    )
    documents = json_chunks.select("folder", posexplode_outer("documents")).select(
        "*", "col.*"
    )
    archived_df = documents.select(
        channel_id, lit(names.archive), pos, "id", *staged_columns()
    )
    csv_chunks = bucket.parse_staged_files(
        read_chunks(names.staged, bucket.STAGED_FILE, _csv_splitter(PIECE_BYTES))
    )
    records = csv_chunks.select(
        "folder", posexplode_outer("records").alias("pos", "record")
    )
    staged_df = bucket.parse_csv_records(records, STAGED_COLUMNS)
    combined_df = archived_df.union(
        staged_df.select(channel_id, lit(names.staged), pos, lit(None), *STAGED_COLUMNS)
    )
    return empty_strings_to_null(
        combined_df.toDF(*StructType.fromDDL(_RECORD_SCHEMA).names)
    )


def _filter_latest_runs(
    runs: DataFrame, documents: DataFrame
) -> tuple[DataFrame, DataFrame]:
    channels = materialize(latest_runs(runs).select("run_id", "channel_id"))
    return channels, lookup_join(documents, channels, ["run_id"], "inner")


def _with_literal_line(df: DataFrame, section: int, line: Column | str) -> DataFrame:
    return df.withColumns({"section": lit(section), "line": lit(line)})


def _escape_csv_field(value: Column) -> Column:
    quoted = concat(lit('"'), replace(value, lit('"'), lit('""')), lit('"'))
    return coalesce(when(value.rlike('[",\r\n]'), quoted), value, lit(""))


def _publish(
    root: str, name: str, records: DataFrame, header_footer: DataFrame
) -> None:
    lines = records.unionByName(header_footer, allowMissingColumns=True)
    partitioned_lines = lines.repartition(
        get_file_task_count(lines.sparkSession), "channel_id"
    )
    sorted_lines = partitioned_lines.sortWithinPartitions(
        "channel_id", "section", "batch_no", "item_no"
    )
    write_named_files(sorted_lines.select("channel_id", "line"), root, name)


def _json_array_splitter(chunk_bytes: int) -> ContentSplitter:
    """Build a splitter that yields smaller JSON arrays. Each element after the first must start a line with a comma."""

    def split_into_chunks(lines: Iterator[bytes]) -> Iterator[tuple[int, bytes]]:
        chunk = bytearray()
        record_offset = 0
        record_index = 0
        for line in lines:
            if line.startswith(b","):
                record_index += 1
                if len(chunk) >= chunk_bytes:
                    yield record_offset, bytes(chunk + b"]")
                    chunk = bytearray(b"[")
                    record_offset = record_index
                    line = line[1:]
            chunk += line
        yield record_offset, bytes(chunk)

    return split_into_chunks


def _csv_splitter(chunk_bytes: int) -> ContentSplitter:
    """Build a splitter that yields CSV chunks, each with the header. Quoted newlines do not end a record."""

    def split_into_chunks(lines: Iterator[bytes]) -> Iterator[tuple[int, bytes]]:
        header = next(lines, b"")
        chunk = bytearray(header)
        record_offset = 0
        record_count = 0
        quote_count = 0
        for line in lines:
            if quote_count % 2 == 0:
                if record_count and len(chunk) >= chunk_bytes:
                    yield record_offset, bytes(chunk)
                    chunk = bytearray(header)
                    record_offset = record_count
                record_count += 1
            chunk += line
            quote_count += line.count(b'"')
        yield record_offset, bytes(chunk)

    return split_into_chunks
