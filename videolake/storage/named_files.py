"""Read and write large numbers of text files with fixed names, each at `ROOT/KEY=VALUE/NAME`.

Spark's writer generates its own file names and its reader lists every file on the driver, so one process ends up making
several calls per file. This module makes those calls in the tasks, using Arrow file systems. It falls back to Spark's
writer and reader only when Arrow cannot open the root.
"""

import logging
import re
import struct
import sys
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from io import BufferedReader
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote, unquote
from uuid import uuid4
from zlib import crc32

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, url_decode

from videolake.storage import paths

# Pickle this module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Splits a file's lines into independently parseable chunks, as (record offset, content) pairs.
ContentSplitter = Callable[[Iterator[bytes]], Iterable[tuple[int, bytes]]]

_RENAME_THREADS = 16
_BUFFER_BYTES = 1 << 16
_BATCH_BYTES = 1 << 22
_BYTES_PER_CHECKSUM = 512

# Hive-style encoding of partition values in directory names.
_ESCAPE_PATTERN = r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]"""
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_log = logging.getLogger(__name__)


def write_named_files(lines: DataFrame, root: str, name: str) -> None:
    """Write one file per key from (key, line) rows. Each key's rows must be contiguous within a single partition.

    Files are staged and renamed once complete, replacing any existing file. A retried task rewrites its files.
    """
    spark, (key, line_col) = lines.sparkSession, lines.columns
    staging_dir = paths.qualify_path(
        spark, paths.get_process_temp_dir(spark, f"{root}/_incoming")
    )
    if not _tasks_reach(spark, staging_dir):
        _log.warning(
            "Arrow cannot open %s, so its files are renamed centrally, which is slow for very many.",
            root,
        )
        _write_and_rename(lines, f"{staging_dir}/{uuid4().hex}", root, name)
        return
    location = paths.qualify_path(spark, root)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (file_system, base_path), staging_path = (
            _open(location),
            f"{_open(staging_dir)[1]}/{uuid4().hex}",
        )
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for value, group in groupby(rows, itemgetter(0)):
            with file_system.open_output_stream(
                staging_path, compression=None, buffer_size=_BUFFER_BYTES
            ) as stream:
                stream.writelines(data for _, data in group)
            _commit_file(
                file_system,
                staging_path,
                f"{base_path}/{key}={_escape_partition_value(value)}",
                name,
            )
        yield from ()

    lines.select(key, concat(line_col, lit("\n")).cast("binary")).mapInArrow(
        write_files, f"{key} string"
    ).collect()


def read_named_files(
    spark: SparkSession, root: str, key: str, name: str, cut: ContentSplitter
) -> DataFrame:
    """Read files named `name` into `key`, `earlier` (record offset) and `content`, either whole or split by `cut`."""
    schema = f"{key} string, earlier bigint, content binary"
    location = paths.qualify_path(spark, root)

    def list_folders(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = _open(location)
        folders = [
            entry.base_name
            for entry in file_system.get_file_info(FileSelector(base_path))
            if not entry.is_file
        ]
        yield pa.record_batch({"folder": pa.array(folders, pa.string())})

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (file_system, base_path), chunks, buffered_bytes = _open(location), [], 0
        arrow_schema = pa.schema(
            {key: pa.string(), "earlier": pa.int64(), "content": pa.binary()}
        )
        for folder in (
            folder for batch in batches for folder in batch["folder"].to_pylist()
        ):
            if not file_system.get_file_info(
                path := f"{base_path}/{folder}/{name}"
            ).is_file:
                continue
            with BufferedReader(
                file_system.open_input_stream(path, compression=None), _BUFFER_BYTES
            ) as stream:
                for record_offset, content in cut(stream):
                    chunks.append(
                        (
                            _unescape_partition_value(folder.partition("=")[2]),
                            record_offset,
                            content,
                        )
                    )
                    if (
                        buffered_bytes := buffered_bytes + len(content)
                    ) >= _BATCH_BYTES:
                        yield pa.record_batch(list(zip(*chunks)), schema=arrow_schema)
                        chunks, buffered_bytes = [], 0
        if chunks:
            yield pa.record_batch(list(zip(*chunks)), schema=arrow_schema)

    if _tasks_reach(spark, location):
        folders_df = spark.range(1, numPartitions=1).mapInArrow(
            list_folders, "folder string"
        )
        repartitioned_df = folders_df.filter(
            col("folder").startswith(f"{key}=")
        ).repartition(get_file_task_count(spark), "folder")
        contents_df = repartitioned_df.mapInArrow(read_files, schema)
    elif paths.matching(spark, f"{root}/{key}=*"):
        text_df = spark.read.schema(f"value string, {key} string").text(
            root, wholetext=True
        )
        matched_df = text_df.filter(url_decode("_metadata.file_name") == name)
        contents_df = matched_df.select(
            key, lit(0).alias("earlier"), col("value").alias("content")
        )
    else:
        contents_df = spark.createDataFrame([], schema)
    return contents_df.withColumn("content", col("content").cast("string"))


def get_file_task_count(spark: SparkSession) -> int:
    """Return an explicit partition count so Spark does not coalesce tasks by size, which ignores small-file overhead."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _tasks_reach(spark: SparkSession, folder: str) -> bool:
    def check_access(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            file_system, path = _open(folder)
            is_accessible = file_system.get_file_info(path).type == FileType.Directory
        except (OSError, pa.ArrowException):
            is_accessible = False
        yield pa.record_batch({"seen": [is_accessible]})

    return (
        spark.range(1, numPartitions=1)
        .mapInArrow(check_access, "seen boolean")
        .collect()[0]
        .seen
    )


def _open(location: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path. Arrow expects a URI, so the literal qualified path is percent-encoded."""
    scheme, authority, path = re.fullmatch(
        r"([^:]+):(?://([^/]*))?(.*)", location, re.DOTALL
    ).groups("")
    return FileSystem.from_uri(f"{scheme}://{authority}{quote(path)}")


def _commit_file(
    file_system: FileSystem, staging_path: str, folder: str, name: str
) -> None:
    file_system.create_dir(folder)
    # Regenerate any .crc file Hadoop left for the previous version, or the new file would fail checksum verification.
    if file_system.get_file_info(crc_path := f"{folder}/.{name}.crc").is_file:
        with file_system.open_input_stream(
            staging_path, None, _BUFFER_BYTES
        ) as data_stream:
            with file_system.open_output_stream(
                f"{staging_path}.crc", None, _BUFFER_BYTES
            ) as crc_stream:
                crc_stream.write(struct.pack(">4sI", b"crc", _BYTES_PER_CHECKSUM))
                while chunk := data_stream.read(_BYTES_PER_CHECKSUM):
                    crc_stream.write(struct.pack(">I", crc32(chunk)))
        file_system.move(f"{staging_path}.crc", crc_path)
    file_system.move(staging_path, f"{folder}/{name}")


def _write_and_rename(lines: DataFrame, staging_dir: str, root: str, name: str) -> None:
    spark, key = lines.sparkSession, lines.columns[0]
    lines.write.partitionBy(key).option("maxRecordsPerFile", 0).text(staging_dir)

    def rename(part_file: str) -> None:
        paths.publish(spark, part_file, f"{root}/{part_file.split('/')[-2]}/{name}")

    with ThreadPoolExecutor(_RENAME_THREADS) as pool:
        list(
            pool.map(
                rename,
                paths.matching(
                    spark, f"{paths.without_wildcards(staging_dir)}/{key}=*/part-*"
                ),
            )
        )


def _escape_partition_value(value: str | None) -> str:
    return (
        re.sub(_ESCAPE_PATTERN, lambda match: f"%{ord(match[0]):02X}", value)
        if value
        else _HIVE_DEFAULT_PARTITION
    )


def _unescape_partition_value(text: str) -> str | None:
    return None if text == _HIVE_DEFAULT_PARTITION else unquote(text)
