"""File system operations that the DataFrame API lacks, for any file system Spark can access."""

import re
from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession

_PROCESS_TEMP_DIR_NAME = f"videolake-{uuid4().hex}"


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists at `path`."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def without_wildcards(path: str) -> str:
    """Escape glob characters in `path`, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [
        path.rpartition("/")[2]
        for path in _sorted_paths(spark, file_system.listStatus(hadoop_path))
    ]


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return _sorted_paths(spark, file_system.globStatus(hadoop_path))


def read_first_bytes(spark: SparkSession, path: str, count: int) -> bytes:
    """Read the first `count` bytes of a file, decompressing it if its extension indicates a codec."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    codec = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        file_system.getConf()
    ).getCodec(hadoop_path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(
            (codec.createInputStream(stream) if codec else stream).readNBytes(count)
        )


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it exists."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    file_system.create(hadoop_path, False).close()


def publish(spark: SparkSession, written: str, target: str) -> None:
    """Move a file or directory staged by this run to its final path. A file overwrites any previous version."""
    (file_system, source), (_, destination) = _get_filesystem_and_path(
        spark, written
    ), _get_filesystem_and_path(spark, target)
    file_system.mkdirs(destination.getParent())
    if not file_system.rename(source, destination):
        # Some file systems only overwrite on rename with an explicit option, which requires the FileContext API.
        hadoop = spark._jvm.org.apache.hadoop.fs
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(
            file_system.getUri(), file_system.getConf()
        )
        context.rename(source, destination, options)


def get_process_temp_dir(spark: SparkSession, parent: str) -> str:
    """Return this process's temp directory under `parent`, created on first use and deleted on exit."""
    temp_dir = f"{parent.rstrip('/')}/{_PROCESS_TEMP_DIR_NAME}"
    file_system, hadoop_path = _get_filesystem_and_path(spark, temp_dir)
    if not file_system.exists(hadoop_path):
        file_system.mkdirs(hadoop_path)
        file_system.deleteOnExit(hadoop_path)
    return temp_dir


def _sorted_paths(spark: SparkSession, entries) -> list[str]:
    # Fetch the listing from the JVM as one string, e.g. `{hdfs:/a,hdfs:/b}`, to avoid several Py4J calls per entry.
    apache = spark._jvm.org.apache
    listing = apache.commons.lang3.ArrayUtils.toString(
        apache.hadoop.fs.FileUtil.stat2Paths(entries)
    )[1:-1]
    return sorted(re.split(r",(?=[\w+.-]+:/)", listing)) if listing else []


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
