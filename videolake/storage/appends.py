"""Append safely to a directory that may contain uncommitted output from a crashed application."""

import secrets
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from videolake.session import session_settings


def isolated_commit(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which a write commits only its own files.

    All writes share Hadoop's default attempt id, so a plain append would also commit completed task output
    from an application that crashed while writing to the same directory.
    """
    return session_settings(
        spark, {"mapreduce.job.application.attempt.id": str(secrets.randbits(31))}
    )


def append_parquet(df: DataFrame, path: str, *partition_by: str) -> None:
    """Append `df` to a Parquet directory, creating it if it does not exist."""
    with isolated_commit(df.sparkSession):
        df.write.parquet(path, mode="append", partitionBy=list(partition_by) or None)
