"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from videolake.session import is_local
from videolake.storage import paths


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage. Its contents are deleted when the application exits."""
    return f"{paths.get_process_temp_dir(spark, get_shared_dir(spark))}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to scratch storage and read them back, so they are computed only once.

    Like a checkpoint, this truncates the lineage. It also enables column pruning and gives the planner the
    actual size, whereas a checkpoint keeps an estimate that grows with every join in a loop.
    """
    return materialize_parquet(rows, new_scratch_path(rows.sparkSession, "table"))


def materialize_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` as Parquet to a new directory and read them back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without that setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="videolake-"))
    return sc.getCheckpointDir()
