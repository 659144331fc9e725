"""Per-task limits and DataFrame size estimates. The limits affect execution plans, never results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, zeroifnull
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

MAX_GROUP_ROWS_SETTING = "spark.videolake.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 500_000

MAX_BROADCAST_BYTES_SETTING = "spark.videolake.maxBroadcastBytes"
DEFAULT_MAX_BROADCAST_BYTES = 32 * 1024 * 1024

_FIELD_BYTES = 16

# Inputs up to this size are measured in a single task to avoid a shuffle. File size alone is not reliable:
# millions of identical rows compress to a few kilobytes.
_SMALL_FILES_BYTES = 8 * 1024 * 1024

# Default Parquet row group size. A row group cannot be split across tasks.
_ROW_GROUP_BYTES = 128 * 1024 * 1024


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per group that a single task may process."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))


def fits_one_task(df: DataFrame) -> bool:
    """Return whether the input files are small and the total row count is within the per-group limit."""
    return _input_bytes(df) <= _SMALL_FILES_BYTES and df.coalesce(
        1
    ).count() <= max_group_rows(df.sparkSession)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the measured, uncompressed size of `df` is within the session's broadcast threshold."""
    threshold = int(
        df.sparkSession.conf.get(
            MAX_BROADCAST_BYTES_SETTING, str(DEFAULT_MAX_BROADCAST_BYTES)
        )
    )
    row_bytes = sum((_field_bytes(field) for field in df.schema), lit(0))
    input_df = df.coalesce(1) if _input_bytes(df) <= _SMALL_FILES_BYTES else df
    return (input_df.agg(F.sum(row_bytes)).first()[0] or 0) <= threshold


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition across all cores only if a single task might read the whole input. Use before an expensive step."""
    if _input_bytes(df) > _ROW_GROUP_BYTES:
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def _input_bytes(df: DataFrame) -> int:
    """Return the input size from plan statistics, without running a job. Sources of unknown size report a huge value."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(sources.apply(i).stats().sizeInBytes() for i in range(sources.size()))


def _field_bytes(field: StructField) -> Column:
    if isinstance(
        field.dataType, (StringType, BinaryType, ArrayType, MapType, StructType)
    ):
        return zeroifnull(octet_length(col(field.name).cast("string"))) + _FIELD_BYTES
    return lit(_FIELD_BYTES)
