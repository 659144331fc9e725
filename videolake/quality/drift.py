"""Detect distribution drift against the warehouse and quarantine extracts that exceed a threshold."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    length,
    lit,
    struct,
    try_divide,
    when,
)

from videolake.sources.warehouse import WarehouseTable
from videolake.storage.scratch import materialize
from videolake.storage.versions import DATA, VersionedFolder

MAX_DISTANCE = 0.25

_CATEGORICAL_COLUMNS = ("language", "yt_category", "publish_hour")
_COUNT_COLUMNS = ("view_count", "like_count", "comment_count")
_REPORT = "report"


def audited_load(
    table: WarehouseTable,
    df: DataFrame,
    quarantine_path: str,
    limit: float = MAX_DISTANCE,
) -> DataFrame:
    """Append a materialized, typed extract to the table unless any of its `column_distances` exceeds `limit`.

    On drift, leave the table unchanged and write the extract and report as a new version of `quarantine_path`.
    Return each column's `distance` and `passed` flag, plus the table's final row count as `table_rows`.
    """
    table.create_if_absent(df.schema)
    has_drift = col("distance") > limit
    report = materialize(
        column_distances(table.read(), df).withColumn(
            "passed", ~has_drift.eqNullSafe(True)
        )
    )
    if report.filter(has_drift).isEmpty():
        table.append(df)
    else:
        with VersionedFolder(table.spark, quarantine_path).new_version() as path:
            df.write.parquet(f"{path}/{DATA}")
            report.write.parquet(f"{path}/{_REPORT}")
    return report.withColumn("table_rows", lit(table.read().count()).cast("bigint"))


def column_distances(baseline: DataFrame, batch: DataFrame) -> DataFrame:
    """Compute the total variation distance between `baseline` and `batch` for each of the six monitored columns.

    Each language, category and hour is a bin. Counts are binned by their number of digits, with one bin for
    negative values. Nulls always get their own bin. The distance is null if either input is empty.
    """
    names = [*_CATEGORICAL_COLUMNS, *_COUNT_COLUMNS]
    baseline_count = baseline.count()
    batch_count = batch.count()
    combined = baseline.select(*names, lit(True).alias("is_stored")).union(
        batch.select(*names, lit(False))
    )
    bins = array(
        *(
            struct(lit(name).alias("name"), _bin(name).cast("string").alias("bin"))
            for name in names
        )
    )
    baseline_share = try_divide(count_if("is_stored"), lit(baseline_count))
    abs_diff = F.abs(
        baseline_share - try_divide(count_if(~col("is_stored")), lit(batch_count))
    )
    bin_diffs = (
        combined.select("is_stored", inline(bins))
        .groupBy("name", "bin")
        .agg(abs_diff.alias("gap"))
    )
    distances = bin_diffs.agg(
        *(
            (F.sum(when(col("name") == name, col("gap"))) / 2).alias(name)
            for name in names
        )
    )
    return distances.unpivot([], names, "column_name", "distance")


def _bin(name: str) -> Column:
    value = col(name)
    return (
        value
        if name in _CATEGORICAL_COLUMNS
        else when(value < 0, 0).otherwise(length(value.cast("string")))
    )
