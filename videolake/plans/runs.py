"""Trigger new extract runs for a list of channels."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from videolake.functions.times import timestamp_ntz_literal
from videolake.operators.groups import estimate_group_skew
from videolake.operators.ordered import with_position
from videolake.operators.selection import latest_per_key
from videolake.sources.lake import read_table_or_empty, table_path
from videolake.storage.appends import append_parquet
from videolake.storage.scratch import materialize_parquet

RUN_ORDER = ("triggered_at", "run_id")


def latest_runs(runs: DataFrame) -> DataFrame:
    """Return the most recently triggered run for each channel."""
    return latest_per_key(runs, ["channel_id"], RUN_ORDER)


def trigger_runs(
    channels: DataFrame, data_dir: str, runs_path: str, triggered_at: datetime
) -> DataFrame:
    """Append one run per distinct `channel_id` to the lake, with IDs above the current maximum, and return them.

    The runs are first written to `runs_path`, which must not exist, so an accidental second trigger adds nothing.
    """
    existing_runs = read_table_or_empty(channels.sparkSession, data_dir, "extract_runs")
    first_id = (existing_runs.agg(F.max("run_id")).first()[0] or 0) + 1
    distinct_channels = channels.select(
        "channel_id",
        timestamp_ntz_literal(triggered_at.isoformat()).alias("triggered_at"),
    ).distinct()
    numbered = with_position(
        distinct_channels,
        estimate_group_skew(distinct_channels, "triggered_at"),
        ["channel_id"],
    )
    runs = materialize_parquet(
        numbered.withColumn("run_id", col("pos") + first_id).select(
            existing_runs.columns
        ),
        runs_path,
    )
    append_parquet(runs, table_path(data_dir, "extract_runs"))
    return runs
