"""Upsert and compaction to keep one row per video in a table where plain appends would create duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, struct

from videolake.operators.lookup import lookup_join
from videolake.sources.warehouse import (
    DEDUP_ORDER,
    METADATA_DIR,
    VIDEO_KEY,
    WarehouseTable,
    deduplicate_videos,
)
from videolake.storage.scratch import materialize


def merge_extract(
    table: WarehouseTable, extract: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Upsert a typed extract into the table, replacing all existing rows of each matched video.

    Returns the merged table with each row's `action`: `updated`, `inserted` or `kept`. Existing rows are not
    shuffled if the extract is small enough to broadcast. Pass `existing` to seed a new table.
    """
    existing = table.read() if existing is None else existing
    incoming = materialize(deduplicate_videos(extract))
    incoming_keys = incoming.select(*VIDEO_KEY)
    matched_keys = lookup_join(
        existing.select(*VIDEO_KEY), incoming_keys, VIDEO_KEY, "left_semi"
    ).distinct()
    upserts = lookup_join(
        incoming,
        materialize(matched_keys.withColumn("action", lit("updated"))),
        VIDEO_KEY,
    )
    unchanged = lookup_join(existing, incoming_keys, VIDEO_KEY, "left_anti").withColumn(
        "action", lit("kept")
    )
    merged = unchanged.unionByName(
        upserts.fillna({"action": "inserted"}), allowMissingColumns=True
    )
    return _rewrite(
        table, merged.select(*existing.columns, struct("action").alias(METADATA_DIR))
    )


def compact(table: WarehouseTable, existing: DataFrame | None = None) -> DataFrame:
    """Deduplicate the table, keeping the latest row for each video.

    Returns the compacted table with each video's original row count (`copies`) and distinct row count (`versions`).
    Pass `existing` to seed a new table.
    """
    existing = table.read() if existing is None else existing
    other_columns = existing.drop(*VIDEO_KEY, *DEDUP_ORDER).columns
    latest = F.max(struct(*DEDUP_ORDER, *other_columns)).alias("freshest")
    dedup_stats = struct(
        F.sum("count").alias("copies"), count("*").alias("versions")
    ).alias(METADATA_DIR)
    videos = (
        existing.groupBy(existing.columns)
        .count()
        .groupBy(*VIDEO_KEY)
        .agg(latest, dedup_stats)
    )
    return _rewrite(
        table, videos.select("*", "freshest.*").select(*existing.columns, METADATA_DIR)
    )


def _rewrite(table: WarehouseTable, df: DataFrame) -> DataFrame:
    return table.replace(df).select("*", f"{METADATA_DIR}.*").drop(METADATA_DIR)
