"""Reports on how publish time affects views."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    desc,
    exp,
    inline,
    lit,
    log1p,
    rank,
    struct,
    weekday,
    when,
)

from videolake.operators.aggregates import aggregate_with_median
from videolake.operators.groups import estimate_group_skew
from videolake.sources.snapshots import latest_videos
from videolake.sources.warehouse import deduplicate_videos
from videolake.storage.scratch import materialize

HOURS = 24


def slot_performance(warehouse: DataFrame) -> DataFrame:
    """Return the video count, mean and exact median views per weekday (Monday is 1) and hour, ranked by median."""
    videos = warehouse.withColumn("weekday", weekday("publish_date") + 1).dropna(
        subset=["weekday", "publish_hour"]
    )
    slot_stats = aggregate_with_median(
        deduplicate_videos(videos)
        .select("weekday", "publish_hour", "view_count")
        .dropna(),
        estimate_group_skew(videos, "weekday", "publish_hour"),
        col("view_count"),
        "median_views",
        F.count("*").alias("videos"),
        avg("view_count").alias("mean_views"),
    )
    # A week has only 168 slots, so an unpartitioned window is safe.
    return slot_stats.withColumn(
        "slot_rank", rank().over(Window.orderBy(desc("median_views")))
    )


def hour_effects(snapshots: DataFrame, iterations: int = 10) -> DataFrame:
    """Estimate the multiplicative effect of each publish hour on views, controlling for channel fixed effects.

    Channel and hour effects on log views are fitted by alternating means. Substituting the channel update
    into the hour update gives `effects = within + overlap @ effects`. Spark aggregates the videos into this
    system of 24 equations in one pass, and the iterations run on the driver.
    """
    equations = materialize(
        _build_hour_equations(
            latest_videos(snapshots).dropna(subset=["views", "published_at"])
        )
    )
    within = np.zeros(HOURS)
    overlap = np.zeros((HOURS, HOURS))
    for row in equations.collect():
        within[row.publish_hour], overlap[row.publish_hour] = row.within, row.overlap
    effects = np.zeros(HOURS)
    for _ in range(iterations):
        effects = within + overlap @ effects
    hour_effect = lit(effects.tolist())[col("publish_hour")]
    return equations.select(
        "publish_hour", "videos", exp(hour_effect).alias("view_factor")
    )


def _build_hour_equations(videos: DataFrame) -> DataFrame:
    """Build one equation per publish hour by averaging over that hour's videos.

    `within` is the mean deviation of a video's log views from its channel's mean. `overlap` holds, for each of
    the 24 hours, the mean share of the channel's uploads published in that hour.
    """
    channel_hour_stats = videos.groupBy(
        "channel_id", F.hour("published_at").alias("publish_hour")
    ).agg(F.count("*").alias("videos"), F.sum(log1p("views")).alias("log_views"))
    count = col("videos")
    shares = [
        F.sum(when(col("publish_hour") == hour, count).otherwise(0)) / F.sum(count)
        for hour in range(HOURS)
    ]
    channel_stats = channel_hour_stats.groupBy("channel_id").agg(
        collect_list(struct("publish_hour", "videos", "log_views")).alias("hours"),
        (F.sum("log_views") / F.sum(count)).alias("channel_mean"),
        array(*shares).alias("shares"),
    )
    return (
        channel_stats.select("channel_mean", "shares", inline("hours"))
        .groupBy("publish_hour")
        .agg(
            F.sum(count).alias("videos"),
            (
                F.sum(col("log_views") - count * col("channel_mean")) / F.sum(count)
            ).alias("within"),
            array(
                *(
                    F.sum(count * col("shares")[hour]) / F.sum(count)
                    for hour in range(HOURS)
                )
            ).alias("overlap"),
        )
    )
