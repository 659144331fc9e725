"""Channel-level reports. Reports on a channel's catalogue use the latest snapshot of each video."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    collect_set,
    count,
    get,
    greatest,
    lag,
    lit,
    min_by,
    mode,
    shiftright,
    size,
    sort_array,
    struct,
    try_divide,
    unix_date,
    when,
)

from videolake.functions.binding import compute_once
from videolake.functions.counts import METRICS, service_count, total
from videolake.functions.times import epoch_seconds, week_start
from videolake.operators.aggregates import aggregate_with_median
from videolake.operators.asof import join_as_of
from videolake.operators.groups import estimate_group_skew
from videolake.operators.ordered import running_totals, with_bounded_window_columns
from videolake.operators.selection import latest_per_key
from videolake.sources.responses import parse_first_channel, is_successful
from videolake.sources.snapshots import flatten_snapshots, latest_videos


def scorecard(snapshots: DataFrame) -> DataFrame:
    """Return each channel's video count, metric totals, exact median views, top video and most common category.

    Ties are broken by the lowest id.
    """
    views = col("views")
    return aggregate_with_median(
        latest_videos(snapshots).select(
            "channel_id", "video_id", "category_id", *METRICS
        ),
        estimate_group_skew(snapshots, "channel_id"),
        views,
        "median_views",
        count("*").alias("videos"),
        *(total(metric).alias(metric) for metric in METRICS),
        min_by("video_id", when(views.isNotNull(), struct(-views, "video_id"))).alias(
            "top_video_id"
        ),
        mode("category_id", deterministic=True).alias("main_category"),
    ).select(
        "channel_id",
        "videos",
        *METRICS,
        "median_views",
        "top_video_id",
        "main_category",
    )


def upload_cadence(snapshots: DataFrame) -> DataFrame:
    """Return each channel's median and longest upload gap in whole seconds, active weeks and longest weekly streak."""
    channel_skew = estimate_group_skew(snapshots, "channel_id")
    published_at = col("published_at")
    uploads = latest_videos(snapshots).filter(published_at.isNotNull())
    uploads = uploads.select(
        "channel_id",
        "video_id",
        epoch_seconds(published_at).alias("second"),
        week_start(published_at).alias("week"),
    )
    gaps = with_bounded_window_columns(
        uploads,
        channel_skew,
        ["second", "video_id"],
        lambda window: {"gap": col("second") - lag("second").over(window)},
    )
    channel_stats = aggregate_with_median(
        gaps,
        channel_skew,
        col("gap"),
        "median_gap_seconds",
        count("*").alias("videos"),
        F.max("gap").alias("longest_gap_seconds"),
        # This set is bounded at about 52 entries per year, regardless of the number of uploads.
        sort_array(collect_set(unix_date("week"))).alias("weeks"),
    )
    return channel_stats.select(
        "channel_id",
        "videos",
        "median_gap_seconds",
        "longest_gap_seconds",
        size("weeks").alias("active_weeks"),
        _longest_streak(col("weeks"), step=7).alias("longest_streak_weeks"),
    )


def breakout_videos(
    snapshots: DataFrame,
    lookback: int = 10,
    min_prior_videos: int = 5,
    min_multiple: float = 5,
) -> DataFrame:
    """Return videos with at least `min_multiple` times the median views of their channel's preceding uploads."""
    videos = (
        latest_videos(snapshots)
        .select("video_id", "channel_id", "published_at", "views")
        .dropna()
    )
    with_prior_views = with_bounded_window_columns(
        videos,
        estimate_group_skew(snapshots, "channel_id"),
        ["published_at", "video_id"],
        lambda window: {
            "earlier": sort_array(
                collect_list("views").over(window.rowsBetween(-lookback, -1))
            )
        },
        reach=lookback,
    )
    views = col("views")
    baseline = col("baseline_views")
    return (
        with_prior_views.filter(size("earlier") >= min_prior_videos)
        .withColumn("baseline_views", _array_median(col("earlier")))
        .filter((baseline > 0) & (views >= min_multiple * baseline))
        .select(
            "video_id",
            "channel_id",
            views,
            baseline,
            (views / baseline).alias("multiple"),
        )
    )


def view_concentration(snapshots: DataFrame) -> DataFrame:
    """Return each channel's top-video view share, number of videos covering 80% of views, and Gini coefficient."""
    videos = latest_videos(snapshots).select("channel_id", "video_id", "views").dropna()
    # Cast to decimal so that sums and products stay exact beyond 64 bits.
    views = col("views").cast("decimal(20,0)")
    ranked = running_totals(
        videos.withColumn("most_first", -col("views")),
        estimate_group_skew(snapshots, "channel_id"),
        ["most_first", "video_id"],
        {"videos": lit(1), "views": views},
    )
    rank = col("running_videos")
    total_views = F.sum(views).cast("double")
    # Sum of pairwise differences: add a video's views once per lower-ranked video, subtract once per higher-ranked one.
    pairwise_diff_sum = F.sum(views * (col("total_videos") + 1 - 2 * rank))
    return (
        ranked.filter(col("total_views") > 0)
        .groupBy("channel_id")
        .agg(
            count("*").alias("videos"),
            (F.max("views") / total_views).alias("top_share"),
            F.min(when(5 * col("running_views") >= 4 * col("total_views"), rank)).alias(
                "videos_for_80_percent"
            ),
            (pairwise_diff_sum.cast("double") / (count("*") * total_views)).alias(
                "gini"
            ),
        )
    )


def views_per_subscriber(
    snapshots: DataFrame, channel_responses: DataFrame
) -> DataFrame:
    """Divide each snapshot's views by its channel's latest subscriber count fetched at or before the snapshot."""
    subscribers = compute_once(
        service_count(parse_first_channel()["statistics"]["subscriberCount"])
    )
    parsed = (
        channel_responses.filter(is_successful())
        .withColumn("subscribers", subscribers)
        .dropna(subset="subscribers")
    )
    asof_keys = ["channel_id", "fetched_at"]
    subscriber_counts = latest_per_key(parsed, asof_keys, ["response_id"]).select(
        *asof_keys, "subscribers"
    )
    polls = flatten_snapshots(snapshots).select(
        *asof_keys, "snapshot_id", "video_id", "views"
    )
    channel_skew = estimate_group_skew(
        polls.select("channel_id").union(channel_responses.select("channel_id")),
        "channel_id",
    )
    return join_as_of(
        polls, subscriber_counts, channel_skew, "fetched_at", "snapshot_id", "known"
    ).select(
        "snapshot_id",
        "video_id",
        "views",
        "known.subscribers",
        col("known.fetched_at").alias("subscribers_at"),
        try_divide("views", "known.subscribers").alias("views_per_subscriber"),
    )


def _array_median(sorted_array: Column) -> Column:
    """Return the median of a sorted array."""
    lower, upper = (
        get(sorted_array, shiftright(size(sorted_array) - offset, 1))
        for offset in (1, 0)
    )
    return (lower.cast("double") + upper) / 2


def _longest_streak(sorted_array: Column, step: int) -> Column:
    """Return the length of the longest run of values exactly `step` apart in a sorted array."""

    def make_state(last_value: Column, streak: Column, max_streak: Column) -> Column:
        return struct(
            last_value.alias("last"), streak.alias("run"), max_streak.alias("best")
        )

    def update_state(acc: Column, value: Column) -> Column:
        streak = when(value - acc["last"] == step, acc["run"] + 1).otherwise(1)
        return make_state(value, streak, greatest(acc["best"], streak))

    return aggregate(
        sorted_array, make_state(lit(None).cast("int"), lit(0), lit(0)), update_state
    )["best"]
