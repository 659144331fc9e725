"""View growth reports, computed from cumulative view counts polled at irregular intervals.

A reading is a snapshot with a valid view count. Readings with the same video and fetch time are deduplicated,
keeping the one with the highest snapshot id.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    date_add,
    desc,
    explode,
    lag,
    lead,
    lit,
    make_dt_interval,
    max_by,
    struct,
    to_date,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from videolake.functions.times import (
    days_between,
    timestamp_ntz_literal,
    week_start,
    without_fraction,
)
from videolake.operators.aggregates import with_group_aggregates
from videolake.operators.groups import GroupSkew, estimate_group_skew
from videolake.operators.ordered import with_bounded_window_columns
from videolake.operators.selection import top_per_group
from videolake.sources.snapshots import (
    POLL_ORDER,
    get_snapshots_with_views,
    deduplicate_snapshots,
)


def daily_channel_gains(snapshots: DataFrame) -> DataFrame:
    """Compute views gained per channel and day, with a rolling seven-day total.

    The gain between two readings is attributed to the date of the later one.
    """
    video_skew = estimate_group_skew(snapshots, "video_id")
    readings = _deduplicate_readings(snapshots, video_skew, "channel_id")
    gains = with_bounded_window_columns(
        readings,
        video_skew,
        ["fetched_at"],
        lambda window: {"gain": col("views") - lag("views").over(window)},
    )
    daily_gains = (
        gains.dropna(subset="gain")
        .groupBy("channel_id", to_date("fetched_at").alias("fetch_date"))
        .agg(
            count_distinct("video_id").alias("videos"), F.sum("gain").alias("view_gain")
        )
    )
    # Each window partition has only one row per day, regardless of how many videos the channel has.
    rolling_window = (
        Window.partitionBy("channel_id")
        .orderBy(unix_date("fetch_date"))
        .rangeBetween(-6, 0)
    )
    return daily_gains.withColumn(
        "view_gain_7_days", F.sum("view_gain").over(rolling_window)
    )


def weekly_trending(snapshots: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top videos by view gain per category and week, with their previous week's rank in that category."""
    weekly_views = (
        get_snapshots_with_views(snapshots)
        .groupBy("video_id", week_start(col("fetched_at")).alias("week_start"))
        .agg(
            max_by(struct("views", "category_id"), struct(*POLL_ORDER)).alias(
                "closing"
            ),
            max_by("views", _earliest_first()).alias("opening"),
        )
    )
    # Each window partition has only one row per week, regardless of how often the video was polled.
    video_window = Window.partitionBy("video_id").orderBy("week_start")
    gain = col("closing.views") - coalesce(
        lag("closing.views").over(video_window), "opening"
    )
    gains = weekly_views.select(
        "week_start", "closing.category_id", "video_id", gain.alias("view_gain")
    )

    group_keys = ["week_start", "category_id"]
    ranked = top_per_group(
        gains.filter(col("view_gain") > 0),
        group_keys,
        [desc("view_gain"), "video_id"],
        top_n,
    )
    previous = col("before")
    is_prev_week = date_add(previous["week_start"], 7) == col("week_start")
    has_prev_rank = is_prev_week & previous["category_id"].eqNullSafe(
        col("category_id")
    )
    return ranked.withColumn(
        "before", lag(struct(*group_keys, "place")).over(video_window)
    ).select(
        *group_keys,
        "place",
        "video_id",
        "view_gain",
        when(has_prev_rank, previous["place"]).alias("previous_place")
    )


def views_at_age(
    snapshots: DataFrame, ages_in_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Linearly interpolate each video's views at fixed ages from the adjacent readings, without extrapolating."""
    video_skew = estimate_group_skew(snapshots, "video_id")
    current_reading = struct("fetched_at", "views")
    next_reading = col("following")
    intervals = with_bounded_window_columns(
        _deduplicate_readings(snapshots, video_skew, "channel_id", "published_at"),
        video_skew,
        ["fetched_at"],
        lambda window: {"following": lead(current_reading).over(window)},
    )
    latest_metadata = {
        "final": max_by(struct("channel_id", "published_at"), "fetched_at")
    }
    fetched_at = col("fetched_at")
    target = col("target")
    growth = zeroifnull(_daily_rate(current_reading, next_reading)) * days_between(
        fetched_at, target
    )
    return (
        with_group_aggregates(intervals, video_skew, latest_metadata)
        .filter(
            fetched_at
            <= col("final.published_at") + make_dt_interval(lit(max(ages_in_days)))
        )
        .withColumn("age_days", explode(lit(list(ages_in_days))))
        .withColumn(
            "target",
            without_fraction(col("final.published_at")) + make_dt_interval("age_days"),
        )
        .filter(
            (fetched_at == target)
            | ((fetched_at < target) & (target < next_reading["fetched_at"]))
        )
        .select(
            "video_id",
            "age_days",
            "final.channel_id",
            (col("views") + growth).alias("views"),
        )
    )


def title_change_effect(snapshots: DataFrame) -> DataFrame:
    """Return each title change with the daily view rate just before it (old title) and just after it (new title)."""
    video_skew = estimate_group_skew(snapshots, "video_id")
    current_reading = struct("fetched_at", "title", "views")
    lag_offsets = {"second_last": 2, "last": 1, "following": -1}
    with_adjacent_readings = with_bounded_window_columns(
        _deduplicate_readings(snapshots, video_skew, "title").dropna(subset="title"),
        video_skew,
        ["fetched_at"],
        lambda window: {
            name: lag(current_reading, offset).over(window)
            for name, offset in lag_offsets.items()
        },
        reach=2,
    )

    def daily_rate_if_same_title(earlier: Column, later: Column) -> Column:
        return when(earlier["title"] == later["title"], _daily_rate(earlier, later))

    return with_adjacent_readings.filter(col("title") != col("last.title")).select(
        "video_id",
        col("fetched_at").alias("changed_at"),
        col("last.title").alias("old_title"),
        col("title").alias("new_title"),
        daily_rate_if_same_title(col("second_last"), col("last")).alias("rate_before"),
        daily_rate_if_same_title(current_reading, col("following")).alias("rate_after"),
    )


def _deduplicate_readings(
    snapshots: DataFrame, video_skew: GroupSkew, *columns: str
) -> DataFrame:
    return deduplicate_snapshots(
        get_snapshots_with_views(snapshots).select(
            "video_id", *POLL_ORDER, "views", *columns
        ),
        video_skew,
    )


def _daily_rate(earlier: Column, later: Column) -> Column:
    """Return the views gained per day between two readings, or null if their fetch times are equal."""
    return try_divide(
        later["views"] - earlier["views"],
        days_between(earlier["fetched_at"], later["fetched_at"]),
    )


def _earliest_first() -> Column:
    """Return a `max_by` sort key that selects the earliest reading, breaking ties by the highest snapshot id."""
    return struct(
        timestamp_ntz_literal("1970-01-01") - col("fetched_at"), "snapshot_id"
    )
