"""Regression models for like and view counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    cos,
    greatest,
    hour,
    isnotnull,
    isnull,
    length,
    lit,
    log1p,
    max_by,
    min_by,
    radians,
    sin,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from videolake.functions.binding import compute_once
from videolake.functions.times import (
    SECONDS_PER_HOUR,
    days_between,
    seconds_between,
    timestamp_ntz_literal,
)
from videolake.models.regression import log1p_to_count, fit_linear, with_group_effect
from videolake.sources.snapshots import (
    POLL_ORDER,
    get_snapshots_with_views,
    flatten_snapshots,
    latest_videos,
)
from videolake.storage.scratch import materialize

# Inclusive age ranges, in hours, in which a video's early and four-week views are measured.
EARLY_HOURS = (0, 72)
LATER_HOURS = (600, 768)

# Views grow rapidly for about a week and then level off.
_GROWTH_DAYS = 7
_MIN_AGE_DAYS = 0.1


def estimate_likes(snapshots: DataFrame, train_before: str = "2024-01-01") -> DataFrame:
    """Estimate likes for videos that have a hidden like count or were not published before `train_before`.

    Features are derived from the video's views and comments, and the like rates of its channel and category.
    """
    is_training = col("published_at") < timestamp_ntz_literal(train_before)
    videos = latest_videos(snapshots).dropna(subset="views")
    videos = videos.withColumn("label", when(is_training, log1p("likes")))
    videos = materialize(
        videos.select(
            "video_id",
            "channel_id",
            "category_id",
            "views",
            "likes",
            "comments",
            "label",
        )
    )

    log_views = log1p("views")
    videos, effects = _with_channel_and_category_effects(
        videos, col("label") - log_views
    )
    log_comment_rate = zeroifnull(log1p("comments") - log_views)
    log_likes = fit_linear(
        videos,
        [log_views, log_comment_rate, isnull("comments").cast("double"), *effects],
    )
    estimate = log1p_to_count(log_likes).alias("estimated_likes")
    return videos.filter(isnull("label")).select("video_id", "views", "likes", estimate)


def predict_upload_views(
    snapshots: DataFrame, train_before: str = "2024-02-01"
) -> DataFrame:
    """Predict views for videos published on or after `train_before`, using channel, category, title, hour and age.

    Most training videos are old at their latest snapshot, so they are not representative of new uploads.
    The recency effect is therefore estimated from each video's growth since its first snapshot, and the
    remaining features are fitted to log views with that effect subtracted.
    """
    sort_key = struct(*POLL_ORDER)
    title_length = length("title").alias("title_length")
    video_fields = struct(
        "channel_id", "category_id", title_length, "published_at", "fetched_at", "views"
    )
    videos = materialize(
        flatten_snapshots(snapshots)
        .groupBy("video_id")
        .agg(
            max_by(video_fields, sort_key).alias("latest"),
            min_by(
                struct("fetched_at", "views"), when(isnotnull("views"), sort_key)
            ).alias("first"),
        )
        .select("video_id", "latest.*", "first")
        .dropna(subset=["views", "published_at"])
    )
    is_training = col("published_at") < timestamp_ntz_literal(train_before)
    recency = _recency(col("fetched_at"))
    recency_delta = recency - _recency(col("first.fetched_at"))
    log_growth = log1p("views") - log1p("first.views")
    slope = (
        videos.filter(is_training)
        .agg(
            try_divide(
                F.sum(recency_delta * log_growth), F.sum(recency_delta * recency_delta)
            )
        )
        .first()[0]
    )
    recency_effect = recency * (slope or 0.0)

    videos = videos.withColumn(
        "label", when(is_training, log1p("views") - recency_effect)
    )
    videos, effects = _with_channel_and_category_effects(videos, col("label"))
    hour_angle = radians(hour("published_at") * 15)
    log_age = log1p(_age_in_days(col("fetched_at")))
    baseline = fit_linear(
        videos,
        [
            log_age,
            sin(hour_angle),
            cos(hour_angle),
            log1p(zeroifnull("title_length")),
            *effects,
        ],
    )
    prediction = log1p_to_count(baseline + recency_effect).alias("predicted_views")
    return videos.filter(~is_training).select("video_id", "views", prediction)


def forecast_four_week_views(
    snapshots: DataFrame, train_before: str = "2024-02-01"
) -> DataFrame:
    """Forecast a video's views at about four weeks from its views and age at the last snapshot in its first three days.

    Videos whose early snapshot was before `train_before` and whose later views are known are used for training.
    """
    age_seconds = seconds_between(col("published_at"), col("fetched_at"))
    is_early = col("hours").between(*EARLY_HOURS)
    is_later = col("hours").between(*LATER_HOURS)
    early_fields = struct(col("views").alias("early_views"), "fetched_at", "hours")
    log_views = log1p("early_views")
    is_training = col("fetched_at") < timestamp_ntz_literal(train_before)
    videos = materialize(
        get_snapshots_with_views(snapshots)
        .withColumn(
            "hours", compute_once(age_seconds.cast("double") / SECONDS_PER_HOUR)
        )
        .filter(is_early | is_later)
        .groupBy("video_id")
        .agg(
            max_by(early_fields, when(is_early, struct(*POLL_ORDER))).alias("early"),
            max_by("views", when(is_later, struct(*POLL_ORDER))).alias("later_views"),
        )
        .dropna(subset="early")
        .select("video_id", "early.*", "later_views")
        .withColumn("label", when(is_training, log1p("later_views") - log_views))
    )
    forecast = log1p_to_count(
        log_views + fit_linear(videos, [log1p("hours"), log_views])
    ).alias("forecast_views")
    return videos.filter(isnull("label")).select(
        "video_id", "early_views", "later_views", forecast
    )


def _with_channel_and_category_effects(
    videos: DataFrame, target: Column
) -> tuple[DataFrame, list[Column]]:
    videos = with_group_effect(
        videos, "category_id", target, "category_effect", prior_rows=5
    )
    videos = with_group_effect(
        videos, "channel_id", target, "channel_effect", prior_rows=1
    )
    return materialize(videos), [col("channel_effect"), col("category_effect")]


def _age_in_days(fetched_at: Column) -> Column:
    return greatest(days_between(col("published_at"), fetched_at), lit(_MIN_AGE_DAYS))


def _recency(fetched_at: Column) -> Column:
    """Return a recency score that is high in a video's first hours and decays towards 0 over months."""
    return log1p(_GROWTH_DAYS / _age_in_days(fetched_at))
