"""Warehouse reports on how views relate to likes, comments and title terms."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    exp,
    explode,
    log,
    log1p,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from videolake.functions.text import title_terms
from videolake.operators.aggregates import aggregate_with_median
from videolake.operators.groups import estimate_group_skew
from videolake.operators.lookup import lookup_join
from videolake.sources.warehouse import VIDEO_KEY, deduplicate_videos
from videolake.storage.scratch import materialize

# Upper quartile of the standard normal distribution. Scales median absolute deviation (MAD) units to z-scores.
NORMAL_QUARTILE = 0.6745


def correlation(warehouse: DataFrame, min_videos: int = 10) -> DataFrame:
    """Compute the correlation and regression slope of log likes and log comments against log views, per category."""
    metrics = [col("like_count").alias("likes"), col("comment_count").alias("comments")]
    counts = deduplicate_videos(warehouse).unpivot(
        ["yt_category", "view_count"], metrics, "metric", "count"
    )
    x, y = log1p("view_count"), log1p("count")
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return (
        counts.filter((col("view_count") >= 0) & (col("count") >= 0))
        .groupBy("yt_category", "metric")
        .agg(
            count("*").alias("videos"),
            when(
                has_variance, try_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y)))
            ).alias("correlation"),
            when(has_variance, try_divide(covar_pop(x, y), var_pop(x))).alias("slope"),
        )
        .filter(col("videos") >= min_videos)
    )


def outliers(
    warehouse: DataFrame,
    min_views: int = 100,
    min_videos: int = 20,
    z_threshold: float = 3.5,
) -> DataFrame:
    """Return videos whose log like rate is an outlier within their category, using the MAD-based modified z-score."""
    category_skew = estimate_group_skew(warehouse, "yt_category")
    views = col("view_count")
    likes = col("like_count")
    videos = deduplicate_videos(warehouse).filter((views >= min_views) & (likes >= 0))
    videos = materialize(videos.select(*VIDEO_KEY, "yt_category", views, likes))

    log_like_rate = log((likes + 1.0) / (views + 1.0))
    medians = aggregate_with_median(
        videos, category_skew, log_like_rate, "centre", count("*").alias("videos")
    )
    with_median = lookup_join(
        videos,
        materialize(medians.filter(col("videos") >= min_videos)),
        ["yt_category"],
        "inner",
    )
    deviation = log_like_rate - col("centre")
    mads = aggregate_with_median(
        with_median, category_skew, F.abs(deviation), "spread"
    ).filter(col("spread") > 0)

    scored = lookup_join(with_median, materialize(mads), ["yt_category"], "inner")
    scored = scored.select(
        *videos.columns, (NORMAL_QUARTILE * deviation / col("spread")).alias("score")
    )
    return scored.filter(F.abs("score") > z_threshold)


def title_term_lift(warehouse: DataFrame, min_videos: int = 5) -> DataFrame:
    """Compute each title term's lift: the geometric mean views of its videos relative to that of all videos."""
    videos = deduplicate_videos(warehouse.dropna(subset="title")).filter(
        col("view_count") >= 0
    )
    videos = materialize(videos.select("title", "view_count"))
    mean_log_views = avg(log1p("view_count"))
    return (
        videos.withColumn("term", explode(title_terms(col("title"))))
        .groupBy("term")
        .agg(count("*").alias("videos"), mean_log_views.alias("mean"))
        .filter(col("videos") >= min_videos)
        .select(
            "term",
            "videos",
            exp(col("mean") - videos.agg(mean_log_views).scalar()).alias("lift"),
        )
    )
