"""Warehouse reports by category. All except `control_totals` deduplicate to the latest row per video."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    desc,
    floor,
    grouping,
    isnull,
    lag,
    lead,
    lit,
    make_date,
    posexplode,
    sequence,
    try_divide,
    when,
    year,
)

from videolake.functions.counts import total
from videolake.operators.aggregates import aggregate_with_median
from videolake.operators.groups import estimate_group_skew
from videolake.operators.lookup import lookup_join
from videolake.operators.ordered import running_totals
from videolake.operators.selection import top_per_group
from videolake.sources.warehouse import VIDEO_KEY, deduplicate_videos
from videolake.storage.scratch import materialize


def performance(warehouse: DataFrame) -> DataFrame:
    """Return the video count, engagement totals, exact median views and likes per view for each category."""
    views = col("view_count")
    likes = col("like_count")
    has_counts = views.isNotNull() & likes.isNotNull()
    return aggregate_with_median(
        deduplicate_videos(warehouse).select(
            "yt_category", "view_count", "like_count", "comment_count"
        ),
        estimate_group_skew(warehouse, "yt_category"),
        views,
        "median_views",
        count("*").alias("videos"),
        *_summed_counts(),
        try_divide(
            F.sum(when(has_counts, likes)), F.sum(when(has_counts, views))
        ).alias("likes_per_view"),
    ).select(
        "yt_category",
        "videos",
        "views",
        "likes",
        "comments",
        "median_views",
        "likes_per_view",
    )


def top_videos(warehouse: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` most viewed videos per category and publish year."""
    videos = deduplicate_videos(warehouse).dropna(subset=["publish_date", "view_count"])
    order_by = [desc("view_count"), *(asc_nulls_last(name) for name in VIDEO_KEY)]
    group_keys = ["yt_category", "publish_year"]
    top_df = top_per_group(
        videos.withColumn("publish_year", year("publish_date")),
        group_keys,
        order_by,
        top_n,
    )
    return top_df.select(
        *group_keys, "place", "title", "publish_date", "view_count", "like_count"
    )


def monthly_trend(warehouse: DataFrame) -> DataFrame:
    """Return gap-filled monthly uploads and views per category, with cumulative, rolling and prior-year metrics."""
    month = col("month")
    monthly_totals = (
        deduplicate_videos(warehouse.dropna(subset="publish_date"))
        .groupBy(
            "yt_category",
            (year("publish_date") * 12 + F.month("publish_date") - 1).alias("month"),
        )
        .agg(count("*").alias("videos"), total("view_count").alias("views"))
    )
    # Window partitions stay small: one row per month, regardless of the category's video count.
    month_window = Window.partitionBy("yt_category").orderBy("month")
    month_ranges = monthly_totals.withColumn(
        "until", coalesce(lead(month).over(month_window) - 1, month)
    )
    gap_filled_df = month_ranges.select(
        "*", posexplode(sequence(month, "until")).alias("idle", "filled")
    ).select(
        "yt_category",
        col("filled").alias("month"),
        *(
            when(col("idle") == 0, col(name)).otherwise(0).alias(name)
            for name in ("videos", "views")
        ),
    )
    return gap_filled_df.select(
        "yt_category",
        make_date(floor(month / 12), month % 12 + 1, lit(1)).alias("month_start"),
        "videos",
        "views",
        F.sum("videos")
        .over(month_window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("running_videos"),
        F.sum("views").over(month_window.rowsBetween(-2, 0)).alias("views_3_months"),
        lag("videos", 12).over(month_window).alias("videos_year_before"),
    )


def view_percentiles(warehouse: DataFrame) -> DataFrame:
    """Return each video's exact overall rank by views and its percentile within its category."""
    videos = (
        deduplicate_videos(warehouse)
        .dropna(subset="view_count")
        .select(*VIDEO_KEY, "yt_category", "view_count")
    )
    videos = materialize(videos)

    # Rank only the distinct view counts, using grouping sets for the per-category and overall rankings.
    grouped = videos.groupingSets(
        [["yt_category", "view_count"], ["view_count"]], "yt_category", "view_count"
    )
    counts = materialize(
        grouped.agg(
            (grouping("yt_category") == 1).alias("overall"), count("*").alias("videos")
        )
    )
    group_skew = estimate_group_skew(counts, "overall", "yt_category")
    cumulative_df = running_totals(
        counts, group_skew, ["view_count"], {"videos": col("videos")}
    )

    cum_count = col("running_videos")
    size = col("total_videos")
    overall_ranks = cumulative_df.filter("overall").select(
        "view_count", (size - cum_count + 1).alias("overall_rank")
    )
    lookup = cumulative_df.filter(~col("overall")).join(overall_ranks, "view_count")
    lookup = lookup.select(
        "yt_category",
        "view_count",
        "overall_rank",
        (cum_count / size).alias("category_percentile"),
    )
    return lookup_join(videos, materialize(lookup), ["yt_category", "view_count"])


def control_totals(warehouse: DataFrame) -> DataFrame:
    """Return totals for every combination of year, category and language, without deduplicating rows.

    `total_level` is the grouping ID, a bitmask of the rolled-up dimensions: year = 4, category = 2, language = 1.
    """
    dimensions = ["publish_year", "yt_category", "language"]
    row_count_aggs = [
        count("*").alias("row_count"),
        count_if(isnull("view_count")).alias("rows_without_views"),
    ]
    with_year_df = warehouse.withColumn("publish_year", year("publish_date"))
    totals = with_year_df.groupBy(dimensions).agg(*row_count_aggs, *_summed_counts())
    # The cube expands each input row eightfold, so run it on totals pre-aggregated at the finest grain.
    measures = totals.drop(*dimensions).columns
    grouping_id = F.grouping_id().cast("int").alias("total_level")
    cube = totals.cube(dimensions).agg(
        grouping_id, *(F.sum(name).alias(name) for name in measures)
    )
    return cube.select("total_level", *dimensions, *measures)


def _summed_counts() -> list[Column]:
    columns = {
        "views": "view_count",
        "likes": "like_count",
        "comments": "comment_count",
    }
    return [total(column).alias(name) for name, column in columns.items()]
