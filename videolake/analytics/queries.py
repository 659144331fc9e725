"""Entry points that run the analytics reports against a data lake directory."""

from pyspark.sql import DataFrame, SparkSession

from videolake.analytics import (
    categories,
    channels,
    engagement,
    growth,
    links,
    peers,
    sketches,
    tags,
    timing,
)
from videolake.sources.lake import read_table, read_tables
from videolake.storage.scratch import new_scratch_path


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare categories by upload volume, reach and engagement."""
    return categories.performance(read_table(spark, data_dir, "warehouse_videos"))


def top_videos_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten most viewed videos per category and year."""
    return categories.top_videos(read_table(spark, data_dir, "warehouse_videos"))


def monthly_publishing_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly uploads and views per category."""
    return categories.monthly_trend(read_table(spark, data_dir, "warehouse_videos"))


def view_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each video's percentile rank by views, overall and within its category."""
    return categories.view_percentiles(read_table(spark, data_dir, "warehouse_videos"))


def warehouse_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control totals for the table as loaded, by every combination of year, category and language."""
    return categories.control_totals(read_table(spark, data_dir, "warehouse_videos"))


def engagement_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how likes and comments correlate with views in each category."""
    return engagement.correlation(read_table(spark, data_dir, "warehouse_videos"))


def engagement_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find videos whose like rate is an outlier within their category."""
    return engagement.outliers(read_table(spark, data_dir, "warehouse_videos"))


def title_term_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find title terms associated with higher or lower views."""
    return engagement.title_term_lift(read_table(spark, data_dir, "warehouse_videos"))


def publish_slot_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank publish slots (weekday and hour) by median views."""
    return timing.slot_performance(read_table(spark, data_dir, "warehouse_videos"))


def publish_hour_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of publish hour on views, controlling for channel size."""
    return timing.hour_effects(read_table(spark, data_dir, "video_snapshots"))


def channel_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each channel's catalogue."""
    return channels.scorecard(read_table(spark, data_dir, "video_snapshots"))


def upload_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how regularly each channel publishes."""
    return channels.upload_cadence(read_table(spark, data_dir, "video_snapshots"))


def breakout_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find videos with far more views than their channel's preceding uploads."""
    return channels.breakout_videos(read_table(spark, data_dir, "video_snapshots"))


def view_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each channel's views are in its top videos."""
    return channels.view_concentration(read_table(spark, data_dir, "video_snapshots"))


def daily_channel_view_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert cumulative view counts into views gained per channel and day."""
    return growth.daily_channel_gains(read_table(spark, data_dir, "video_snapshots"))


def weekly_trending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten fastest-growing videos per category and week."""
    return growth.weekly_trending(read_table(spark, data_dir, "video_snapshots"))


def views_at_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each new video's views 1, 7 and 28 days after publication."""
    return growth.views_at_age(read_table(spark, data_dir, "video_snapshots"))


def title_change_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a video's daily view rate just before and just after a title change."""
    return growth.title_change_effect(read_table(spark, data_dir, "video_snapshots"))


def tag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find co-occurring tag pairs and their lift."""
    return tags.tag_pairs(read_table(spark, data_dir, "video_snapshots"))


def approx_frequent_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent tags without counting the long tail."""
    return tags.frequent_tags(read_table(spark, data_dir, "video_snapshots"))


def approx_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate benchmark quantiles of views, likes and comments per category."""
    return sketches.count_quantiles(read_table(spark, data_dir, "video_snapshots"))


def approx_similar_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each channel's five closest peers by tag similarity."""
    return peers.similar_channels(read_table(spark, data_dir, "video_snapshots"))


def video_series_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each channel's videos into series by the links in their descriptions."""
    return links.series_groups(read_table(spark, data_dir, "video_snapshots"))


def video_link_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score videos with PageRank over the links in video descriptions."""
    return links.link_rank(read_table(spark, data_dir, "video_snapshots"))


def views_per_subscriber(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide each snapshot's views by the channel's subscriber count as of the fetch time."""
    return channels.views_per_subscriber(
        *read_tables(spark, data_dir, "video_snapshots", "channel_responses")
    )


def approx_polling_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct videos and channels polled per day, week and month, from stored daily sketches."""
    coverage = sketches.PollingCoverage(spark, new_scratch_path(spark, "coverage"))
    coverage.load(read_table(spark, data_dir, "video_snapshots"))
    return coverage.estimates()
