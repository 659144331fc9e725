"""Entry points that train and apply the models on the snapshots in a data lake directory."""

from pyspark.sql import DataFrame, SparkSession

from videolake.models import categories, clusters, counts
from videolake.sources.lake import read_table


def predict_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for each video published since 2024, from its title and tags."""
    return categories.predict_category(read_table(spark, data_dir, "video_snapshots"))


def estimate_hidden_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hidden like counts, and the like counts of recent videos for validation."""
    return counts.estimate_likes(read_table(spark, data_dir, "video_snapshots"))


def predict_upload_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict views for recent uploads from features available at publish time."""
    return counts.predict_upload_views(read_table(spark, data_dir, "video_snapshots"))


def forecast_four_week_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast new videos' views at four weeks from their first three days."""
    return counts.forecast_four_week_views(
        read_table(spark, data_dir, "video_snapshots")
    )


def channel_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster channels into four segments by catalogue size, reach and engagement."""
    return clusters.channel_segments(read_table(spark, data_dir, "video_snapshots"))


def title_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster videos into topics by title and tags, and compare views across topics."""
    return clusters.title_topics(read_table(spark, data_dir, "video_snapshots"))
