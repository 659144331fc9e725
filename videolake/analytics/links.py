"""Graph reports on the links in video descriptions, using the latest snapshot of each video."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, explode, size, zeroifnull

from videolake.functions.text import WATCH_URL, linked_ids
from videolake.operators.aggregates import with_group_aggregates
from videolake.operators.components import connected_components
from videolake.operators.groups import estimate_group_skew
from videolake.operators.lookup import lookup_join
from videolake.operators.page_rank import page_rank
from videolake.operators.selection import latest_per_key
from videolake.sources.snapshots import POLL_ORDER, flatten_snapshots
from videolake.storage.scratch import materialize


def series_groups(snapshots: DataFrame, watch_url: str = WATCH_URL) -> DataFrame:
    """Group linked videos into series (connected components of same-channel links) and add per-series totals."""
    videos = _latest_videos_with_links(snapshots, watch_url)
    same_channel_edges = _build_link_edges(videos, "channel_id").toDF(
        "scope", "source", "target"
    )
    components = connected_components(
        materialize(same_channel_edges)
    ).withColumnRenamed("node", "video_id")
    series_videos = materialize(videos.drop("links").join(components, "video_id"))
    series_aggs = {
        "series_id": F.min("video_id"),
        "series_videos": count("*"),
        "series_views": F.sum(zeroifnull("views")),
    }
    with_totals = with_group_aggregates(
        series_videos, estimate_group_skew(series_videos, "component"), series_aggs
    )
    return with_totals.select("video_id", "channel_id", *series_aggs)


def link_rank(
    snapshots: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    watch_url: str = WATCH_URL,
) -> DataFrame:
    """Compute each video's PageRank `score`, normalised to a mean of 1, and its number of inbound links."""
    videos = _latest_videos_with_links(snapshots, watch_url)
    # Each list is bounded because all of a source's targets come from a single description.
    adjacency_lists = (
        _build_link_edges(videos)
        .groupBy("source")
        .agg(collect_list("target").alias("targets"))
    )
    edge_weight = (1 / size("targets")).alias("share")
    edges = materialize(
        adjacency_lists.select(
            "source", explode("targets").alias("target"), edge_weight
        )
    )
    scores = page_rank(
        videos.select(col("video_id").alias("node")), edges, iterations, damping
    )
    in_degrees = edges.groupBy(col("target").alias("node")).count()
    return scores.join(in_degrees, "node", "left").select(
        col("node").alias("video_id"), zeroifnull("count").alias("in_links"), "score"
    )


def _latest_videos_with_links(snapshots: DataFrame, watch_url: str) -> DataFrame:
    # Extract the links first to avoid shuffling full descriptions.
    polls = flatten_snapshots(snapshots).withColumn(
        "links", linked_ids(col("description"), watch_url)
    )
    return materialize(
        latest_per_key(polls, ["video_id"], POLL_ORDER).select(
            "video_id", "channel_id", "views", "links"
        )
    )


def _build_link_edges(videos: DataFrame, *join_keys: str) -> DataFrame:
    """Build `source` to `target` edges between known videos that match on `join_keys`, excluding self-links."""
    links = videos.select(
        *join_keys, col("video_id").alias("source"), explode("links").alias("target")
    )
    targets = videos.select(*join_keys, col("video_id").alias("target"))
    return lookup_join(
        links.filter(col("source") != col("target")),
        targets,
        [*join_keys, "target"],
        "left_semi",
    )
