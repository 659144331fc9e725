"""Unsupervised clustering of channels into segments and videos into topics."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    collect_list,
    count,
    exists,
    exp,
    explode,
    explode_outer,
    lit,
    log,
    log1p,
    mode,
    size,
    sort_array,
    struct,
    unwrap_udt,
    when,
    xxhash64,
)

from videolake.functions.text import video_terms
from videolake.operators.aggregates import aggregate_with_median
from videolake.operators.groups import estimate_group_skew
from videolake.operators.lookup import lookup_join
from videolake.operators.selection import top_per_group
from videolake.sources.snapshots import latest_videos
from videolake.storage.scratch import materialize

SEED = 7

# Topic centroids are dense. Hashing terms into this many features bounds their size without dropping any term.
TOPIC_FEATURES = 2**15
MIN_VIDEOS_PER_TERM = 3
TERMS_PER_TOPIC = 8

NO_TOPIC = -1


def channel_segments(snapshots: DataFrame, segments: int = 4) -> DataFrame:
    """Cluster channels with k-means on standardised, log-scaled video count, views per video and likes per view."""
    channels = materialize(
        latest_videos(snapshots)
        .dropna(subset=["views", "likes"])
        .groupBy("channel_id")
        .agg(
            count("*").alias("videos"),
            F.sum("views").alias("views"),
            F.sum("likes").alias("likes"),
        )
    )
    features = {
        "size": log("videos"),
        "reach": log1p(col("views") / col("videos")),
        "engagement": log1p("likes") - log1p("views"),
    }
    features_df = channels.withColumns(features)
    if not _has_distinct_points(features_df, *features):
        return channels.withColumn("segment", lit(0))
    stages = [
        VectorAssembler(inputCols=list(features), outputCol="traits"),
        StandardScaler(inputCol="traits", outputCol="features", withMean=True),
        KMeans(k=segments, predictionCol="segment", maxIter=100, tol=0.01, seed=SEED),
    ]
    return (
        Pipeline(stages=stages)
        .fit(features_df)
        .transform(features_df)
        .select(*channels.columns, "segment")
    )


def title_topics(snapshots: DataFrame, topics: int = 48) -> DataFrame:
    """Cluster videos into topics with spherical k-means on title and tag TF-IDF vectors, and compare their views.

    Returns one row per `topic`, with its top `terms`, `videos`, `main_category`, `median_views` and `view_lift`:
    the ratio of its geometric mean views to that of all videos. The vocabulary contains terms that occur in
    at least three videos, but not in all. Videos with no vocabulary terms are assigned topic -1.
    """
    terms = video_terms(col("title"), col("tags")).alias("terms")
    videos = materialize(
        latest_videos(snapshots).select("video_id", "category_id", "views", terms)
    )
    exploded_terms = videos.withColumn("term", explode_outer("terms")).drop("terms")
    term_idf = materialize(_frequent_term_idf(exploded_terms, videos.count()))
    vocab_terms = collect_list(when(col("rarity").isNotNull(), col("term"))).alias(
        "terms"
    )
    corpus = (
        lookup_join(exploded_terms, term_idf, ["term"])
        .groupBy("video_id", "category_id", "views")
        .agg(vocab_terms)
    )
    assignments = materialize(
        _assign_topics(materialize(corpus), topics).select(
            "topic", "category_id", "views", "terms"
        )
    )
    mean_log_views = avg(log1p("views"))
    summary = aggregate_with_median(
        assignments.drop("terms"),
        estimate_group_skew(assignments, "topic"),
        col("views"),
        "median_views",
        count("*").alias("videos"),
        mode("category_id", deterministic=True).alias("main_category"),
        mean_log_views.alias("mean"),
    )
    return summary.join(
        _top_topic_terms(assignments, term_idf), "topic", "left"
    ).select(
        "topic",
        "terms",
        "videos",
        "main_category",
        "median_views",
        exp(col("mean") - videos.agg(mean_log_views).scalar()).alias("view_lift"),
    )


def _has_distinct_points(df: DataFrame, *feature_columns: str) -> bool:
    """Return whether there are at least two distinct points, as k-means requires."""
    feature_hash = xxhash64(*feature_columns)
    return bool(df.agg(F.min(feature_hash) < F.max(feature_hash)).first()[0])


def _frequent_term_idf(exploded_terms: DataFrame, video_count: int) -> DataFrame:
    term_counts = exploded_terms.dropna(subset="term").groupBy("term").count()
    frequent_terms = term_counts.filter(
        col("count").between(MIN_VIDEOS_PER_TERM, video_count - 1)
    )
    return frequent_terms.select(
        "term", log(video_count / col("count")).alias("rarity")
    )


def _assign_topics(videos: DataFrame, topics: int) -> DataFrame:
    """Assign each video a `topic` by clustering on its in-vocabulary `terms`."""
    has_terms = size("terms") > 0
    tf_df = HashingTF(
        inputCol="terms", outputCol="counts", numFeatures=TOPIC_FEATURES
    ).transform(videos)
    if not _has_distinct_points(tf_df.filter(has_terms), "counts"):
        return videos.withColumn("topic", when(has_terms, 0).otherwise(NO_TOPIC))
    idf_model = IDF(inputCol="counts", outputCol="features").fit(tf_df)
    tfidf_df = materialize(idf_model.transform(tf_df).drop("counts"))
    # Cosine distance is undefined for zero vectors, so a video needs at least one term with a positive weight.
    is_nonzero = exists(
        unwrap_udt(col("features"))["values"], lambda weight: weight > 0
    )
    features_df = tfidf_df.filter(is_nonzero)
    model = KMeans(
        k=topics, distanceMeasure="cosine", predictionCol="topic", maxIter=15, seed=SEED
    ).fit(features_df)
    return model.transform(features_df).unionByName(
        tfidf_df.filter(~is_nonzero).withColumn("topic", lit(NO_TOPIC))
    )


def _top_topic_terms(assignments: DataFrame, term_idf: DataFrame) -> DataFrame:
    """Return each topic's top `terms`, ranked by frequency within the topic multiplied by IDF."""
    term_counts = (
        assignments.select("topic", explode("terms").alias("term"))
        .groupBy("topic", "term")
        .count()
    )
    order_by = [(col("count") * col("rarity")).desc(), "term"]
    top_terms = top_per_group(
        lookup_join(term_counts, term_idf, ["term"]),
        ["topic"],
        order_by,
        TERMS_PER_TOPIC,
    )
    sorted_terms = sort_array(collect_list(struct("place", "term")))["term"]
    return top_terms.groupBy("topic").agg(array_join(sorted_terms, " ").alias("terms"))
