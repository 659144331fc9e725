"""Video category classification from title and tag terms.

The model is naive Bayes, stored as a table of weights per term and category. Unlike a hashed, dense model it
has no hash collisions and never has to fit on one machine, regardless of vocabulary size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_min,
    col,
    collect_list,
    create_map,
    explode,
    floor,
    log,
    log1p,
    map_entries,
    map_from_entries,
    map_zip_with,
    struct,
    transform,
    when,
    zeroifnull,
)

from videolake.functions.text import video_terms
from videolake.functions.times import timestamp_ntz_literal
from videolake.operators.lookup import lookup_join
from videolake.sources.snapshots import latest_videos
from videolake.storage.scratch import materialize

# Pseudo-count added to every term, split across categories in proportion to their share of all term occurrences.
SMOOTHING_PSEUDO_COUNT = 20

# Sentinel token appended to every video. Its weights are the category priors.
_ALL_VIDEOS_TOKEN = ""


def predict_category(
    snapshots: DataFrame, train_before: str = "2024-01-01"
) -> DataFrame:
    """Train on videos published before `train_before`, and predict a category for each later video."""
    is_training = (col("published_at") < timestamp_ntz_literal(train_before)).alias(
        "is_older"
    )
    terms = array_append(
        video_terms(col("title"), col("tags")), _ALL_VIDEOS_TOKEN
    ).alias("terms")
    videos = materialize(
        latest_videos(snapshots).select("video_id", "category_id", terms, is_training)
    )
    train_df = videos.filter("is_older").dropna(subset="category_id")
    term_counts = materialize(
        train_df.withColumn("term", explode("terms"))
        .groupBy("category_id", "term")
        .count()
    )
    category_stats = materialize(_category_stats(term_counts))

    test_df = videos.filter(~col("is_older"))
    test_terms = test_df.select("video_id", explode("terms").alias("term"))
    # Keep one row per video and term, regardless of the number of categories, then sum the sparse weight vectors.
    vectors = lookup_join(
        test_terms,
        materialize(_word_weights(term_counts, category_stats)),
        ["term"],
        "inner",
    ).groupBy("video_id")
    scores = aggregate(
        collect_list("weights"), create_map().cast("map<string, bigint>"), _add_weights
    )
    sort_keys = transform(
        map_entries(scores),
        lambda entry: struct(-entry["value"], entry["key"].alias("id")),
    )
    predictions = vectors.agg(array_min(sort_keys)["id"].alias("predicted_category"))
    return test_df.select("video_id", "category_id").join(
        predictions, "video_id", "left"
    )


def _category_stats(term_counts: DataFrame) -> DataFrame:
    """Compute each category's `share` of all term occurrences and its `prior`, the log of its video count."""
    video_count = F.sum(when(col("term") == _ALL_VIDEOS_TOKEN, col("count")))
    stats = term_counts.groupBy("category_id").agg(
        F.sum("count").alias("share"), _to_fixed_point(log(video_count)).alias("prior")
    )
    return stats.withColumn(
        "share", col("share") / term_counts.agg(F.sum("count")).scalar()
    )


def _word_weights(term_counts: DataFrame, category_stats: DataFrame) -> DataFrame:
    """Compute each term's `weights`: its log likelihood relative to an unseen term, in each category it occurs in."""
    log_ratio = _to_fixed_point(
        log1p(col("count") / (SMOOTHING_PSEUDO_COUNT * col("share")))
    )
    weight = when(col("term") == _ALL_VIDEOS_TOKEN, col("prior")).otherwise(log_ratio)
    vector = map_from_entries(collect_list(struct("category_id", weight))).alias(
        "weights"
    )
    return (
        lookup_join(term_counts, category_stats, ["category_id"])
        .groupBy("term")
        .agg(vector)
    )


def _add_weights(scores: Column, weights: Column) -> Column:
    return map_zip_with(
        scores, weights, lambda _, score, weight: zeroifnull(score) + zeroifnull(weight)
    )


def _to_fixed_point(weight: Column) -> Column:
    """Convert a weight to a fixed-point integer, so sums are order-independent and ties break deterministically."""
    return floor(weight * 1_000_000)
