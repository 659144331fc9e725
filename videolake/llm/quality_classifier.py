"""Score document quality with a small calibrated neural network over pooled random-indexing word vectors."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from videolake.llm.network import fit_network
from videolake.llm.random_indexing import (
    BUCKETS,
    DIMENSIONS,
    POOLED_SIZE,
    learn_word_vectors,
    pool_word_vectors,
)
from videolake.llm.rows import pack_row_struct
from videolake.llm.tasks import apply_text_udf

MIN_SCORE = 0.3
MAX_EXAMPLES = 20_000


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    num_buckets: int = BUCKETS,
) -> DataFrame:
    """Add or overwrite `score`, the probability that a document's full `text` is high quality.

    Word vectors are trained on all texts and use 256 bytes per hash bucket. The network is trained on a hash-based
    sample of at most `max_examples` documents labeled 0 or 1 in `labels` (`doc_id`, `quality`). Label rows with
    nulls are ignored, labels for the same id are averaged, and training examples are deduplicated. Every row is
    scored, with null text treated as empty. If no document is labeled, all scores are 0.5.
    """
    word_vectors = docs.sparkSession.sparkContext.broadcast(
        learn_word_vectors(docs, num_buckets)
    )

    def extract_features(text: bytes) -> np.ndarray:
        return pool_word_vectors(text, word_vectors.value)

    labeled_docs = docs.select("doc_id", "text").join(
        broadcast(_sample_labels(docs, labels, max_examples)), "doc_id"
    )
    sample_key = xxhash64("doc_id", "text").alias("draw")
    features = apply_text_udf(extract_features, "array<float>").alias("features")
    examples = (
        labeled_docs.select(sample_key, "quality", features)
        .distinct()
        .orderBy("draw")
        .limit(max_examples)
        .toArrow()
    )
    feature_matrix = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, POOLED_SIZE)
    )
    network = fit_network(
        feature_matrix.astype(float), examples["quality"].to_numpy(), DIMENSIONS
    )
    return docs.withColumn(
        "score",
        apply_text_udf(
            lambda text: float(network.probabilities(extract_features(text))), "double"
        ),
    )


def filter_by_quality_score(
    docs: DataFrame, labels: DataFrame, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows of `docs`, unchanged, whose `score_quality` score is at least `min_score`."""
    scored = score_quality(
        pack_row_struct(docs, {"doc_id": col("doc_id"), "text": col("text")}), labels
    )
    return scored.filter(col("score") >= min_score).select("row.*")


def _sample_labels(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    mean_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
    )
    matched_labels = mean_labels.join(
        docs.select("doc_id").distinct().hint("merge"), "doc_id"
    )
    return matched_labels.orderBy(xxhash64("doc_id")).limit(limit)
