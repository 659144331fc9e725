"""Random-indexing word vectors (Sahlgren, "An introduction to random indexing", 2005), pooled per document.

Every word has a fixed, sparse, random index vector. Its context vector is the sum of its neighbors' index vectors
over the whole corpus. Words are hashed into buckets, so the table's size does not depend on the corpus.
"""

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

BUCKETS = 1 << 15
DIMENSIONS = 64
POOLED_SIZE = DIMENSIONS + 4

# Keep this a tuple: an array serialized to a task gets a copied dtype, which makes `np.add.at` six times slower.
_SIGNS = (1, -1, 1, -1)
_WORD_OFFSETS = (1, 2)
_WORDS_PER_BATCH = 16_384

# Runs of ASCII punctuation count as words and case is preserved, since both are strong quality signals.
_WORD = re.compile(rb"[\w\x80-\xff]+|[^\s\w\x80-\xff]+")


def learn_word_vectors(docs: DataFrame, num_buckets: int = BUCKETS) -> np.ndarray:
    """Learn a unit vector per bucket from every `text` in `docs`: its index vector plus its centered context vector.

    Each task pre-aggregates into a local table, so even frequent words shuffle at most one row per task.
    """
    dim_columns = [f"d{dimension}" for dimension in range(DIMENSIONS)]

    def sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index_dims = _index_vector_dimensions(num_buckets)
        sums = np.zeros(num_buckets * DIMENSIONS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                _accumulate_context_vectors(
                    sums, word_buckets(text.as_py() or b"", num_buckets), index_dims
                )
        table = sums.reshape(num_buckets, DIMENSIONS)
        bucket_ids = np.flatnonzero(table.any(axis=1))
        yield pa.record_batch(
            [bucket_ids, *table[bucket_ids].T], names=["bucket", *dim_columns]
        )

    schema = ", ".join(f"{name} bigint" for name in ["bucket", *dim_columns])
    partial_sums = docs.select(col("text").cast("binary")).mapInArrow(
        sum_contexts, schema
    )
    bucket_ids, *sums = (
        column.to_numpy()
        for column in partial_sums.groupBy("bucket").sum(*dim_columns).toArrow().columns
    )

    vectors = np.zeros((num_buckets, DIMENSIONS), np.float32)
    np.put_along_axis(
        vectors,
        _index_vector_dimensions(num_buckets),
        np.divide(_SIGNS, np.sqrt(len(_SIGNS))),
        axis=1,
    )
    if len(bucket_ids):
        # A few frequent words dominate every context, so subtract the mean to keep only the distinguishing signal.
        contexts = _l2_normalize(np.array(sums, np.float32).T[np.argsort(bucket_ids)])
        vectors[np.sort(bucket_ids)] += _l2_normalize(contexts - contexts.mean(axis=0))
    return _l2_normalize(vectors)


def pool_word_vectors(text: bytes, word_vectors: np.ndarray) -> np.ndarray:
    """Compute a document's `POOLED_SIZE` features, which are all zero if it has no words.

    The features are the mean word vector, its L2 norm, the similarity of vectors one and two words apart, and the
    log word count. The similarities capture local word repetition, which the mean alone cannot.
    """
    bucket_ids = word_buckets(text, len(word_vectors))
    total = np.zeros(DIMENSIONS)
    similarities = np.zeros(len(_WORD_OFFSETS))
    count = max(1, len(bucket_ids))
    for start in range(0, len(bucket_ids), _WORDS_PER_BATCH):
        vectors = word_vectors.take(
            bucket_ids[start : start + _WORDS_PER_BATCH + max(_WORD_OFFSETS)], axis=0
        )
        total += vectors[:_WORDS_PER_BATCH].sum(axis=0)
        shifted_vectors = (
            vectors[offset : offset + _WORDS_PER_BATCH] for offset in _WORD_OFFSETS
        )
        similarities += [
            np.einsum("ij,ij->", vectors[: len(shifted)], shifted)
            for shifted in shifted_vectors
        ]
    return np.append(
        np.r_[total, np.linalg.norm(total), similarities] / count, np.log(count)
    ).astype(np.float32)


def word_buckets(text: bytes, num_buckets: int) -> np.ndarray:
    """Return the hash bucket of each word in `text`, in order."""
    return np.fromiter(map(zlib.crc32, _WORD.findall(text)), np.int64) % num_buckets


def _accumulate_context_vectors(
    sums: np.ndarray, bucket_ids: np.ndarray, index_dims: np.ndarray
) -> None:
    for start in range(0, len(bucket_ids), _WORDS_PER_BATCH):
        batch = bucket_ids[start : start + _WORDS_PER_BATCH + 1]
        targets = np.concatenate([batch[1:], batch[:-1]])
        neighbors = np.concatenate([batch[:-1], batch[1:]])
        flat_indices = targets[:, None] * DIMENSIONS + index_dims.take(
            neighbors, axis=0
        )
        np.add.at(sums, flat_indices.ravel(), np.tile(_SIGNS, len(targets)))


def _index_vector_dimensions(num_buckets: int) -> np.ndarray:
    """Return the distinct nonzero dimensions of each bucket's index vector, one per entry in `_SIGNS`."""
    rng = np.random.RandomState(0)
    steps = rng.randint(1, DIMENSIONS // len(_SIGNS), (num_buckets, len(_SIGNS)))
    return (
        (rng.randint(DIMENSIONS, size=(num_buckets, 1)) + steps.cumsum(axis=1))
        % DIMENSIONS
    ).astype(np.uint8)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
