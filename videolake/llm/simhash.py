"""Near-duplicate detection with SimHash (Charikar, "Similarity estimation techniques", 2002)."""

from functools import partial
from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, lower, lpad, struct

from videolake.llm.hamming_trie import find_hamming_links
from videolake.llm.rows import content_hash, pack_row_struct
from videolake.llm.tasks import apply_text_udf
from videolake.operators.components import components_by_contraction
from videolake.operators.lookup import lookup_join
from videolake.storage.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_SEED = 42
_HASHES_PER_BATCH = 16_384


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Cluster `docs` (`doc_id`, `text`) into connected components by the Hamming distance of their fingerprints.

    Returns one row per input row, including duplicates: `doc_id`, `fingerprint` in hexadecimal, `component_id`
    (the group's smallest id, null only if all its ids are) and `component_size`. Other columns are ignored.
    Null and blank texts get fingerprint zero, which is matched like any other. Long texts are never truncated.
    """
    grouped = _with_duplicate_groups(
        docs.select("doc_id", "text"), shingle_words, max_distance
    )
    return grouped.select(
        "doc_id",
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate `docs` to exactly one row per group from `near_duplicate_groups`, preserving all columns.

    Keeps the row with the smallest id (nulls last), breaking ties by content hash.
    Among rows with the same id and text, an arbitrary one is kept.
    """
    keys = {"doc_id": col("doc_id"), "content": content_hash()}
    grouped = _with_duplicate_groups(
        docs.select("doc_id", content_hash().alias("content"), "text"),
        shingle_words,
        max_distance,
    )
    is_canonical = col("first.doc_id").eqNullSafe(col("doc_id")) & (
        col("first.content") == col("content")
    )
    member_counts = (
        grouped.filter(col("component_size") > 1)
        .groupBy(*keys, is_canonical.alias("stays"))
        .count()
    )
    duplicate_keys = materialize(
        member_counts.filter(~col("stays") | (col("count") > 1)).drop("count")
    )

    packed_rows = pack_row_struct(docs, keys)
    unique_rows = lookup_join(
        packed_rows, duplicate_keys.select(*keys), list(keys), "left_anti"
    )
    canonical_copies = lookup_join(
        packed_rows,
        duplicate_keys.filter("stays").select(*keys),
        list(keys),
        "left_semi",
    )
    return unique_rows.union(canonical_copies.dropDuplicates(list(keys))).select(
        "row.*"
    )


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the signed 64-bit SimHash: the bits set in over half of the word shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Too few words yield one shorter shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, start, None)
                for start in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def _with_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Replace `text` with `fingerprint`, `component_size` and `first` (the other columns of the group's first row)."""
    id_cols = docs.drop("text").columns
    simhash = apply_text_udf(
        partial(fingerprint, shingle_words=shingle_words), "bigint"
    )
    fingerprints = materialize(docs.select(*id_cols, simhash.alias("fingerprint")))

    endpoints = (_to_hex(col_name).alias(col_name) for col_name in ("source", "target"))
    edges = materialize(
        find_hamming_links(fingerprints, max_distance).select(
            lit("corpus").alias("scope"), *endpoints
        )
    )
    components = materialize(
        components_by_contraction(edges).toDF("fingerprint", "component")
    )
    labelled = lookup_join(
        fingerprints.withColumn("fingerprint", _to_hex("fingerprint")),
        components,
        ["fingerprint"],
    )
    labelled = labelled.withColumn("component", coalesce("component", "fingerprint"))

    sort_key = struct(col("doc_id").isNull().alias("unnamed"), *id_cols)
    groups = labelled.groupBy("component").agg(
        F.min(sort_key).alias("first"), count("*").alias("size")
    )
    grouped = lookup_join(
        labelled, materialize(groups.filter(col("size") > 1)), ["component"]
    )
    return grouped.withColumns(
        {
            "first": coalesce("first", sort_key),
            "component_size": coalesce("size", lit(1)),
        }
    )


def _to_hex(col_name: str) -> Column:
    return lower(lpad(F.hex(col_name), 16, "0"))
