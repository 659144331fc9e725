"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data lake directory. Its result is
materialized to shared storage before the next stage reads it, so executor loss never recomputes a finished stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from videolake.llm.cli import main
from videolake.llm.corpus import read_corpus_table
from videolake.llm.decontamination import drop_contaminated
from videolake.llm.packing import tokenize_and_split, pack_pieces
from videolake.llm.pseudonyms import pseudonymize
from videolake.llm.quality_classifier import filter_by_quality_score
from videolake.llm.queries import pseudonym_key
from videolake.llm.simhash import drop_near_duplicates
from videolake.storage.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the `labels` table."""
    return filter_by_quality_score(docs, read_corpus_table(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest ID in each group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the `benchmark` table."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms. Text length is preserved, so `n_chars` remains valid."""
    return pseudonymize(docs, pseudonym_key(spark), with_spans=False)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and split documents, then pack the pieces into sequences with their token IDs and checksums."""
    pieces = tokenize_and_split(docs).withColumn("ids_crc32", crc32("ids"))
    return pack_pieces(pieces).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("pii_pseudonyms", hide_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table. See each operator for how it handles nulls, duplicates and ties."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    main({"run": run})
