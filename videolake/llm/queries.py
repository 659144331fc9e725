"""Queries that apply the corpus operators to a lake's text tables. Each takes a SparkSession and a data directory."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    crc32,
    length,
    octet_length,
    sha2,
    size,
    zeroifnull,
)

from videolake.llm.corpus import in_fold, read_corpus_table
from videolake.llm.decontamination import flag_contaminated
from videolake.llm.language import identify_languages
from videolake.llm.packing import tokenize_and_split, pack_pieces
from videolake.llm.pseudonyms import pseudonymize
from videolake.llm.quality_classifier import MIN_SCORE, score_quality
from videolake.llm.quality_rules import apply_quality_rules
from videolake.llm.repeats import remove_repeated_spans
from videolake.llm.simhash import near_duplicate_groups
from videolake.llm.urls import ALLOW, BLOCK, UrlRule, classify_urls
from videolake.operators.lookup import lookup_join
from videolake.storage.scratch import materialize

PSEUDONYM_KEY_SETTING = "spark.videolake.pseudonymSecret"

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)

_log = logging.getLogger(__name__)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return near_duplicate_groups(_read_texts(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(1, 3)
    )
    return identify_languages(docs, docs.filter(~col("held_out"))).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, holding out the labels for a fifth of them."""
    held_out = in_fold(0, 5)
    scored = score_quality(
        _read_texts(spark, data_dir),
        read_corpus_table(spark, data_dir, "labels").filter(~held_out),
    )
    predicted = (col("score") >= MIN_SCORE).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and report the matching benchmark items."""
    return flag_contaminated(
        _read_texts(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    ).drop("text")


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text and the spans of the replaced PII."""
    return pseudonymize(_read_texts(spark, data_dir), pseudonym_key(spark)).withColumn(
        "n_replaced", size("pii_spans")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by its URL to decide whether to keep it."""
    classified = classify_urls(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "block_probability"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's substring deduplication statistics and a SHA-256 digest of the remaining text."""
    num_bytes = zeroifnull(octet_length("text")).cast("bigint")
    return remove_repeated_spans(_read_texts(spark, data_dir)).select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset of each document piece, with a checksum instead of its token ids."""
    return pack_pieces(
        tokenize_and_split(_read_texts(spark, data_dir))
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and rule results, using documents labeled high quality as trusted text."""
    docs = _read_texts(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    trusted_ids = materialize(
        labels.filter(col("quality") == 1).select("doc_id").dropna().distinct()
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated = apply_quality_rules(
        docs, lookup_join(docs, trusted_ids, ["doc_id"], "left_semi")
    )
    return evaluated.select(
        "doc_id", *count_columns, "base_failed", "kept", "log_ratio"
    )


def pseudonym_key(spark: SparkSession) -> bytes:
    """Return the session's pseudonymization key, or warn and fall back to an insecure default for trial use only."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if not key:
        _log.warning(
            "%s is not set. Anyone can undo pseudonyms made with the trial key.",
            PSEUDONYM_KEY_SETTING,
        )
    return (key or "public trial key").encode()


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
