"""Tests for the quality classifier and quality rules. The low-quality samples are deliberately corrupted."""

import math
import re
import zlib
from collections import Counter
from operator import itemgetter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.builders import write_rows
from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm.conftest import preserves_extra_columns
from tests.llm.texts import DOCS_SCHEMA, junk, edge_case_documents, random_text
from videolake.llm import queries
from videolake.llm.corpus import read_corpus_table
from videolake.llm.network import fit_network, fit_temperature
from videolake.llm.quality_classifier import filter_by_quality_score, score_quality
from videolake.llm.quality_rules import apply_quality_rules, text_statistics
from videolake.llm.random_indexing import learn_word_vectors, word_buckets

LABELS_SCHEMA = "doc_id bigint, quality int"
GOOD_DOCS = [(100 + seed, random_text(60 + seed, seed)) for seed in range(160)]
BAD_DOCS = [(500 + seed, junk(60 + seed, seed)) for seed in range(80)]
TRUE_LABELS = [
    *((doc_id, 1) for doc_id, _ in GOOD_DOCS),
    *((doc_id, 0) for doc_id, _ in BAD_DOCS),
]


def plain_statistics(text: str | None) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0d]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_held_out_accuracy(spark, medium_lake):
    scores_df = queries.quality_scores(spark, medium_lake).filter("held_out")
    rows = scores_df.join(
        read_corpus_table(spark, medium_lake, "labels"), "doc_id"
    ).collect()
    assert np.mean([row.predicted == row.quality for row in rows]) >= 0.97
    assert np.mean([(row.score - row.quality) ** 2 for row in rows]) <= 0.02


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    results = []
    for held_out_label in (0, 1):
        lake = tmp_path / str(held_out_label)
        labels = [
            (doc_id, label if zlib.crc32(str(doc_id).encode()) % 5 else held_out_label)
            for doc_id, label in TRUE_LABELS
        ]
        write_rows(lake / "documents.parquet", DOCS_SCHEMA, GOOD_DOCS + BAD_DOCS)
        write_rows(lake / "labels.parquet", LABELS_SCHEMA, labels)
        results.append(queries.quality_scores(spark, str(lake)).collect())
    assert_same_rows(*results)
    assert_same_rows([(row.doc_id, row.predicted) for row in results[0]], TRUE_LABELS)


def test_scores_and_filters_edge_case_documents(frame, with_extras):
    docs_df = with_extras(
        frame(DOCS_SCHEMA, [*edge_case_documents(), *GOOD_DOCS, *BAD_DOCS]),
        "score",
        "quality",
    )
    labels_df = frame(
        LABELS_SCHEMA,
        [
            *TRUE_LABELS[::3],
            *TRUE_LABELS[::3],
            (None, 0),
            (6, None),
            (4, 0),
            (4, 1),
            (999, 0),
        ],
    )
    scored = score_quality(docs_df, labels_df).collect()
    assert (
        len(scored) == docs_df.count()
        and preserves_extra_columns(scored)
        and all(0 <= row.score <= 1 for row in scored)
    )
    assert len({row.score for row in scored if not (row.text or "").strip()}) == 1
    filtered_df = filter_by_quality_score(docs_df, labels_df)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(
        filtered_df.select("doc_id", "score"),
        [(row.doc_id, "extra") for row in scored if row.score >= 0.3],
    )


def test_scoring_handles_empty_labels_or_documents(frame):
    assert_same_rows(
        score_quality(frame(DOCS_SCHEMA, [(1, "a b")]), frame(LABELS_SCHEMA, [])),
        [(1, "a b", 0.5)],
    )
    assert (
        score_quality(
            frame(DOCS_SCHEMA, GOOD_DOCS[:3]), frame(LABELS_SCHEMA, TRUE_LABELS[:1])
        )
        .filter("score < 0.5")
        .isEmpty()
    )
    assert score_quality(
        frame(DOCS_SCHEMA, []), frame(LABELS_SCHEMA, TRUE_LABELS)
    ).isEmpty()


def test_words_in_same_context_get_similar_vectors(frame):
    texts = [
        "feed the cat daily",
        "feed the dog daily",
        "solve an integral exactly",
        random_text(200, 1),
    ]
    vectors = learn_word_vectors(frame(DOCS_SCHEMA, enumerate(texts)))
    cat, dog, integral = vectors[word_buckets(b"cat dog integral", len(vectors))]
    assert cat @ dog > cat @ integral + 0.2


def test_network_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(0).uniform(-1, 1, (1500, 2))
    labels = (points.prod(axis=1) > 0).astype(float)
    network = fit_network(points[:1000], labels[:1000])
    assert np.mean((network.probabilities(points[1000:]) > 0.5) == labels[1000:]) > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < 1 / (1 + np.exp(-logits))).astype(float)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.06)


@given(
    st.lists(
        st.none() | st.text("ab1é🎻#<\u00a0\x00    \n\n\r\v", max_size=60), min_size=30
    )
)
def test_text_statistics_match_python_reference(evaluate, texts):
    texts = [*texts, "a a a a", "a b c a b c1 a b c", "x\nx\nx\r\n \n \n"]
    assert list(map(tuple, evaluate(text_statistics, texts))) == list(
        map(plain_statistics, texts)
    )


def test_rules_keep_prose_and_reject_low_quality_text(frame, with_extras):
    unique_words = [f"w{i}" for i in range(50)]
    boundary_docs = [
        (10, " ".join(unique_words[:49])),
        (11, " ".join(unique_words + ["a"] * 50)),
        (12, " ".join(unique_words + ["a"] * 51)),
    ]
    docs_df = with_extras(
        frame(
            DOCS_SCHEMA, [*edge_case_documents(), *boundary_docs, *GOOD_DOCS, *BAD_DOCS]
        ),
        "kept",
        "N_WORDS",
        "log_ratio",
    )
    result_df = apply_quality_rules(
        docs_df, frame(DOCS_SCHEMA, [*GOOD_DOCS[::2], (1, None)])
    )
    rows = result_df.collect()
    assert (
        len(rows) == docs_df.count()
        and preserves_extra_columns(rows)
        and "Python" not in get_physical_plan(result_df)
    )
    get_counts = itemgetter(
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert all(get_counts(row) == plain_statistics(row.text) for row in rows)
    assert {
        row.doc_id: row.base_failed for row in rows if row.doc_id in (10, 11, 12)
    } == {10: 1, 11: 0, 12: 1}
    assert not any(row.kept and row.base_failed for row in rows)
    assert_same_rows(
        [(row.doc_id, int(row.kept)) for row in rows if (row.doc_id or 0) >= 100],
        TRUE_LABELS,
    )


def test_log_ratio_is_mean_of_smoothed_ngram_log_ratios(frame):
    def extract_ngrams(text: str) -> list:
        return [*text.split(), *zip([None, *text.split()], text.split())]

    texts = ["a b " * 30, "a c c " * 20]
    raw = Counter(extract_ngrams(texts[0]) + extract_ngrams(texts[1]))
    trusted = Counter(extract_ngrams(texts[0]))
    weights = {
        ngram: math.log(
            (trusted[ngram] + 10) / (raw[ngram] * trusted.total() / raw.total() + 10)
        )
        for ngram in raw
    }
    result_df = apply_quality_rules(
        frame(DOCS_SCHEMA, enumerate(texts)), frame(DOCS_SCHEMA, [(0, texts[0])])
    )
    for row in result_df.collect():
        assert row.log_ratio == pytest.approx(
            np.mean([weights[ngram] for ngram in extract_ngrams(row.text)]), abs=1e-3
        )


def test_rules_handle_empty_trusted_corpus_or_documents(frame):
    result_df = apply_quality_rules(
        frame(DOCS_SCHEMA, GOOD_DOCS[:1]), frame(DOCS_SCHEMA, []), min_log_ratio=0
    )
    assert_same_rows(result_df.select("log_ratio", "kept"), [(0.0, True)])
    assert apply_quality_rules(
        frame(DOCS_SCHEMA, []), frame(DOCS_SCHEMA, GOOD_DOCS)
    ).isEmpty()
