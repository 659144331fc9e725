"""Tests for language identification on held-out and edge-case documents."""

import zlib

import pytest
from pyspark.sql.functions import avg, col

from tests.builders import write_rows
from tests.comparison import assert_same_rows
from tests.llm.conftest import preserves_extra_columns
from tests.llm.texts import DOCS_SCHEMA, SYLLABLES, edge_case_documents, random_text
from videolake.llm import queries
from videolake.llm.corpus import read_corpus_table
from videolake.llm.language import identify_languages

EXAMPLES_SCHEMA = "text string, lang string"


def examples(count: int = 20) -> list[tuple[str, str]]:
    return [
        (random_text(40 + seed, seed, lang), lang)
        for lang in SYLLABLES
        for seed in range(count)
    ]


def test_held_out_accuracy(spark, medium_lake):
    predictions_df = queries.document_languages(spark, medium_lake).filter("held_out")
    joined_df = predictions_df.join(
        read_corpus_table(spark, medium_lake, "documents"), "doc_id"
    )
    assert (
        joined_df.agg(avg((col("lang") == col("lang_pred")).cast("int"))).first()[0]
        >= 0.98
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    def is_held_out(doc_id: int) -> bool:
        return zlib.crc32(str(doc_id).encode()) % 3 == 1

    rows = [
        (doc_id, text, "leaked" if is_held_out(doc_id) else lang)
        for doc_id, (text, lang) in enumerate(examples())
    ]
    write_rows(tmp_path / "documents.parquet", f"{DOCS_SCHEMA}, lang string", rows)
    expected = [
        (doc_id, is_held_out(doc_id), lang)
        for doc_id, (_, lang) in enumerate(examples())
    ]
    assert_same_rows(
        queries.document_languages(spark, str(tmp_path)).drop("score"), expected
    )


def test_handles_edge_case_documents(frame, with_extras):
    rows = [
        *edge_case_documents(),
        (8, "12 ½ ²!"),
        (9, f"{random_text(300, 1, 'fr')} {random_text(5000, 1, 'de')}"),
    ]
    train_df = frame(
        EXAMPLES_SCHEMA,
        [*examples(), *examples(1) * 500, (None, "xx"), ("123", "xx"), ("words", None)],
    )
    docs_df = with_extras(frame(DOCS_SCHEMA, rows), "Score", "lang")
    result = identify_languages(docs_df, train_df, examples_per_language=15).collect()
    assert len(result) == len(rows) and preserves_extra_columns(result)
    for row in result:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            (row.lang_pred in SYLLABLES and 0 < row.score <= 1)
            if has_letter
            else row[-2:] == ("und", 0)
        )
    long_text_predictions = {
        (row.doc_id, row.lang_pred) for row in result if row.doc_id in (6, 7, 9)
    }
    assert long_text_predictions == {(6, "en"), (7, "en"), (9, "de")}


def test_identifies_languages_with_and_without_a_family(frame):
    docs_df = frame(
        EXAMPLES_SCHEMA, [(random_text(8, "new", lang), lang) for lang in SYLLABLES]
    )
    result_df = identify_languages(
        docs_df, frame(EXAMPLES_SCHEMA, examples()), {"some": "de en fr"}
    )
    assert all(row.lang == row.lang_pred for row in result_df.collect())


def test_handles_minimal_training_data_and_empty_input(frame):
    docs_df = frame(DOCS_SCHEMA, [(1, "a")])
    assert_same_rows(
        identify_languages(docs_df, frame(EXAMPLES_SCHEMA, [])), [(1, "a", "und", 0.0)]
    )
    assert_same_rows(
        identify_languages(docs_df, frame(EXAMPLES_SCHEMA, [("b", "en")])),
        [(1, "a", "en", 1.0)],
    )
    assert identify_languages(
        frame(DOCS_SCHEMA, []), frame(EXAMPLES_SCHEMA, examples(2))
    ).isEmpty()


def test_rejects_model_too_large_to_broadcast(frame):
    with pytest.raises(ValueError, match="families"):
        identify_languages(
            frame(DOCS_SCHEMA, []),
            frame(EXAMPLES_SCHEMA, [("a", f"x{i}") for i in range(70)]),
        )
