"""End-to-end and per-stage edge-case tests for the corpus pipeline. The card number is synthetic."""

from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.builders import write_rows
from tests.llm.conftest import preserves_extra_columns
from tests.llm.texts import junk, edge_case_documents, random_text
from videolake.llm.cli import main
from videolake.llm.corpus import TABLES, read_corpus_table
from videolake.llm.tokens import default_tokenizer_path
from videolake.storage.scratch import materialize

CARD = "4111111111111111"
CLEAN = [(100 + seed, random_text(100 + 3 * seed, seed)) for seed in range(100)]
JUNK = [(300 + seed, junk(100 + 5 * seed, seed)) for seed in range(60)]


def write_corpus(lake_dir: Path, documents: list[tuple]) -> str:
    tables = {
        "documents": [
            (doc_id, text, None, "made up", text and len(text) or 0)
            for doc_id, text in documents
        ],
        "labels": [
            (doc_id, int(doc_id < 300), None) for doc_id, _ in CLEAN[:70] + JUNK[:40]
        ],
        "benchmark": [(1, random_text(30, "question"))],
    }
    for name, rows in tables.items():
        write_rows(lake_dir / f"{name}.parquet", TABLES[name], rows)
    return str(lake_dir)


def test_packs_only_clean_deduplicated_documents_with_pii_pseudonymized(
    spark, tmp_path
):
    duplicates = [(400, CLEAN[0][1]), (401, CLEAN[99][1] + " th")]
    contaminated_doc = (402, f"{random_text(150, 402)} {random_text(30, 'question')}")
    pii_doc = (403, f"{random_text(150, 403)} {CARD}")
    pieces = corpus_pipeline.run(
        spark,
        write_corpus(tmp_path, [*CLEAN, *JUNK, *duplicates, contaminated_doc, pii_doc]),
    ).collect()
    decode = Tokenizer.from_file(default_tokenizer_path()).decode
    packed_texts = {
        piece.doc_id: decode(np.frombuffer(piece.ids, "<u4")[:-1].tolist())
        for piece in pieces
    }
    pseudonymized = packed_texts.pop(403)
    assert packed_texts == dict(CLEAN)
    assert (
        pseudonymized[:-16] == pii_doc[1][:-16]
        and pseudonymized[-16:].isdigit()
        and pseudonymized[-16:] != CARD
    )


@pytest.mark.parametrize("rows", [edge_case_documents(), []], ids=["odd", "empty"])
@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_cases_and_preserves_schema(
    spark, tmp_path, with_extras, name, rows
):
    lake = write_corpus(tmp_path, rows)
    docs_df = with_extras(
        read_corpus_table(spark, lake, "documents"),
        "score",
        "pii_spans",
        "fingerprint",
        "length",
    )
    result_df = materialize(dict(corpus_pipeline.STAGES)[name](spark, docs_df, lake))
    assert result_df.isEmpty() == (not rows)
    if name != corpus_pipeline.STAGES[-1][0]:
        assert result_df.dtypes == docs_df.dtypes and preserves_extra_columns(
            result_df.collect()
        )


def test_cli_writes_packed_pieces(spark, sample_lake, tmp_path):
    main(
        {"run": corpus_pipeline.run},
        ["run", "--lake", sample_lake, "--output", str(tmp_path / "packed")],
    )
    packed_doc_count = (
        spark.read.parquet(str(tmp_path / "packed")).filter("piece = 0").count()
    )
    assert (
        0.7
        < packed_doc_count / read_corpus_table(spark, sample_lake, "documents").count()
        < 0.9
    )
