"""Tests that sequence packing preserves every token and fills sequences efficiently."""

import os
import zlib
from collections import defaultdict
from itertools import accumulate, combinations, permutations
from pathlib import Path
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.builders import write_rows
from tests.comparison import assert_same_rows
from tests.llm.conftest import preserves_extra_columns
from tests.llm.texts import DOCS_SCHEMA, edge_case_documents, random_text
from videolake.llm import bins, queries
from videolake.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from videolake.llm.tokens import default_tokenizer_path, load_encoder


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encode():
    return load_encoder(Path(default_tokenizer_path()).read_text(encoding="utf-8"))


def assert_contiguous(pieces: list, capacity: int) -> int:
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert (*offsets, sum(lengths)) == tuple(
            accumulate(lengths, initial=0)
        ) and sum(lengths) <= capacity
    return len(sequences)


def test_query_packs_every_token_exactly_once(spark, tmp_path, plain_ids):
    boundary_docs = [(20, " a" * 2047), (21, " a" * 2048), (22, " a" * 4095)]
    rows = [
        *edge_case_documents(),
        *boundary_docs,
        *((100 + seed, random_text(seed * 3, seed)) for seed in range(200)),
    ]
    write_rows(tmp_path / "documents.parquet", DOCS_SCHEMA, rows)
    expected = []
    for doc_id, text in rows:
        token_ids = np.array([*plain_ids(text), 0], "<u4")
        starts = [0, *range(len(token_ids) % 2048 or 2048, len(token_ids), 2048)]
        for piece_index, (start, chunk) in enumerate(
            zip(starts, np.split(token_ids, starts[1:]))
        ):
            expected.append(
                (doc_id, piece_index, start, len(chunk), zlib.crc32(chunk.tobytes()))
            )
    pieces = queries.packed_pieces(spark, str(tmp_path)).collect()
    assert_same_rows([piece[:5] for piece in pieces], expected)
    assert assert_contiguous(pieces, 2048) == -(
        -sum(piece.length for piece in pieces) // 2048
    )


def test_unpacking_sequences_recovers_document_tokens(
    frame, with_extras, plain_ids, any_skew
):
    rows = [(seed, random_text(seed % 20, seed)) for seed in range(150)]
    pieces_df = tokenize_and_split(
        with_extras(frame(DOCS_SCHEMA, rows), "piece", "ids"), capacity=64, end_id=50256
    )
    unpacked = []
    for sequence in assemble_sequences(
        pack_pieces(pieces_df, 64, pieces_per_shard=40)
    ).collect():
        chunks = np.split(
            np.frombuffer(sequence.ids, "<u4"), np.cumsum(sequence.lengths)
        )
        unpacked += [
            (doc_id, chunk.tolist()) for doc_id, chunk in zip(sequence.doc_ids, chunks)
        ]
    assert_same_rows(
        unpacked, [(doc_id, [*plain_ids(text), 50256]) for doc_id, text in rows]
    )


def test_rows_with_invalid_length_get_null_sequence_id(frame, with_extras):
    pieces_df = with_extras(
        frame("length bigint", zip([None, 0, 11, 10, 5, 5, 5])), "offset", "shard"
    )
    packed = pack_pieces(pieces_df, 10).collect()
    assert preserves_extra_columns(packed)
    assert {row.length for row in packed if row.sequence_id is None} == {None, 0, 11}
    assert (
        assert_contiguous([row for row in packed if row.sequence_id is not None], 10)
        == 3
    )


def test_handles_empty_input(frame):
    assert assemble_sequences(
        pack_pieces(tokenize_and_split(frame(DOCS_SCHEMA, [])))
    ).isEmpty()


def test_local_search_uses_fewer_bins_than_best_fit():
    lengths = [Random(seed).randint(200, 500) for seed in range(600)]
    packers = (bins.best_fit_decreasing, bins.pack)
    baseline_waste, waste = (
        len(packer(lengths, 1000)) - sum(lengths) / 1000 for packer in packers
    )
    assert waste < baseline_waste / 2
    assert [len(packer([5, 4, 4, 3, 2, 2], 10)) for packer in packers] == [3, 2]


@settings(max_examples=200)
@given(st.lists(st.integers(1, 20), max_size=14))
def test_local_search_reaches_local_optimum(lengths):
    packed = bins.improve_packing([[item] for item in range(len(lengths))], lengths, 20)
    lengths_by_bin = [[lengths[item] for item in items] for items in packed]
    assert sorted(sum(packed, [])) == list(range(len(lengths))) and all(
        sum(sizes) <= 20 for sizes in lengths_by_bin
    )
    if len(packed) > -(-sum(lengths) // 20):
        for bin_a, bin_b in permutations(lengths_by_bin, 2):
            subset_sums = [
                sum(subset)
                for count in range(3)
                for subset in combinations(bin_a, count)
            ]
            for delta in (
                incoming - outgoing for incoming in bin_b for outgoing in subset_sums
            ):
                max_load = max(sum(bin_a) + delta, sum(bin_b) - delta)
                assert max_load > 20 or max_load <= max(sum(bin_a), sum(bin_b))


@settings(max_examples=300)
@given(
    st.lists(
        st.text(max_size=4)
        | st.sampled_from(
            [" ", "\n", "\u00a0", "\x1c", "'s", "'", "<|endoftext|>", "12"]
        )
    )
)
def test_fast_encoder_matches_reference_tokenizer(encode, plain_ids, parts):
    assert encode("".join(parts)).tolist() == plain_ids("".join(parts))


def test_encodes_very_long_whitespace_run(encode, plain_ids):
    text = " " * 1_100_000 + "a"
    assert encode(text).tolist() == plain_ids(text)


def test_supports_other_tokenizer_types():
    path = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    expected = (
        Tokenizer.from_file(str(path))
        .encode("Two  Words", add_special_tokens=False)
        .ids
    )
    assert (
        load_encoder(path.read_text(encoding="utf-8"))("Two  Words").tolist()
        == expected
    )
