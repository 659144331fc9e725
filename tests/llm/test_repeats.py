"""Tests for exact substring deduplication, checked against brute-force window counting."""

import hashlib
import os
import re
from collections import Counter
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import write_rows
from tests.comparison import assert_same_rows
from tests.llm.conftest import preserves_extra_columns
from tests.llm.texts import DOCS_SCHEMA, edge_case_documents, random_text
from videolake.llm import queries, repeats
from videolake.llm.anchors import find_anchor_runs
from videolake.llm.repeats import remove_repeated_spans
from videolake.llm.run_index import RunIndex, long_matches

SMALL_ALPHABET_BYTES = st.lists(st.sampled_from(b"ab\0\xff"), max_size=40).map(bytes)


def brute_force_repeats(
    texts: list[str | None], window: int
) -> list[tuple[list, bytes]]:
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[i : i + window] for data in encoded for i in range(len(data) - window + 1)
    )
    results = []
    for data in encoded:
        repeat_mask = bytearray(len(data))
        for i in range(len(data) - window + 1):
            if window_counts[data[i : i + window]] > 1:
                repeat_mask[i : i + window] = b"x" * window
        spans = [match.span() for match in re.finditer(b"x+", repeat_mask)]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_repeated in zip(data, repeat_mask)
                    if not is_repeated
                ),
            )
        )
    return results


def assert_matches_brute_force(result, rows: list[tuple], window: int) -> None:
    expected = [
        (*row, *output)
        for row, output in zip(
            rows, brute_force_repeats([text for _, text in rows], window)
        )
    ]
    assert_same_rows(
        [
            (row.doc_id, row.text, list(map(tuple, row.spans)), bytes(row.kept))
            for row in result
        ],
        expected,
    )


def make_docs_with_repeats() -> list[tuple]:
    passage = random_text(200, "passage")
    accented_text = random_text(200, "accents", "fr")
    return [
        *edge_case_documents(),
        (10, f"<{passage[:400]}>"),
        (11, f"({passage[:400]})"),
        (12, f"[{passage[500:899]}]"),
        (13, f"{{{passage[500:899]}}}"),
        (14, f"{random_text(90, 'twice')} and {random_text(90, 'twice')}"),
        (15, "z" * 400),
        (16, "y" * 401),
        (17, "tick tock " * 8000),
        (18, f"è{accented_text}è"),
        (19, f"Ĩ{accented_text}é"),
        (20, random_text(100, "halves")),
        (21, random_text(100, "halves")[:250]),
        (22, random_text(100, "halves")[250:]),
        (23, random_text(30_000, "long")[60_000:80_000].replace("ly ly ", "- ")),
    ]


def test_matches_brute_force_on_known_repeats_and_edge_cases(
    frame, with_extras, any_skew
):
    result = remove_repeated_spans(
        with_extras(
            frame(DOCS_SCHEMA, make_docs_with_repeats()), "Spans", "kept", "data"
        )
    ).collect()
    assert preserves_extra_columns(result)
    assert_matches_brute_force(result, make_docs_with_repeats(), 400)


@pytest.mark.parametrize("window", [1, 5, 12, 40])
def test_matches_brute_force_on_binary_alphabet(frame, window):
    rng = Random(window)
    rows = [
        (doc_id, "".join(rng.choices("ab", [1, window], k=rng.randrange(150))))
        for doc_id in range(30)
    ]
    assert_matches_brute_force(
        remove_repeated_spans(
            frame(DOCS_SCHEMA, rows), window, shard_bytes=300
        ).collect(),
        rows,
        window,
    )


def test_shards_stay_within_size_limit_under_skew(frame, monkeypatch):
    def bounded_long_matches(texts, copies, window):
        if sum(map(len, texts)) > 5000:
            raise MemoryError("The shard is too large.")
        return long_matches(texts, copies, window)

    monkeypatch.setattr(repeats, "long_matches", bounded_long_matches)
    rows = [
        (
            seed,
            f"{random_text(70, seed % 150)} {random_text(100, 'shared')} {random_text(70, -seed)}",
        )
        for seed in range(200)
    ]
    assert_matches_brute_force(
        remove_repeated_spans(frame(DOCS_SCHEMA, rows), shard_bytes=5000).collect(),
        rows,
        400,
    )


def test_handles_empty_input(frame):
    assert remove_repeated_spans(frame(DOCS_SCHEMA, [])).isEmpty()


def test_query_returns_digest_of_retained_bytes(spark, tmp_path):
    write_rows(tmp_path / "documents.parquet", DOCS_SCHEMA, make_docs_with_repeats())
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            sum(end - start for start, end in spans),
            len(spans),
            digest,
        )
        for (doc_id, text), (spans, retained_bytes) in zip(
            make_docs_with_repeats(),
            brute_force_repeats([text for _, text in make_docs_with_repeats()], 400),
        )
        for digest in [hashlib.sha256(retained_bytes).hexdigest()]
    ]
    assert_same_rows(queries.repeated_passages(spark, str(tmp_path)), expected)


@settings(max_examples=200)
@given(st.lists(SMALL_ALPHABET_BYTES, min_size=1, max_size=4))
def test_matching_statistics_equal_longest_common_prefix_with_other_suffixes(texts):
    suffixes = [text[i:] for text in texts for i in range(len(text) + 1)]
    expected = [
        max(
            (
                len(os.path.commonprefix([suffix, other]))
                for other in suffixes[:i] + suffixes[i + 1 :]
            ),
            default=0,
        )
        for i, suffix in enumerate(suffixes)
    ]
    assert RunIndex(texts).matching_statistics().tolist() == expected


def test_index_stays_compact_for_near_duplicate_texts():
    versions = [f"{random_text(500, 'text')} {i}".encode() for i in range(50)]
    assert len(RunIndex(versions).borders) < 1.5 * len(RunIndex(versions[:1]).borders)


@settings(max_examples=100)
@given(SMALL_ALPHABET_BYTES, st.integers(1, 12), st.integers(1, 12))
def test_each_window_is_in_one_run_with_context_independent_anchor(
    text, window, num_candidates
):
    num_candidates = min(num_candidates, window)
    runs = find_anchor_runs(text, window, num_candidates)
    starts = range(len(text) - window + 1)
    expected = [
        (i, next(find_anchor_runs(text[i : i + window], window, num_candidates))[0])
        for i in starts
    ]
    assert [
        (i, anchor) for anchor, start, end, _ in runs for i in range(start, end)
    ] == expected
