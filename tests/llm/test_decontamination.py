"""Tests for benchmark decontamination, checked against a brute-force sliding-window search."""

import re
from itertools import combinations
from random import Random

import pytest

from tests.comparison import assert_same_rows
from tests.llm.conftest import preserves_extra_columns
from tests.llm.texts import DOCS_SCHEMA, edge_case_documents, random_text, words
from videolake.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


def brute_force_overlaps(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    overlaps = []
    for doc_id, text in docs:
        for item_id, item in items:
            doc_words, item_words = re.findall(r"\w+", text), re.findall(r"\w+", item)
            for shift in range(
                -len(doc_words),
                len(item_words) if len(item_words) >= 6 else -len(doc_words),
            ):
                matches = [
                    i
                    for i, word in enumerate(doc_words)
                    if 0 <= i + shift < len(item_words)
                    and item_words[i + shift] == word
                ]
                windows = (
                    [i for i in matches if start <= i < start + 13] for start in matches
                )
                positions = [
                    i
                    for window in windows
                    if len(window) >= min(10, len(item_words))
                    for i in window
                ]
                if positions:
                    overlaps.append(
                        (
                            doc_id,
                            item_id,
                            min(positions),
                            max(positions) + 1,
                            min(positions) + shift,
                        )
                    )
    return overlaps


def make_edited_passages() -> tuple[list[tuple], list[tuple]]:
    rng = Random(0)
    items = [
        (size, " ".join(rng.choices("abcde", k=size)))
        for size in (3, 5, 6, 9, 11, 13, 20, 40)
    ]
    docs = []
    for doc_id in range(80):
        passage = [
            word if rng.random() < 0.85 else "x"
            for word in rng.choice(items)[1].split()
        ]
        padding = [rng.choices("abcde", k=rng.randrange(8)) for _ in range(2)]
        docs.append(
            (doc_id, " ".join(padding[0] + passage[rng.randrange(3) :] + padding[1]))
        )
    return docs, items


def test_overlaps_match_brute_force_on_edited_passages(frame, any_skew):
    docs, items = make_edited_passages()
    expected = brute_force_overlaps(docs, items)
    assert len(expected) > 20
    assert_same_rows(
        find_overlaps(frame(DOCS_SCHEMA, docs), frame(BENCHMARK_SCHEMA, items)).drop(
            "content"
        ),
        expected,
    )


def test_finds_passages_shared_by_items_at_different_offsets(frame, any_skew):
    docs, items = make_edited_passages()
    items += [
        (100 + item_id, f"{'y ' * (item_id % 3)}{text}") for item_id, text in items[:-1]
    ] + [(None, "a " * 25)]
    docs += [(None, "a " * 30), (80, "")]
    overlaps_df = find_overlaps(
        frame(DOCS_SCHEMA, docs * 2),
        frame(BENCHMARK_SCHEMA, items * 2),
        OverlapRule(max_comparisons=1),
    )
    assert_same_rows(overlaps_df.drop("content"), brute_force_overlaps(docs, items))


def test_common_phrases_do_not_cause_join_explosion(frame):
    def add_context(phrase: str, seed: object) -> str:
        return f"{random_text(8, f'before {seed}')} only{seed} here{seed} {phrase} and{seed} not{seed} in{seed} others{seed}"

    common_phrase = "which of the following is true"
    template = "choose exactly one of the four options that are given below"
    items = [
        (
            item_id,
            add_context(template if item_id % 2 else common_phrase, f"item{item_id}"),
        )
        for item_id in range(2000)
    ]
    docs = [
        (doc_id, f"x x x x {template if doc_id % 3 else common_phrase} doc{doc_id}")
        for doc_id in range(9000)
    ]
    clean_df = drop_contaminated(
        frame(DOCS_SCHEMA, [*docs, (-1, items[0][1])]), frame(BENCHMARK_SCHEMA, items)
    )
    assert_same_rows(clean_df, docs[::3])


@pytest.mark.parametrize("max_comparisons", [0, 8])
def test_matching_tolerates_three_substitutions_but_not_four(frame, max_comparisons):
    item = [f"w{i}" for i in range(13)]
    edits = [
        positions for count in (3, 4) for positions in combinations(range(13), count)
    ]
    docs = [
        (
            len(positions),
            " ".join("x" if i in positions else word for i, word in enumerate(item)),
        )
        for positions in edits
    ]
    rule = OverlapRule(max_comparisons=max_comparisons)
    flagged_df = flag_contaminated(
        frame(DOCS_SCHEMA, docs), frame(BENCHMARK_SCHEMA, [(1, " ".join(item))]), rule
    )
    assert_same_rows(
        flagged_df.groupBy("doc_id", "contaminated").count(),
        [(3, True, 286), (4, False, 715)],
    )


def test_handles_edge_case_documents(frame, with_extras, any_skew):
    suffix = ", ".join(words(30_000, "long")[-20:]).upper()
    items_df = frame(
        BENCHMARK_SCHEMA,
        [
            (2, suffix),
            (2, suffix),
            (1, suffix),
            (None, random_text(15, "no id")),
            (3, None),
            (4, ""),
        ],
    )
    docs_df = with_extras(
        frame(DOCS_SCHEMA, edge_case_documents()), "contaminated", "item_id"
    )
    flagged = flag_contaminated(docs_df, items_df).collect()
    assert len(flagged) == len(edge_case_documents()) and preserves_extra_columns(
        flagged
    )
    matches = [
        (row.doc_id, row.item_ids, row.overlap_words)
        for row in flagged
        if row.contaminated
    ]
    assert_same_rows(matches, [(6, [1, 2], 20), (None, [], 15)])
    clean_df = drop_contaminated(docs_df, items_df)
    assert clean_df.columns == docs_df.columns
    assert_same_rows(
        clean_df.select("doc_id", "text"),
        [row[:2] for row in flagged if not row.contaminated],
    )


def test_handles_empty_documents_or_benchmark(frame):
    assert flag_contaminated(
        frame(DOCS_SCHEMA, []), frame(BENCHMARK_SCHEMA, [(1, random_text(20, 1))])
    ).isEmpty()
    assert_same_rows(
        flag_contaminated(frame(DOCS_SCHEMA, [(1, "a")]), frame(BENCHMARK_SCHEMA, [])),
        [(1, "a", False, [], 0)],
    )


def test_rejects_masks_that_could_miss_a_window():
    with pytest.raises(ValueError, match="No mask survives"):
        OverlapRule(masks=("11111",))
