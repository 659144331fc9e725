"""Tests for cursor pagination and ID batching, checked against plain Python reference implementations."""

from itertools import batched
from random import Random

import pytest

from tests.comparison import assert_same_rows
from videolake.operators.batching import batch_ids
from videolake.operators.cursors import (
    BROKEN,
    COMPLETE,
    LOOP,
    explode_listed_ids,
    summarize_scans,
    walk_pages,
)

PAGES_SCHEMA = "run_id bigint, playlist_id string, page_token string, next_token string, video_ids array<string>"


def random_scan(rng: Random, length: int) -> dict[str, tuple]:
    """Generate a complete, broken or cyclic page chain, with empty pages and unreachable pages that link into it."""
    tokens = ["", *(f"{rng.choice('aB～🎻')}{i}" for i in range(1, length))]
    stop_token = rng.choice([None, None, "missing", "unreadable", rng.choice(tokens)])
    next_tokens = dict(zip(tokens, [*tokens[1:], stop_token])) | {
        "stray": rng.choice(tokens),
        "own loop": "own loop",
    }
    pages = {
        token: (next_token, rng.choices(["a", "b", None], k=rng.randrange(4)))
        for token, next_token in next_tokens.items()
    }
    return pages | {"unreadable": ("", None)}


def reference_walk(pages: dict[str, tuple]) -> tuple[list[str], str, str | None]:
    visited, token = {}, ""
    while token not in visited and pages.get(token, (None, None))[1] is not None:
        visited[token], token = True, pages[token][0]
    return (
        list(visited),
        COMPLETE if token is None else LOOP if token in visited else BROKEN,
        token,
    )


def assert_matches_reference_walk(frame, scans: list[dict]) -> None:
    rows = [
        (run_id, "p", token, *page)
        for run_id, pages in enumerate(scans)
        for token, page in pages.items()
    ]
    walked_df = walk_pages(frame(PAGES_SCHEMA, Random(0).sample(rows, len(rows))))
    expected_items, expected_summaries = [], []
    for run_id, pages in enumerate(scans):
        tokens, status, stop_token = reference_walk(pages)
        page_items = (
            (page_no, video_id)
            for page_no, token in enumerate(tokens)
            for video_id in pages[token][1]
        )
        expected_items += [
            (run_id, "p", pos, *item, status) for pos, item in enumerate(page_items)
        ]
        expected_summaries += (
            [(run_id, "p", status, len(tokens), stop_token)] if tokens else []
        )
    assert_same_rows(explode_listed_ids(walked_df), expected_items)
    assert_same_rows(summarize_scans(walked_df), expected_summaries)


def test_scans_match_reference_across_lengths_and_statuses(frame, any_skew):
    rng = Random(5)
    scans = [random_scan(rng, length) for length in [*range(1, 19), 31, 32, 33] * 3]
    assert_matches_reference_walk(
        frame, [*scans, {"no first page": (None, ["a"])}, {"": (None, None)}]
    )


@pytest.mark.parametrize("length", [8, 9])
def test_chain_length_at_iteration_boundary(frame, any_skew, length):
    tokens = ["", *map(str, range(1, length)), None]
    assert_matches_reference_walk(
        frame,
        [{token: (next_token, ["a"]) for token, next_token in zip(tokens, tokens[1:])}],
    )


def test_chain_with_thousands_of_pages(frame):
    assert_matches_reference_walk(frame, [random_scan(Random(1), 6_000)])


def test_batching_preserves_all_ids_in_order(frame):
    rng, pages, expected = Random(2), [], []
    for length in (0, 1, 49, 50, 51, 100, 120, 333):
        ids, offset = [f"v{rng.randrange(90)}" for _ in range(length)], 0
        while offset < length:
            page_size = rng.choice([0, 1, 7, 50, 130])
            pages.append((length, offset, ids[offset : offset + page_size]))
            offset += page_size
        expected += [
            (length, batch_no, len(batch), ",".join(batch))
            for batch_no, batch in enumerate(batched(ids, 50))
        ]
    pages_df = frame(
        "list int, first_pos bigint, video_ids array<string>", reversed(pages)
    )
    assert_same_rows(batch_ids(pages_df, ["list"]), expected)
