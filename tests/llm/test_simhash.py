"""Tests for SimHash near-duplicate grouping, checked against an all-pairs comparison of reference fingerprints."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash

from tests.comparison import assert_same_rows
from tests.llm.conftest import preserves_extra_columns
from tests.llm.texts import DOCS_SCHEMA, edge_case_documents, random_text, words
from videolake.llm.hamming_trie import (
    compute_error_budgets,
    find_hamming_links,
    traverse_subtries,
)
from videolake.llm.simhash import drop_near_duplicates, near_duplicate_groups


def reference_fingerprint(text: str | None) -> int:
    tokens = re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(tokens[i : i + 4]) for i in range(max(len(tokens) - 3, bool(tokens)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return components


def brute_force_links(fingerprints, max_distance: int) -> list[tuple[int, int]]:
    return [
        (src, dst)
        for src, dst in combinations(fingerprints, 2)
        if ((src ^ dst) % 2**64).bit_count() <= max_distance
    ]


def make_nearby_fingerprints(
    count: int, seed: int, bits=range(64), max_flips: int = 6
) -> list[int]:
    """Generate signed 64-bit fingerprints by flipping a few bits of previously generated ones."""
    rng = Random(seed)
    values = [rng.getrandbits(64)]
    for _ in range(count):
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(1, max_flips)))
        )
    return sorted({value - (value >> 63 << 64) for value in values})


def corpus() -> list[tuple]:
    edited_words = words(400, "base")
    revisions = []
    for step in range(25):
        edited_words[step * 16] = f"edit{step}"
        revisions.append((200 - step, " ".join(edited_words)))
    normalization_cases = [
        (20, "A b\tC  d\ne"),
        (21, "a B c D E"),
        (22, "É b c d e"),
        (23, "é b c d e"),
        (24, "a b"),
    ]
    return [
        *edge_case_documents(),
        *revisions,
        *normalization_cases,
        *((30 + seed, random_text(60, seed)) for seed in range(20)),
    ]


def expected_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = find_components(fingerprints, brute_force_links(set(fingerprints), 4))
    expected = []
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        member_ids = [
            member_id
            for (member_id, _), value in zip(rows, fingerprints)
            if value in groups[fingerprint]
        ]
        expected.append(
            (
                doc_id,
                f"{fingerprint:016x}",
                min(set(member_ids) - {None}, default=None),
                len(member_ids),
            )
        )
    return expected


def test_groups_match_brute_force(frame, with_extras, any_skew):
    expected = expected_groups(corpus())
    assert max(size for *_, size in expected) > 10
    assert_same_rows(
        near_duplicate_groups(
            with_extras(frame(DOCS_SCHEMA, corpus()), "fingerprint", "first")
        ),
        expected,
    )


def test_deduplication_keeps_only_first_row_per_group(frame, with_extras, any_skew):
    docs_df = with_extras(frame(DOCS_SCHEMA, corpus()), "stays")
    deduplicated_df = drop_near_duplicates(docs_df)
    rows = deduplicated_df.collect()
    assert deduplicated_df.columns == docs_df.columns and preserves_extra_columns(rows)
    first_ids = {
        (fingerprint if first_id == 7 else first_id): first_id
        for _, fingerprint, first_id, _ in expected_groups(corpus())
    }
    assert_same_rows([row[:1] for row in rows], zip(first_ids.values()))


def test_handles_empty_input(frame):
    assert (
        near_duplicate_groups(frame(DOCS_SCHEMA, [])).isEmpty()
        and drop_near_duplicates(frame(DOCS_SCHEMA, [])).isEmpty()
    )


@pytest.mark.parametrize(
    "distance, keys_per_walk", [(0, 1000), (1, 1000), (4, 1000), (7, 1000), (4, 40)]
)
def test_trie_join_components_match_brute_force(frame, distance, keys_per_walk):
    fingerprints = [
        *make_nearby_fingerprints(300, 1),
        *make_nearby_fingerprints(60, 2),
        0,
        15,
        -1,
        -(2**63),
    ]
    edges = find_hamming_links(
        frame("fingerprint bigint", zip(fingerprints * 2)), distance, keys_per_walk
    ).collect()
    assert find_components(fingerprints, edges) == find_components(
        fingerprints, brute_force_links(fingerprints, distance)
    )


def test_trie_error_budgets_cover_all_four_bit_error_patterns():
    starts = [0, 12, 25, 38, 51]
    budgets = compute_error_budgets(starts)
    error_positions = np.array(list(combinations(range(64), 4)))
    depths = [np.sort((error_positions - start) % 64, axis=1) + 1 for start in starts]
    assert np.any(
        [
            (budget[depth] >= [1, 2, 3, 4]).all(axis=1)
            for budget, depth in zip(budgets, depths)
        ],
        axis=0,
    ).all()


def test_dense_cluster_yields_linear_edge_count():
    assert (
        len(
            list(
                traverse_subtries(
                    [(0, list(range(16_384)))],
                    12,
                    compute_error_budgets([0, 12, 25, 38, 51]),
                )
            )
        )
        == 16_383
    )
