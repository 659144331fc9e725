"""Tests for connected components, computed both within a task and by graph contraction."""

from collections import defaultdict
from itertools import pairwise

from videolake.operators.components import connected_components


def test_chains_stars_and_rings_form_separate_components(frame, any_skew):
    chain, ring, leaves = (
        [f"{prefix}{i}" for i in range(25)] for prefix in ("chain", "ring", "leaf")
    )
    edges = [
        *(("large", *edge) for edge in pairwise(chain)),
        *(("large", *edge) for edge in pairwise([*ring, ring[0]])),
        *(("large", leaf, "hub") for leaf in leaves),
        ("small", "a", "b"),
        ("small", "b", "a"),
        ("small", "c", "d"),
    ]
    nodes_by_component = defaultdict(list)
    for node, component in connected_components(
        frame("scope string, source string, target string", edges)
    ).collect():
        nodes_by_component[component].append(node)
    expected = [chain, ring, [*leaves, "hub"], ["a", "b"], ["c", "d"]]
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )
    assert all(component in nodes for component, nodes in nodes_by_component.items())
