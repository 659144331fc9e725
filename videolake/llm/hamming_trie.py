"""Self-join of 64-bit fingerprints by Hamming distance, implemented as a traversal of node pairs in a binary trie.

The traversal descends two nodes together, counts the bits in which their prefixes differ, and prunes a pair once
that count exceeds the error budget. A single trie would have to allow all `k` errors from the root, pairing each
node with thousands of others. Instead, the bits are split into `k + 1` blocks with one trie per block, keyed on
the fingerprint rotated to start at that block. By the cycle lemma, two fingerprints within distance `k` have at
least one rotation with no errors in the first block, at most one in the first two, and so on. The budget can
therefore start at zero and grow by one per block without missing any matches.

Spark traverses the upper levels with joins. Once a node pair covers few enough keys, it is finished in one task.
"""

from collections.abc import Iterator, Sequence
from functools import cache, reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    call_function,
    col,
    collect_list,
    count,
    explode,
    lit,
    posexplode,
    shiftrightunsigned,
    struct,
    when,
)

from videolake.llm.tasks import batched_by_size, map_rows
from videolake.operators.lookup import lookup_join
from videolake.storage.scratch import materialize

FINGERPRINT_BITS = 64
KEYS_PER_WALK = 16_384

_LEVELS_PER_JOIN = 4
_PAIRS_PER_STEP = 100_000


def find_hamming_links(
    fingerprints: DataFrame, max_distance: int, keys_per_walk: int = KEYS_PER_WALK
) -> DataFrame:
    """Return edges (`source`, `target`) that span the connected components of the `fingerprint` similarity graph.

    Two values are linked if they differ in at most `max_distance` bits. Each traversal emits a spanning forest of
    the links it finds, so the edge count of a dense cluster is linear in its size instead of quadratic.
    `keys_per_walk` bounds memory use per task and does not affect the components.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS or keys_per_walk < 2:
        raise ValueError(
            f"max_distance must be from 0 to {FINGERPRINT_BITS - 1}, and keys_per_walk at least 2."
        )
    block_starts = [
        FINGERPRINT_BITS * block // (max_distance + 1)
        for block in range(max_distance + 1)
    ]
    budgets = compute_error_budgets(block_starts)
    rotations = array(
        *(_rotate_left(col("fingerprint"), lit(start)) for start in block_starts)
    )
    distinct_fingerprints = materialize(fingerprints.select("fingerprint").distinct())
    keys = distinct_fingerprints.select(posexplode(rotations).alias("trie", "key"))

    # The first block allows no errors, so down to this depth each node is paired only with itself.
    depth = FINGERPRINT_BITS // len(block_starts)
    nodes = _count_keys_per_node(keys, depth).filter(col("size") > 1)
    pairs = materialize(
        nodes.select(
            "trie", col("node").alias("left"), col("node").alias("right"), "size"
        )
    )
    forests = []
    while True:
        fits_in_task = col("size") <= keys_per_walk
        forests.append(
            _traverse_in_tasks(pairs.filter(fits_in_task), keys, depth, budgets)
        )
        oversized_pairs = pairs.filter(~fits_in_task)
        if oversized_pairs.isEmpty():
            break
        keys = materialize(
            _lookup_subtrie_keys(oversized_pairs, keys, depth, "left_semi").select(
                "trie", "key"
            )
        )
        next_depth = min(FINGERPRINT_BITS, depth + _LEVELS_PER_JOIN)
        pairs = materialize(
            _expand_node_pairs(oversized_pairs, keys, depth, next_depth, budgets)
        )
        depth = next_depth

    inverse_shift = FINGERPRINT_BITS - lit(block_starts)[col("trie")]
    edges = reduce(DataFrame.union, forests)
    return edges.select(
        *(
            _rotate_left(col(endpoint), inverse_shift).alias(endpoint)
            for endpoint in ("source", "target")
        )
    )


def compute_error_budgets(block_starts: Sequence[int]) -> np.ndarray:
    """Return the maximum Hamming distance allowed between two prefixes, indexed by trie and depth."""
    boundaries = [
        sorted(
            (start - shift) % FINGERPRINT_BITS
            for start in block_starts
            if start != shift
        )
        for shift in block_starts
    ]
    return np.array(
        [
            np.searchsorted(trie_boundaries, np.arange(FINGERPRINT_BITS + 1))
            for trie_boundaries in boundaries
        ]
    )


def _rotate_left(bits: Column, shift: Column) -> Column:
    return call_function("shiftleft", bits, shift).bitwiseOR(
        call_function("shiftrightunsigned", bits, FINGERPRINT_BITS - shift)
    )


def _node_prefix(depth: int) -> Column:
    return shiftrightunsigned("key", FINGERPRINT_BITS - depth).alias("node")


def _count_keys_per_node(keys: DataFrame, depth: int) -> DataFrame:
    return keys.groupBy("trie", _node_prefix(depth)).agg(count("*").alias("size"))


def _lookup_subtrie_keys(
    pairs: DataFrame, keys: DataFrame, depth: int, how: str
) -> DataFrame:
    pair_nodes = pairs.select(
        "trie",
        "left",
        "right",
        explode(array_distinct(array("left", "right"))).alias("node"),
    )
    return lookup_join(
        keys.select("*", _node_prefix(depth)), pair_nodes, ["trie", "node"], how
    )


def _expand_node_pairs(
    pairs: DataFrame, keys: DataFrame, depth: int, next_depth: int, budgets: np.ndarray
) -> DataFrame:
    """Return the descendant pairs at `next_depth` that are still within the error budget."""
    parent = shiftrightunsigned("node", next_depth - depth).alias("parent")
    children = materialize(
        _count_keys_per_node(keys, next_depth).select(
            "trie", parent, struct("node", "size").alias("child")
        )
    )
    for side in ("left", "right"):
        pairs = lookup_join(
            pairs, children.toDF("trie", side, f"{side}_child"), ["trie", side], "inner"
        )
    left = col("left_child.node")
    right = col("right_child.node")
    within_budget = (
        bit_count(left.bitwiseXOR(right))
        <= lit(budgets[:, next_depth].tolist())[col("trie")]
    )
    is_symmetric_duplicate = (col("left") == col("right")) & (left > right)
    size = col("left_child.size") + when(
        left != right, col("right_child.size")
    ).otherwise(0)
    candidate_pairs = pairs.filter(within_budget & ~is_symmetric_duplicate & (size > 1))
    return candidate_pairs.select(
        "trie", left.alias("left"), right.alias("right"), size.alias("size")
    )


def _traverse_in_tasks(
    pairs: DataFrame, keys: DataFrame, depth: int, budgets: np.ndarray
) -> DataFrame:
    def traverse_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for batch in batched_by_size(rows, lambda row: len(row[1]), KEYS_PER_WALK):
            yield from traverse_subtries(batch, depth, budgets)

    keys_by_pair = _lookup_subtrie_keys(pairs, keys, depth, "inner").groupBy(
        "trie", "left", "right"
    )
    subtries = keys_by_pair.agg(collect_list("key").alias("keys")).select(
        "trie", "keys"
    )
    return map_rows(
        subtries, traverse_partition, "trie int, source bigint, target bigint"
    )


def traverse_subtries(
    subtries: Sequence[tuple[int, list[int]]], depth: int, budgets: np.ndarray
) -> Iterator[tuple]:
    """Traverse node pairs starting at `depth`, each given as its trie id and the distinct keys it covers.

    Keys are sorted, so each node is a contiguous index range. A pair is stored as a column of five integers: the
    two ranges and the error count so far. Returns the edges (trie, key, key) of a spanning forest.
    """
    key_arrays = [
        np.sort(np.array(keys, np.int64).view(np.uint64)) for _, keys in subtries
    ]
    keys = np.concatenate(key_arrays)
    sizes = np.array([len(key_array) for key_array in key_arrays])
    trie_ids = np.repeat([trie_id for trie_id, _ in subtries], sizes)
    roots = np.arange(len(keys))

    @cache
    def compute_bit_prefix_sums(bit: int) -> np.ndarray:
        return np.r_[
            0, np.cumsum((keys >> (FINGERPRINT_BITS - 1 - bit)) & 1, dtype=np.int64)
        ]

    stack = [(depth, _initial_pairs(keys >> (FINGERPRINT_BITS - depth), sizes))]
    while stack:
        level, pairs = stack.pop()
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        left = pairs[0, is_leaf_pair]
        right = pairs[2, is_leaf_pair]
        is_match = (
            np.bitwise_count(keys[left] ^ keys[right]) <= budgets[0, FINGERPRINT_BITS]
        )
        roots = _union_components(roots, left[is_match], right[is_match])
        pairs = pairs[:, ~is_leaf_pair & ~_is_connected(pairs, roots)]
        if pairs.size:
            pairs = _child_pairs(pairs, compute_bit_prefix_sums(level))
            pairs = pairs[:, pairs[4] <= budgets[trie_ids[pairs[0]], level + 1]]
            batch_starts = range(0, pairs.shape[1], _PAIRS_PER_STEP)
            stack += [
                (level + 1, pairs[:, start : start + _PAIRS_PER_STEP].copy())
                for start in batch_starts
            ]

    non_roots = np.flatnonzero(roots != np.arange(len(keys)))
    signed_keys = keys.view(np.int64)
    return zip(
        trie_ids[non_roots].tolist(),
        signed_keys[non_roots].tolist(),
        signed_keys[roots[non_roots]].tolist(),
    )


def _initial_pairs(prefixes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    ends = np.cumsum(sizes)
    starts = ends - sizes
    left_ends = starts + np.add.reduceat(
        prefixes == np.repeat(prefixes[starts], sizes), starts
    )
    errors = np.bitwise_count(prefixes[starts] ^ prefixes[ends - 1])
    return np.array(
        [starts, left_ends, np.where(errors > 0, left_ends, starts), ends, errors]
    )


def _child_pairs(pairs: np.ndarray, bit_prefix_sums: np.ndarray) -> np.ndarray:
    left, left_end, right, right_end, errors = pairs
    left_split = left_end - (bit_prefix_sums[left_end] - bit_prefix_sums[left])
    right_split = right_end - (bit_prefix_sums[right_end] - bit_prefix_sums[right])
    children = np.hstack(
        [
            [left, left_split, right, right_split, errors],
            [left_split, left_end, right_split, right_end, errors],
            [left, left_split, right_split, right_end, errors + 1],
            [left_split, left_end, right, right_split, errors + 1],
        ]
    )
    return children[
        :,
        (children[0] < children[1])
        & (children[2] < children[3])
        & (children[0] <= children[2]),
    ]


def _is_connected(pairs: np.ndarray, roots: np.ndarray) -> np.ndarray:
    """Check whether all keys under each pair are already in one connected component, so the pair can be pruned."""
    run_ids = np.r_[0, np.cumsum(roots[1:] != roots[:-1])]
    left, left_end, right, right_end, _ = pairs
    each_side_connected = (run_ids[left] == run_ids[left_end - 1]) & (
        run_ids[right] == run_ids[right_end - 1]
    )
    return each_side_connected & (roots[left] == roots[right])


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    while not np.array_equal(left_roots := roots[left], right_roots := roots[right]):
        np.minimum.at(
            roots,
            np.maximum(left_roots, right_roots),
            np.minimum(left_roots, right_roots),
        )
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
