"""Connected components of a graph partitioned by scope (such as a channel), with no edges between scopes."""

from collections.abc import Iterator
from itertools import batched, chain, groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from videolake.operators.groups import estimate_group_skew
from videolake.operators.lookup import lookup_join
from videolake.storage.scratch import materialize

_ENDPOINT_COLUMNS = ("source", "target")
_OUTPUT_BATCH_ROWS = 10_000


def connected_components(edges: DataFrame, seed: int = 0) -> DataFrame:
    """Find the connected components of materialized, undirected `edges` (string columns `scope`, `source`, `target`).

    Returns `node` and `component`, an arbitrary representative node of its component. Scopes that fit in one
    task are labelled there with union-find; larger scopes are contracted first.
    """
    scope_skew = estimate_group_skew(edges, "scope")
    if scope_skew.hot is None:
        return _label_within_partitions(edges)
    regular_edges, hot_edges = scope_skew.separate(edges)
    return _label_within_partitions(regular_edges).union(
        components_by_contraction(hot_edges, seed)
    )


def components_by_contraction(edges: DataFrame, seed: int = 0) -> DataFrame:
    """Compute `connected_components` for large scopes, contracting them with joins until each fits in one task.

    Every node merges into the neighbour with the smallest hash, which removes a constant fraction of nodes per
    iteration, even in a path graph (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    leaders = materialize(_leaders(edges, seed))
    leader_components = connected_components(
        materialize(_contract(edges, leaders)), seed + 1
    )
    labelled = lookup_join(
        leaders,
        materialize(leader_components.withColumnRenamed("node", "leader")),
        ["leader"],
    )
    return labelled.select("node", coalesce("component", "leader").alias("component"))


def _leaders(edges: DataFrame, seed: int) -> DataFrame:
    hashed_endpoints = [
        struct(xxhash64(lit(seed), endpoint).alias("hash"), col(endpoint).alias("id"))
        for endpoint in _ENDPOINT_COLUMNS
    ]
    candidates = edges.select(
        explode(array(*_ENDPOINT_COLUMNS)).alias("node"),
        least(*hashed_endpoints).alias("offer"),
    )
    return candidates.groupBy("node").agg(F.min("offer")["id"].alias("leader"))


def _contract(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in _ENDPOINT_COLUMNS:
        edges = (
            lookup_join(edges, leaders.toDF(endpoint, "leader"), [endpoint], "inner")
            .drop(endpoint)
            .withColumnRenamed("leader", endpoint)
        )
    without_self_loops = edges.where(col("source") != col("target"))
    canonical_edges = without_self_loops.select(
        "scope", least("source", "target"), greatest("source", "target")
    )
    return canonical_edges.toDF("scope", "source", "target").distinct()


def _label_within_partitions(edges: DataFrame) -> DataFrame:
    # Nested functions are pickled by value, so the package does not need to be installed on the executors.
    def label_scope(scope_edges: Iterator[tuple]) -> list[tuple[str, str]]:
        parent: dict[str, str] = {}

        def find_root(node: str) -> str:
            while parent.setdefault(node, node) != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for _, source, target in scope_edges:
            parent[find_root(source)] = find_root(target)
        return [(node, find_root(node)) for node in parent]

    def label_partition(pdfs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = chain.from_iterable(
            pdf.itertuples(index=False, name=None) for pdf in pdfs
        )
        labels = chain.from_iterable(
            label_scope(scope_edges) for _, scope_edges in groupby(rows, itemgetter(0))
        )
        for batch in batched(labels, _OUTPUT_BATCH_ROWS):
            yield pd.DataFrame(batch, columns=["node", "component"])

    partitioned_edges = (
        edges.select("scope", "source", "target")
        .repartition("scope")
        .sortWithinPartitions("scope")
    )
    return partitioned_edges.mapInPandas(
        label_partition, "node string, component string"
    )
