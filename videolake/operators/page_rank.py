"""PageRank for a fixed number of steps."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from videolake.storage.scratch import materialize

_HOPS_PER_TABLE = 5


def page_rank(
    nodes: DataFrame, edges: DataFrame, steps: int, damping: float
) -> DataFrame:
    """Each `node`'s `score` after `steps` steps from a score of 1, so that the scores average 1.

    The stored `edges` have `source`, `target` and the `share` of the source's score that the edge carries.
    A node without outgoing edges hands its score to all nodes alike.

    Every step gives all nodes the same base amount and passes the older amounts on by one hop. A score
    is therefore a weighted sum of what reaches the node over 0, 1, 2, ... hops from an even start. Those
    flows need no global sum between hops and involve ever fewer nodes; the weights follow from their totals.
    """
    node_count = nodes.count()
    flows = _propagate_scores(edges, steps, damping)
    totals = dict(flows.groupBy("hops").sum("flow").collect())
    base = [1.0]
    for step in range(1, steps + 1):
        passed_on = sum(
            base[step - hops] * totals.get(hops, 0.0) for hops in range(1, step + 1)
        )
        base.append(1.0 - passed_on / max(node_count, 1))
    weighted = flows.select(
        "node", (col("flow") * lit(base[::-1])[col("hops")]).alias("score")
    )
    return (
        weighted.union(nodes.select("node", lit(base[-1])))
        .groupBy("node")
        .agg(F.sum("score").alias("score"))
    )


def _propagate_scores(edges: DataFrame, steps: int, damping: float) -> DataFrame:
    """What each `node` receives over exactly `hops` edges when every node starts with 1."""
    # Joins infer this filter for some hops only. Stating it for all lets them share one shuffle of the edges.
    edges = edges.filter(col("target").isNotNull())
    received = F.sum(col("flow") * col("share") * damping)
    tables, pending = [], []
    arriving = edges.withColumn("flow", lit(1.0))
    for hops in range(1, steps + 1):
        frontier = arriving.groupBy(col("target").alias("node")).agg(
            received.alias("flow")
        )
        pending.append(frontier.withColumn("hops", lit(hops)))
        if len(pending) == _HOPS_PER_TABLE or hops == steps:
            tables.append(materialize(reduce(DataFrame.union, pending)))
            pending = []
            frontier = tables[-1].filter(col("hops") == hops).drop("hops")
            if hops < steps and frontier.isEmpty():
                break
        arriving = frontier.withColumnRenamed("node", "source").join(edges, "source")
    return reduce(DataFrame.union, tables)
