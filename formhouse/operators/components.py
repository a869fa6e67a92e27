"""Connected components by iterative graph contraction.

In each iteration, every node picks the node with the lowest hash among itself and its neighbours
as its leader, and the graph is contracted to those leaders. It shrinks by a constant factor in
expectation, so a path of n edges takes O(log n) iterations. High-degree nodes add no overhead,
because an iteration is only a min aggregation and two joins. See Lacki, Mirrokni and Wlodarczyk,
"Connected Components at Scale via Local Contractions" (2018).
"""

from collections.abc import Iterator

import pyarrow as pa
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

from formhouse.runtime import materialize

# Switch to single-task union-find once the contracted graph has at most this many edges.
SINGLE_TASK_EDGE_THRESHOLD = 200_000


def connected_components(
    edges: DataFrame, small_remainder: int = SINGLE_TASK_EDGE_THRESHOLD
) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``component``'s representative node."""
    edges = materialize(edges.toDF("left", "right"))
    leader_mappings = []
    while True:
        leaders = materialize(_choose_leaders(edges, seed=len(leader_mappings)))
        leader_mappings.append(leaders)
        edges = materialize(_contract_edges(edges, leaders))
        if edges.count() <= small_remainder:
            break

    components = _run_union_find(edges)
    for leaders in reversed(leader_mappings):
        joined = leaders.join(components.toDF("leader", "component"), "leader", "left")
        components = materialize(
            joined.select("node", coalesce("component", "leader").alias("component"))
        )
    return components


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        struct(xxhash64(lit(seed), name), col(name).alias("id"))
        for name in edges.columns
    ]
    candidates = edges.select(
        explode(array("left", "right")).alias("node"), least(*endpoints).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["id"].alias("leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    return (
        edges.join(leaders.toDF("left", "a"), "left")
        .join(leaders.toDF("right", "b"), "right")
        .filter(col("a") != col("b"))
        .select(least("a", "b").alias("left"), greatest("a", "b").alias("right"))
        .distinct()
    )


def _run_union_find(edges: DataFrame) -> DataFrame:
    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents = {}

        def find_root(node):
            while parents.setdefault(node, node) != node:
                parents[node] = parents[parents[node]]
                node = parents[node]
            return node

        node_type = None
        for batch in batches:
            node_type = batch["left"].type
            for left, right in zip(
                batch["left"].to_pylist(), batch["right"].to_pylist()
            ):
                low, high = sorted((find_root(left), find_root(right)))
                parents[high] = low
        if parents:
            nodes = pa.array(parents.keys(), node_type)
            roots = pa.array([find_root(node) for node in parents], node_type)
            yield pa.record_batch({"node": nodes, "component": roots})

    return edges.coalesce(1).mapInArrow(
        union_find, edges.toDF("node", "component").schema
    )
