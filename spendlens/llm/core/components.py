"""Distributed connected components, computed by contracting the graph until it fits in a single task."""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spendlens.llm.core.staging import StagingArea
from spendlens.llm.core.tasks import Columns, map_partitions
from spendlens.operators.frames import summarise
from spendlens.operators.joins import lookup

EDGES_PER_TASK = 2**20


def find_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node in ``0 .. num_nodes - 1`` with the smallest node in its component, using union-find."""
    parent = np.arange(num_nodes)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        unmerged = parent[left] != parent[right]
        left = parent[left[unmerged]]
        right = parent[right[unmerged]]
    return parent


def _label_in_one_task(edges: DataFrame) -> DataFrame:
    def label_components(table: pa.Table) -> Columns:
        nodes = pa.concat_arrays(
            [*table["a"].chunks, *table["b"].chunks]
        ).dictionary_encode()
        left, right = np.split(nodes.indices.to_numpy().astype(np.int64), 2)
        return {
            "node": nodes.dictionary,
            "component": nodes.dictionary.take(
                find_roots(len(nodes.dictionary), left, right)
            ),
        }

    node_type = edges.schema["a"].dataType.simpleString()
    return map_partitions(
        edges.coalesce(1),
        lambda batches: (
            [label_components(pa.Table.from_batches(buffered))]
            if (buffered := list(batches))
            else []
        ),
        f"node {node_type}, component {node_type}",
    )


def _contract_graph(
    staging: StagingArea, edges: DataFrame, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Merge nodes that share a ``leader``: whichever of a node and its neighbours has the smallest seeded hash."""
    neighbours = edges.selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
    )
    leaders = staging.stage(
        summarise(
            neighbours, "node", leader=f"min_by(neighbour, xxhash64({seed}, neighbour))"
        )
    )
    for endpoint, other in ("ab", "ba"):
        joined = lookup(
            edges,
            leaders.withColumnRenamed("node", endpoint),
            endpoint,
            "inner",
            spread_by=other,
        )
        edges = staging.stage(
            joined.selectExpr(f"leader AS {endpoint}", other).distinct()
        )
    contracted_edges = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return leaders, staging.stage(contracted_edges.distinct())


def connected_components(
    staging: StagingArea, edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` of the staged ``edges`` (``a``, ``b``) with a representative node of its ``component``.

    The graph is contracted until at most ``edges_per_task`` edges remain. Each round removes a constant
    fraction of the nodes on average, and handles skew from high-degree nodes by pre-aggregation or salting.
    """
    leader_mappings = []
    for seed in count():
        if edges.count() <= edges_per_task:
            break
        leaders, edges = _contract_graph(staging, edges, seed)
        leader_mappings.append(leaders)
    labels = staging.stage(_label_in_one_task(edges))
    for leaders in reversed(leader_mappings):
        joined = lookup(
            leaders,
            labels.withColumnRenamed("node", "leader"),
            "leader",
            spread_by="node",
        )
        labels = staging.stage(
            joined.selectExpr("node", "coalesce(component, leader) AS component")
        )
    return labels
