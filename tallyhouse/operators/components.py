"""Connected components by iterative graph contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every node picks the member of its neighbourhood with the smallest hash as its leader, and edges
are rewritten to connect the leaders. The graph shrinks by a constant fraction each time, so the iteration count is
logarithmic in graph size rather than dependent on its diameter. Leaders are chosen by aggregation, so the
neighbours of a high-degree node are never collected in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr

from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.reuse import materialize

EDGES_PER_TASK = 200_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return (`node`, `component`) labels for an undirected edge list with two columns of the same type.

    Each component is identified by one of its nodes. Nodes with only self-loops are excluded. Once contraction
    leaves at most `edges_per_task` edges, the remaining graph is labelled in a single task.
    """
    edges = materialize(_normalize_edges(edges))
    leader_mappings = []
    while edges.count() > edges_per_task:
        leaders = materialize(_choose_leaders(edges, len(leader_mappings)))
        leader_mappings.append(leaders)
        for endpoint in ("a", "b"):
            edges = skew_join(
                edges, leaders.toDF(endpoint, f"leader_{endpoint}"), [endpoint]
            )
        edges = materialize(_normalize_edges(edges.select("leader_a", "leader_b")))

    labels = materialize(_label_in_single_partition(edges))
    for leaders in reversed(leader_mappings):
        labels = materialize(
            with_component(leaders, "leader", labels).select("node", "component")
        )
    return labels


def find_components_by_shared_key(links: DataFrame, node: str, key: str) -> DataFrame:
    """Find connected components of `node` values, treating nodes that share a `key` value as connected.

    Each node is linked to the smallest node with the same `key`, giving one edge per link instead of one per pair.
    """
    shared_keys = (
        links.groupBy(key)
        .agg(F.min(node).alias("_first"), F.max(node).alias("_last"))
        .where("_first < _last")
    )
    return connected_components(
        skew_join(links.select(node, key), shared_keys, [key]).select(node, "_first")
    )


def with_component(df: DataFrame, node: str, labels: DataFrame) -> DataFrame:
    """Add the `component` label for the `node` column. An unlabelled node is its own component."""
    labelled = skew_join(df, labels.toDF(node, "component"), [node], "left")
    return labelled.withColumn("component", coalesce("component", node))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.toDF("a", "b")
        .where("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    neighbours = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    candidates = neighbours.groupBy("node").agg(
        expr(
            f"min(struct(xxhash64({iteration}, neighbour) AS draw, neighbour)) AS best"
        ),
        count("*").alias("degree"),
    )
    # On odd iterations, leaves pick their only neighbour, contracting a star in one step regardless of its hub's hash.
    use_neighbour = f"best.draw < xxhash64({iteration}, node) OR (degree = 1 AND {iteration % 2} = 1)"
    return candidates.selectExpr(
        "node", f"CASE WHEN {use_neighbour} THEN best.neighbour ELSE node END AS leader"
    )


def _label_in_single_partition(edges: DataFrame) -> DataFrame:
    def label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        nodes = pa.concat_arrays(
            [batch.column(name) for name in ("a", "b") for batch in batches]
        ).dictionary_encode()
        a, b = nodes.indices.to_numpy().reshape(2, -1)
        root = np.arange(len(nodes.dictionary))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
        yield pa.record_batch(
            [nodes.dictionary, nodes.dictionary.take(root)], names=["node", "component"]
        )

    return edges.coalesce(1).mapInArrow(
        label_components, edges.toDF("node", "component").schema
    )
