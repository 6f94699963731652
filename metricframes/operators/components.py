"""Connected components of a graph stored as an edge list."""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricframes.operators.skew import join_skewed, max_group_rows
from metricframes.sources.folders import checkpoint

# Edges with numeric ids are small, so this many count as one row towards the per-task row limit.
EDGES_PER_ROW = 10


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` label to each ``node`` that has an ``a``-``b`` edge to another node.

    Each iteration rehashes the nodes and contracts each into its minimum-hash neighbour, which
    shrinks any graph by a constant fraction (Bögeholz, Brand and Todor, 2020). Even a long chain
    therefore takes a logarithmic number of iterations. If the node ids are longs, iteration stops
    once the edge count fits in a single task, which labels the remaining graph locally.
    A label is always the id of a node in the component.
    """
    has_long_ids = dict(edges.dtypes)["a"] == "bigint"
    max_local_edges = (
        EDGES_PER_ROW * max_group_rows(edges.sparkSession) if has_long_ids else 0
    )
    mappings = []
    edges = checkpoint(edges.where("a != b").distinct())
    for seed in count():
        if edges.count() <= max_local_edges:
            break
        mappings.append(checkpoint(_find_min_neighbours(edges, seed)))
        edges = checkpoint(_contract_edges(edges, mappings[-1]))

    if has_long_ids:
        labels = edges.coalesce(1).mapInArrow(
            _label_components_locally, "node long, component long"
        )
    else:
        labels = (
            mappings.pop()
            if mappings
            else edges.selectExpr("a as node", "b as component")
        )
    for mapping in reversed(mappings):
        final_labels = labels.selectExpr("node as component", "component as final")
        labels = join_skewed(mapping, final_labels, ["component"], "left").selectExpr(
            "node", "coalesce(final, component) as component"
        )
    return labels


def _label_components_locally(batches):
    endpoints = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not endpoints:
        return
    nodes, node_indices = np.unique(np.hstack(endpoints), return_inverse=True)
    a, b = node_indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    yield pa.record_batch({"node": nodes, "component": nodes[root]})


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    min_endpoint = f"""least(struct(xxhash64(a, {seed}) as hash, a as node),
                          struct(xxhash64(b, {seed}) as hash, b as node))"""
    return (
        edges.selectExpr("explode(array(a, b)) as node", f"{min_endpoint} as neighbour")
        .groupBy("node")
        .agg(F.expr("min(neighbour).node as component"))
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    return (
        edges.join(mapping.selectExpr("node as a", "component as new_a"), "a")
        .join(mapping.selectExpr("node as b", "component as new_b"), "b")
        .where("new_a != new_b")
        .selectExpr("least(new_a, new_b) as a", "greatest(new_a, new_b) as b")
        .distinct()
    )
