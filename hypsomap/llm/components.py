"""Connected components of a graph of ids, by repeated local contraction (Łącki et al., 2018)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hypsomap.operators.skew import Lookup
from hypsomap.runtime.storage import checkpoint, checkpoint_and_aggregate
from hypsomap.runtime.tasks import Record, to_numpy_columns, map_groups

EDGES_PER_TASK = 1_000_000


def smallest_reachable(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run union-find in memory and return the non-root nodes and their roots, the smallest node of each component."""
    nodes, endpoints = np.unique(np.stack([left, right]), return_inverse=True)
    node_indices = np.arange(len(nodes))
    parent = node_indices.copy()
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes[parent != node_indices], nodes[parent[parent != node_indices]]


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` with the ``smallest`` node in its component, omitting the smallest nodes themselves.

    ``edges`` must have ``left`` and ``right``. Each round merges every node with a neighbour chosen by a reseeded
    hash, which shrinks any graph by a constant factor. Once at most ``links_per_task`` edges remain, a single
    task resolves them.
    """

    def resolve_locally(_: Record, remaining_edges: pa.Table):
        node, smallest = smallest_reachable(
            **to_numpy_columns(remaining_edges.select(["left", "right"]))
        )
        yield {"node": node, "smallest": smallest}

    contractions = []
    while True:
        edges, stats = checkpoint_and_aggregate(edges, n_links=F.count("*"))
        if stats["n_links"] <= links_per_task:
            break
        contractions.append(
            contraction := _contract_neighbours(edges, seed=len(contractions))
        )
        relabelled = _relabel_nodes(
            _relabel_nodes(edges, "left", contraction, spread_by="right"),
            "right",
            contraction,
            spread_by="left",
        )
        edges = relabelled.selectExpr(
            "least(left, right) AS left", "greatest(left, right) AS right"
        )
        edges = edges.filter("left <> right").distinct()

    labels = map_groups(
        edges.withColumn("rest", F.lit(0)),
        ["rest"],
        resolve_locally,
        "node long, smallest long",
    )
    for contraction in reversed(contractions):
        label_lookup = Lookup.of(labels, ["node"])
        member_labels = _relabel_nodes(
            contraction.rows.toDF("member", "group"),
            "group",
            label_lookup,
            spread_by="member",
        )
        labels = label_lookup.rows.union(member_labels)
    return labels


def _contract_neighbours(edges: DataFrame, seed: int) -> Lookup:
    """Group nodes by their min-hash neighbour (possibly themselves) and map each to the smallest node in its group."""
    adjacency = edges.selectExpr(
        "stack(4, left, right, right, left, left, left, right, right) AS (node, near)"
    )
    min_hash_neighbours = checkpoint(
        adjacency.groupBy("node").agg(
            F.expr(f"min_by(near, xxhash64({seed}, near)) AS pick")
        )
    )
    group_labels = Lookup.of(
        min_hash_neighbours.groupBy("pick").agg(F.min("node").alias("smallest")),
        ["pick"],
    )
    return Lookup.of(
        group_labels.join(min_hash_neighbours, spread_by="node")
        .filter("node <> smallest")
        .drop("pick"),
        ["node"],
    )


def _relabel_nodes(
    df: DataFrame, node_column: str, labels: Lookup, spread_by: str
) -> DataFrame:
    labelled = labels.join(df.withColumn("node", F.col(node_column)), spread_by)
    return labelled.withColumn(node_column, F.coalesce("smallest", "node")).select(
        df.columns
    )
