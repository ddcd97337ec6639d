"""Connected components by iterative graph contraction."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterspan.operators.groups import join_groups
from rosterspan.storage import checkpoint, stage

UNION_FIND_THRESHOLD = 100_000


def connected_components(
    edges: DataFrame,
    keys: Sequence[str],
    union_find_threshold: int = UNION_FIND_THRESHOLD,
) -> DataFrame:
    """Compute connected components per key from an undirected edge list with columns ``node`` and ``peer``.

    Returns the keys, ``node`` and ``component``, the id of a representative node in the component. Nodes
    that have only self-loops are excluded.

    Each iteration contracts every node into the node with the lowest reseeded hash among itself and its
    neighbours, then relabels the edges. This removes a constant fraction of the nodes regardless of topology,
    so even a long chain needs only a logarithmic number of progressively smaller iterations (Boegeholz,
    Brand and Todor, "In-database connected component analysis", 2020). Once fewer than
    ``union_find_threshold`` edges remain, union-find runs in one task per key, avoiding a dozen tiny iterations.
    """
    edges = checkpoint(_deduplicate_edges(edges, keys))
    mappings = []
    while not mappings or edges.count() >= max(union_find_threshold, 1):
        mappings.append(checkpoint(_choose_leaders(edges, keys, seed=len(mappings))))
        contracted_edges = _relabel_nodes(
            _relabel_nodes(edges, "node", mappings[-1], keys),
            "peer",
            mappings[-1],
            keys,
        )
        edges = stage(_deduplicate_edges(contracted_edges, keys), "links")
    # Resolve labels in reverse, starting from the smallest mapping, so the large ones are processed only once.
    labels = _run_union_find(edges, keys)
    while mappings:
        labels = checkpoint(_relabel_nodes(mappings.pop(), "component", labels, keys))
    return labels


def _deduplicate_edges(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    endpoints = (
        F.least("node", "peer").alias("node"),
        F.greatest("node", "peer").alias("peer"),
    )
    return edges.where("node != peer").select(*keys, *endpoints).distinct()


def _choose_leaders(edges: DataFrame, keys: Sequence[str], seed: int) -> DataFrame:
    hashed_endpoints = (
        F.struct(F.xxhash64(name, F.lit(seed)).alias("hash"), F.col(name).alias("id"))
        for name in ("node", "peer")
    )
    return (
        edges.select(
            *keys,
            F.least(*hashed_endpoints).alias("_leader"),
            F.explode(F.array("node", "peer")).alias("node"),
        )
        .groupBy(*keys, "node")
        .agg(F.min("_leader")["id"].alias("component"))
    )


def _run_union_find(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    def union_find(table: pa.Table) -> pa.Table:
        parents = {}

        def find_root(node):
            while parents.setdefault(node, node) != node:
                parents[node] = parents[parents[node]]
                node = parents[node]
            return node

        for node, peer in zip(table["node"].to_pylist(), table["peer"].to_pylist()):
            parents[find_root(node)] = find_root(peer)
        nodes, id_type = list(parents), table["node"].type
        labels = {
            "node": pa.array(nodes, id_type),
            "component": pa.array(map(find_root, nodes), id_type),
        }
        return pa.table(
            {**{key: pa.repeat(table[key][0], len(nodes)) for key in keys}, **labels}
        )

    return edges.groupBy(*keys).applyInArrow(
        union_find, edges.withColumnRenamed("peer", "component").schema
    )


def _relabel_nodes(
    df: DataFrame, column: str, mapping: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Replace node ids in ``column`` with their component from ``mapping``, leaving unmapped ids unchanged."""
    lookup_df = mapping.select(
        *keys, F.col("node").alias(column), F.col("component").alias("_target")
    )
    return (
        join_groups(df, lookup_df, [*keys, column], "left")
        .withColumn(column, F.coalesce("_target", column))
        .drop("_target")
    )
