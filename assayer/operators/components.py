"""Connected components for many graphs at once, regardless of their diameter.

A graph with few edges is solved in a single task. A larger one is first reduced by randomised
contraction (Bögeholz, Brand and Todor, 2020): every node merges into the neighbour with the lowest
hash, which removes a constant fraction of the nodes in each iteration.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from assayer.execution import pinned, broadcast_if_small_with_metrics, materialize
from assayer.operators.columns import aggregate
from assayer.operators.joins import drop_keys, keep_keys, with_group_totals

TASK_LINKS = 250_000


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component`` (its smallest node ID) and ``component_size`` per (``graph``, ``node``).

    ``edges`` is undirected and has columns ``graph``, ``a`` and ``b``. All IDs are integers.
    """
    roots = _find_roots(pinned(edges.select("graph", "a", "b")))
    labelled_df = pinned(
        _remap_nodes(nodes.withColumn("_root", col("node")), "_root", roots)
    )
    measures = {"component": "min(node)", "component_size": "count(*)"}
    return with_group_totals(labelled_df, ["graph", "_root"], **measures).drop("_root")


def label_components(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label each node, numbered from 0, with the smallest node ID in its component."""
    labels = np.arange(num_nodes)
    while (labels[a] != labels[b]).any():
        np.minimum.at(
            labels, np.maximum(labels[a], labels[b]), np.minimum(labels[a], labels[b])
        )
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def _find_roots(edges: DataFrame, step: int = 0) -> DataFrame:
    """Map each node that has an edge to a ``target`` shared by its whole component."""
    large_graphs = (
        edges.groupBy("graph").count().filter(f"count > {TASK_LINKS}").select("graph")
    )
    large_graphs, metrics = broadcast_if_small_with_metrics(
        large_graphs, graphs="count(*)"
    )
    small_graph_edges = (
        drop_keys(edges, large_graphs, ["graph"]) if metrics["graphs"] else edges
    )
    edge_lists = aggregate(
        small_graph_edges, ["graph"], ends="collect_list(array(a, b))"
    )
    roots = edge_lists.mapInArrow(
        _label_graphs, "graph BIGINT, node BIGINT, target BIGINT"
    )
    if not metrics["graphs"]:
        return roots
    node_mapping, remaining_edges = _contract_graph(
        keep_keys(edges, large_graphs, ["graph"]), step
    )
    node_mapping = node_mapping.withColumnRenamed("target", "via")
    return pinned(
        roots.union(
            _remap_nodes(node_mapping, "via", _find_roots(remaining_edges, step + 1))
        )
    )


def _contract_graph(edges: DataFrame, step: int) -> tuple[DataFrame, DataFrame]:
    """Contract once, returning the node-to-target mapping and the edges between targets."""
    neighbours = edges.selectExpr(
        "graph", "stack(4, a, a, a, b, b, a, b, b) AS (node, near)"
    )
    target = expr(f"min_by(near, xxhash64({step}, near)) AS target")
    node_mapping = pinned(neighbours.groupBy("graph", "node").agg(target))
    remapped_edges = _remap_nodes(
        _remap_nodes(edges, "a", node_mapping), "b", node_mapping
    ).filter("a <> b")
    return node_mapping, materialize(
        remapped_edges.selectExpr(
            "graph", "least(a, b) AS a", "greatest(a, b) AS b"
        ).distinct()
    )


def _remap_nodes(df: DataFrame, column: str, node_mapping: DataFrame) -> DataFrame:
    joined_df = df.join(
        node_mapping.withColumnRenamed("node", column), ["graph", column], "left"
    )
    return joined_df.withColumn(column, coalesce("target", column)).select(*df.columns)


def _label_graphs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label the components of all graphs in a batch at once, as their disjoint union."""
    for batch in batches:
        endpoints = batch["ends"].flatten().flatten().to_numpy().astype(np.int64)
        graphs = (
            batch["graph"]
            .to_numpy()
            .repeat(2 * batch["ends"].value_lengths().to_numpy())
        )
        order = np.lexsort((endpoints, graphs))
        is_new = np.ones(len(order), dtype=bool)
        is_new[1:] = (np.diff(endpoints[order]) != 0) | (np.diff(graphs[order]) != 0)
        dense_ids = np.empty_like(order)
        dense_ids[order] = is_new.cumsum() - 1
        node = endpoints[order[is_new]]
        graph = graphs[order[is_new]].astype(np.int64)
        target = node[label_components(len(node), dense_ids[::2], dense_ids[1::2])]
        yield pa.record_batch({"graph": graph, "node": node, "target": target})
