"""Connected components, computed locally within a task or distributed over an edge table."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, least, when

from stratokeep.llm.batches import Columns
from stratokeep.storage import ScratchTables, observe_metrics

EDGE_SUMMARY_SCHEMA = "id long, anchor long, links long"


def summarize_edges(
    ids: np.ndarray, row_counts: np.ndarray, left: np.ndarray, right: np.ndarray
) -> Columns:
    """Reduce a task's edges to one ``EDGE_SUMMARY_SCHEMA`` row per connected node.

    ``left`` and ``right`` are indices into ``ids`` and list each edge once. ``row_counts`` is the
    number of rows each node represents. In the output, ``links`` counts a node's adjacent rows and
    ``anchor`` is the minimum id in its local component. This avoids shuffling a group's pairs.
    """
    nodes, first_indices, inverse = np.unique(
        ids, return_index=True, return_inverse=True
    )
    left = inverse[left]
    right = inverse[right]
    row_counts = row_counts[first_indices]
    degrees = np.bincount(left, row_counts[right], len(nodes))
    degrees += np.bincount(right, row_counts[left], len(nodes))
    roots = label_components(len(nodes), left, right)
    has_edges = degrees > 0
    return {
        "id": nodes[has_edges],
        "anchor": nodes[roots[has_edges]],
        "links": degrees[has_edges].astype(int),
    }


def label_components(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node with the minimum node index in its connected component."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    return roots


def merge_edge_summaries(scratch: ScratchTables, summaries: DataFrame) -> DataFrame:
    """Return total ``links`` and ``component`` (the minimum reachable id) per connected ``id``."""
    summaries = scratch.table(summaries, "links")
    roots = find_component_roots(scratch, summaries.select("id", "anchor"))
    return (
        summaries.select("id", "links", col("id").alias("root"))
        .unionByName(roots, allowMissingColumns=True)
        .groupBy("id")
        .agg(F.sum("links").alias("links"), F.min("root").alias("component"))
    )


def find_component_roots(scratch: ScratchTables, id_pairs: DataFrame) -> DataFrame:
    """Map each non-root ``id`` to its ``root``, the minimum id in its component.

    ``id_pairs`` has two id columns. Large-star and small-star steps (Kiveris et al., 2014)
    alternate until every component is a star, which takes few iterations even for long chains. A
    node's neighbours are only ever aggregated, never collected into a list.
    """
    endpoints = greatest(*id_pairs.columns).alias("high"), least(
        *id_pairs.columns
    ).alias("low")
    edges = scratch.table(
        id_pairs.select(*endpoints).filter("high != low").distinct(), "edges"
    )
    step, next_step = _large_star, _small_star
    while True:
        nodes, metrics = observe_metrics(
            _aggregate_neighbourhoods(edges), unsettled=count_if("unsettled")
        )
        nodes = scratch.table(nodes.select("node", "least"), "nodes")
        if not metrics.get["unsettled"]:
            return edges.toDF("id", "root")
        next_edges = scratch.table(step(edges, nodes).distinct(), "edges")
        scratch.release(edges, nodes)
        edges, step, next_step = next_edges, next_step, step


def _aggregate_neighbourhoods(edges: DataFrame) -> DataFrame:
    symmetric_edges = edges.union(edges.select("low", "high")).toDF("node", "neighbour")
    min_id = least(F.min("neighbour"), col("node"))
    not_converged = (min_id < col("node")) & (count("*") > 1)
    return symmetric_edges.groupBy("node").agg(
        min_id.alias("least"), not_converged.alias("unsettled")
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(nodes, col("low") == col("node"))
    return joined.select("high", col("least").alias("low"))


def _small_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = edges.join(nodes, col("high") == col("node"))
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined.select(new_high.alias("high"), col("least").alias("low"))
