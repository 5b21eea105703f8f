"""Connected components of a graph, with in-memory and distributed implementations."""

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.session import enable_skew_join_optimization
from shelfcast.sources.storage import materialize, materialize_result


def local_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node id in each node's component, for a graph that fits in memory."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Assign a ``component`` to each ``node``, given edges as long columns ``one`` and ``other``.

    In each iteration, every node is labelled with the id that has the smallest hash among itself
    and its neighbours, and nodes with the same label are merged (Lacki, Mirrokni and Wlodarczyk,
    2018). The graph shrinks geometrically, so even a long chain takes few iterations. Neighbours of
    high-degree nodes are aggregated before the shuffle, and both sides of each join are
    materialized so that adaptive query execution can split skewed partitions.
    """
    enable_skew_join_optimization(input_edges.sparkSession)

    def contract_graph() -> DataFrame:
        edges = materialize(_deduplicate_edges(input_edges))
        label_mappings = []
        while not label_mappings or not edges.isEmpty():
            labels = materialize(
                _choose_component_labels(edges, step=len(label_mappings))
            )
            edges = materialize(
                _deduplicate_edges(
                    _relabel_nodes(
                        _relabel_nodes(edges, "one", labels), "other", labels
                    )
                )
            )
            label_mappings.append(labels)
        return reduce(
            lambda acc, labels: _relabel_nodes(labels, "component", acc),
            label_mappings[::-1],
        )

    return materialize_result(input_edges.sparkSession, contract_graph)


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("one", "other").alias("one"), F.greatest("one", "other").alias(
        "other"
    )
    return edges.filter(F.col("one") != F.col("other")).select(*endpoints).distinct()


def _choose_component_labels(edges: DataFrame, step: int) -> DataFrame:
    def hash_node(column: str) -> Column:
        return F.xxhash64(F.lit(step), column)

    min_hash_node = F.when(
        hash_node("one") < hash_node("other"), F.col("one")
    ).otherwise(F.col("other"))
    candidates = edges.select(
        F.explode(F.array("one", "other")).alias("node"), min_hash_node.alias("winner")
    )
    return candidates.groupBy("node").agg(
        F.min_by("winner", hash_node("winner")).alias("component")
    )


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    lookup = labels.select(
        F.col("node").alias(column), F.col("component").alias("new_name")
    )
    joined = df.join(lookup, column, "left")
    return joined.withColumn(column, F.coalesce("new_name", column)).select(*df.columns)
