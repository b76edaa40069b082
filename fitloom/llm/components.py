"""Connected components: a union-find that prunes redundant edges within a task, and its distributed counterpart."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    explode,
    greatest,
    least,
    pmod,
    when,
    xxhash64,
)

from fitloom.llm.joins import salted_join
from fitloom.operators.partitioning import reliable_checkpoint, get_shuffle_partitions


class UnionFind:
    """Disjoint sets over the indices 0 to size - 1. ``roots`` maps each index to the smallest index in its set.

    One edge per index is enough to preserve connectivity, regardless of how many pairs are linked.
    """

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while (roots_differ := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[roots_differ]]
            right = self.roots[right[roots_differ]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def component_roots(edges: DataFrame) -> DataFrame:
    """Given (node, other) edges, return (node, root) for every node except the smallest in each component.

    A node's parent is the minimum of itself and its neighbours. Each iteration attaches nodes to their grandparents
    and redirects all other edges to their endpoints' parents, until every component is a star. The edge count never
    increases, a path converges in O(log n) iterations, and each iteration is checkpointed.
    """
    edges = edges.select(
        greatest("node", "other").alias("high"), least("node", "other").alias("low")
    )
    while True:
        edges = reliable_checkpoint(
            _redirect_edges_to_parents(
                edges.filter("high != low").select("high", "low").distinct()
            )
        )
        if not edges.agg(bool_or("has_moved")).first()[0]:
            return edges.select(col("high").alias("node"), col("low").alias("root"))


def _redirect_edges_to_parents(edges: DataFrame) -> DataFrame:
    """Redirect edges to parent nodes, salting the join keys to avoid skew from high-degree nodes."""
    salted = edges.withColumn(
        "salt",
        pmod(xxhash64("high", "low"), get_shuffle_partitions(edges.sparkSession)),
    )
    endpoints = salted.select(
        explode(array("high", "low")).alias("node"), "salt", "low"
    )
    partial_mins = endpoints.groupBy("node", "salt").agg(F.min("low").alias("low"))
    parents = partial_mins.select(
        "node", "salt", F.min("low").over(Window.partitionBy("node"))
    )
    for endpoint in ("high", "low"):
        salted = salted.join(
            parents.toDF(endpoint, "salt", f"{endpoint}_parent"), [endpoint, "salt"]
        )
    source_node = when(col("low") == col("high_parent"), col("high")).otherwise(
        col("high_parent")
    )
    high = greatest(source_node, "low_parent")
    low = least(source_node, "low_parent")
    has_moved = (high != col("high")) | (low != col("low"))
    return salted.select(
        high.alias("high"), low.alias("low"), has_moved.alias("has_moved")
    )


def label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Replace each node's ``first_id`` with ``component_id``, the minimum ``first_id`` in its component."""
    node_roots = nodes.join(component_roots(edges), "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    node_roots = reliable_checkpoint(node_roots)
    labels = node_roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return salted_join(node_roots, labels, "root", "node").drop("root", "first_id")
