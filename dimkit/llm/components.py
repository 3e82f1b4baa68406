"""Connected components: within arrays inside a task, and over a distributed table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimkit.llm.frames import saved, spread_join


class Forest:
    """Union-find over the positions 0..n-1 that takes links as arrays.

    However many links a dense group has, ``links`` returns fewer than n of them, with the
    same components.
    """

    def __init__(self, n: int):
        self.root = np.arange(n)

    def add(self, i: np.ndarray, j: np.ndarray) -> None:
        a, b = self.root[i], self.root[j]
        while (apart := a != b).any():
            a, b = a[apart], b[apart]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(above := self.root[self.root], self.root):
                self.root = above
            a, b = self.root[a], self.root[b]

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        below = np.flatnonzero(self.root != np.arange(len(self.root)))
        return below, self.root[below]


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b: long), named by its smallest node.

    Large-star and small-star steps alternate until each node hangs directly below the smallest
    one of its component; a step is one aggregation and one join, and the number of steps grows
    with the logarithm of the longest chain. Nodes with very many links are dealt over several
    tasks. Links with a null end and links of a node with itself are ignored.
    """
    edges = saved(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    before = None
    while (now := edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()) != before:
        before = now
        edges = saved(_small_star(saved(_large_star(edges))))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node below the smallest node around it."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return spread_join(both, least, "a", F.col("b"), "inner").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang every smaller neighbour of a node, and the node itself, below the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = spread_join(edges, least, "a", F.col("b"), "inner").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least).distinct()
