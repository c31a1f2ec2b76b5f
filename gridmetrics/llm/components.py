"""Connected components of a graph of links, as Spark jobs, and the numpy part run inside tasks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from gridmetrics.llm.tables import stored


def local_roots(n: int, u: np.ndarray, v: np.ndarray, parent: np.ndarray | None = None) -> np.ndarray:
    """For nodes 0..n-1 with links u-v: the smallest node each one reaches.

    `parent` continues an earlier result, so links can come block by block.
    """
    parent = np.arange(n) if parent is None else parent
    while True:
        a, b = parent[u], parent[v]
        open_ = a != b
        if not open_.any():
            return parent
        u, v, a, b = u[open_], v[open_], a[open_], b[open_]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while (parent[parent] != parent).any():
            parent = parent[parent]


def components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of `links` (a, b): component is the smallest node reached.

    Alternates two contractions until the links no longer change: each node
    passes its larger neighbours to its smallest one, then its smaller ones.
    A node's smallest neighbour is found by a grouped minimum, which Spark
    combines before the shuffle, so a node with very many links is no burden.
    Each pass is written to shared storage.  Links with a null end and links of
    a node to itself count for nothing; no links give no rows.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("x"))
        seen = Observation()
        links = stored(smaller.select("x.*").where("a <> b").distinct().observe(
            seen, F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("h")), "links")
        after = seen.get
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
