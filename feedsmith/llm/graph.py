"""Connected components, inside one task (numpy) and across a cluster (joins)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsmith.llm.text import written


def label_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes named by the links ``a[i] - b[i]`` and the smallest node of each one's component."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    u, v = at[:len(a)], at[len(a):]
    label = np.arange(len(nodes))
    while True:
        lu, lv = label[u], label[v]
        open_ = lu != lv
        if not open_.any():
            return nodes, nodes[label]
        low, high = np.minimum(lu, lv)[open_], np.maximum(lu, lv)[open_]
        np.minimum.at(label, high, low)      # hook the larger root under the smaller one
        while True:                          # then let every node point at its root
            up = label[label]
            if np.array_equal(up, label):
                break
            label = up


def connected_components(links: DataFrame) -> DataFrame:
    """``node, label`` for every node of ``links`` (columns ``a, b``); label is the smallest node reachable.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours. Each round at least
    halves the depth of the trees, so a handful of rounds ends it. Links stay narrow rows and are never grouped
    whole: only a minimum per node is aggregated. Every round is written to a table, so a
    lost executor costs one round.
    """
    def round_of(edges: DataFrame, larger: bool) -> DataFrame:
        # larger: a hands its larger neighbours on; else b's are the smaller ones of a
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else \
            edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        met = both.join(lowest, "a")
        if larger:
            out = met.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        else:
            out = met.select(F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("low").alias("b")),
                                               F.struct("a", F.col("low").alias("b")))).alias("e")).select("e.*")
        return out.where("a <> b").distinct()

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = written(links.where("a <> b").distinct(), "links")
    before = state(edges)
    while before[0]:
        edges = written(round_of(round_of(edges, True), False), "links")
        after = state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("label")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("label")).distinct())
