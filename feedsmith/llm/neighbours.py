"""Nearest neighbours by cosine, with a neighbour graph built by NN-descent.

Vectors are dealt to blocks of bounded size, each with a graph of its own. A graph starts with random
neighbours; in every round a join lists the neighbours of each vector's neighbours, and the nearest of them replace those it had,
until hardly any changes. A query walks each block's graph greedily: from a few
entry points it always goes on from the nearest vector not yet visited. Equal vectors are one node of a graph.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedsmith.llm.text import written

BLOCK_VECTORS = 8192
NEIGHBOURS = 32
ROUNDS = 8
# A graph is done when fewer neighbours than this share changed in a round.
SETTLED = 0.01
# Nearest vectors that a query keeps while it walks, and entry points it starts from.
BEAM = 160
ENTRIES = 64


def unit(vectors: pd.Series) -> np.ndarray:
    """Vectors as rows of length one."""
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)      # squares of extreme numbers stay finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector has a direction: no null, zero, NaN or infinite one, and the length that most have."""
    whole = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()) \
        .where(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
               & F.exists("embedding", lambda x: x != 0)).select("vec_id", "embedding")
    common = whole.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return whole.where(F.size("embedding") == (common["n"] if common else 0))


def build_graph(nodes: DataFrame, neighbours: int = NEIGHBOURS, rounds: int = ROUNDS) -> DataFrame:
    """``block, place, near`` for ``nodes`` (columns ``block, place, size, embedding``): the places of each one's neighbours."""
    def nearest(_, members: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        members = members.sort_values("place")
        points = unit(members["embedding"]).astype(np.float32)
        out = []
        for place, old, found in zip(candidates["place"], candidates["near"], candidates["found"]):
            ids = np.unique(np.concatenate([old, found]))
            ids = ids[ids != place]
            if len(ids) > neighbours:
                ids = ids[np.argpartition(-(points[ids] @ points[place]), neighbours - 1)[:neighbours]]
            out.append((place, ids, len(np.setdiff1d(ids, old, assume_unique=True))))
        graph = pd.DataFrame(out, columns=["place", "near", "changed"])
        return graph.assign(block=members["block"].iloc[0])

    # random neighbours, drawn by hash so that a repeated task draws the same
    drawn = F.transform(F.sequence(F.lit(1), F.lit(neighbours)), lambda i: F.pmod(F.xxhash64("block", "place", i), F.col("size")).cast("int"))
    graph = written(nodes.select("block", "place", F.array_distinct(drawn).alias("near")), "graph")
    spread = nodes.select("block", "place", "embedding")
    for _ in range(rounds):
        links = graph.select("block", "place", F.explode("near").alias("other"))
        both = links.union(links.select("block", F.col("other").alias("place"), F.col("place").alias("other"))).distinct()
        known = written(both.groupBy("block", "place").agg(F.collect_list("other").alias("near")), "near")
        steps = known.select("block", F.col("place").alias("start"), F.explode("near").alias("place"))
        found = steps.join(known, ["block", "place"]).groupBy("block", F.col("start").alias("place")) \
                     .agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("found"))
        candidates = graph.select("block", "place", "near").join(found, ["block", "place"])
        graph = written(spread.groupBy("block").cogroup(candidates.groupBy("block"))
                        .applyInPandas(nearest, "block int, place int, near array<int>, changed long"), "graph")
        size, changed = graph.agg(F.sum(F.size("near")), F.sum("changed")).first()
        if not size or changed < SETTLED * size:
            break
    return graph.select("block", "place", "near")


def walk(points: np.ndarray, near: np.ndarray, queries: np.ndarray, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
    """Places and cosines of the ``beam`` nearest points that each query meets; ``near`` is padded with -1."""
    n, rows = len(points), np.arange(len(queries))[:, None]
    entries = np.unique(np.linspace(0, n - 1, ENTRIES).astype(int))
    seen = np.zeros((len(queries), n + 1), bool)         # the last column stands for padding
    seen[:, entries] = True
    seen[:, n] = True
    places = np.full((len(queries), beam), n)
    cosines = np.full((len(queries), beam), -np.inf, np.float32)
    fresh = np.broadcast_to(entries, (len(queries), len(entries)))
    visited = np.ones((len(queries), beam), bool)
    while True:
        close = np.einsum("qkd,qd->qk", points[np.minimum(fresh, n - 1)], queries)
        close[fresh == n] = -np.inf
        every, scores = np.hstack([places, fresh]), np.hstack([cosines, close])
        done = np.hstack([visited, fresh == n])
        best = np.argsort(-scores, axis=1, kind="stable")[:, :beam]
        places, cosines, visited = (np.take_along_axis(x, best, 1) for x in (every, scores, done))
        if visited.all():
            return places, cosines
        step = np.argmin(visited, axis=1)[:, None]       # the nearest one not visited yet
        open_ = ~np.take_along_axis(visited, step, 1)
        np.put_along_axis(visited, step, True, 1)
        fresh = np.where(open_, near[np.minimum(np.take_along_axis(places, step, 1)[:, 0], n - 1)], -1)
        fresh = np.where(fresh < 0, n, fresh)
        fresh = np.where(seen[rows, fresh], n, fresh)
        seen[rows, fresh] = True


def search(vectors: DataFrame, queries: DataFrame, k: int = 5, block_vectors: int = BLOCK_VECTORS) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest rows of ``vectors`` found for each row of ``queries``, never itself.

    Both have columns ``vec_id, embedding``. ``score`` is the cosine in double precision; ties go to the smaller vec_id.
    Vectors without a direction take no part, and neither do those whose length differs from most. A query with fewer than
    ``k`` others gets them all.
    """
    rows = written(usable(vectors).withColumn("node", F.xxhash64("embedding")), "vectors")
    asked = usable(queries).withColumn("node", F.xxhash64("embedding"))
    # equal vectors are one node; k + 1 of them suffice for every answer
    members = rows.select("node", "vec_id").withColumn("turn", F.row_number().over(Window.partitionBy("node").orderBy("vec_id"))) \
                  .where(F.col("turn") <= k + 1).select("node", "vec_id")
    distinct = rows.groupBy("node").agg(F.first("embedding").alias("embedding"))
    blocks = distinct.count() // block_vectors + 1
    place = Window.partitionBy("block").orderBy("node")
    nodes = written(distinct.withColumn("block", F.pmod("node", F.lit(blocks)).cast("int"))
                    .withColumn("place", F.row_number().over(place) - 1)
                    .withColumn("size", F.count(F.lit(1)).over(Window.partitionBy("block"))), "nodes")
    graph = build_graph(nodes)

    def answer(_, members: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(members) or not len(asked):
            return pd.DataFrame(columns=["query_id", "node", "score"])
        members = members.sort_values("place")
        points, wanted = unit(members["embedding"]), unit(asked["embedding"])
        near = np.full((len(members), max(1, members["near"].map(len).max())), -1)
        for i, ids in enumerate(members["near"]):
            near[i, :len(ids)] = ids
        out = []
        for at in range(0, len(wanted), 256):            # queries at once: a flag for each point and query
            some, ids = wanted[at:at + 256], asked["query_id"].to_numpy()[at:at + 256]
            places, cosines = walk(points.astype(np.float32), near, some.astype(np.float32))
            places, cosines = places[:, :2 * k + 2], cosines[:, :2 * k + 2]
            exact = np.einsum("qkd,qd->qk", points[np.minimum(places, len(points) - 1)], some)
            met = np.isfinite(cosines)
            out.append(pd.DataFrame({"query_id": np.repeat(ids, places.shape[1])[met.ravel()],
                                     "node": members["node"].to_numpy()[places[met]], "score": exact[met]}))
        return pd.concat(out)

    everywhere = asked.select(F.col("vec_id").alias("query_id"), "embedding", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    found = nodes.join(graph, ["block", "place"]).select("block", "place", "node", "embedding", "near").groupBy("block") \
        .cogroup(everywhere.groupBy("block")).applyInPandas(answer, "query_id long, node long, score double")
    # a query's own node holds its equals, whether the walk met it or not
    own = asked.select(F.col("vec_id").alias("query_id"), "node", F.lit(1.0).alias("score"))
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.join(own, ["query_id", "node"], "left_anti").union(own).join(members, "node") \
        .where(F.col("vec_id") != F.col("query_id")) \
        .withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
