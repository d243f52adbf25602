"""Approximate nearest neighbours by inner product, on a neighbour graph.

Vectors are dealt into shards of about ``SHARD``, by a hash of their id. Within
all shards at once, NN-descent builds a graph that links each vector to its
nearest ones: every round joins the neighbours of neighbours to each vector,
which keeps the best. A query searches each shard greedily: it moves from
random starting points to the neighbours of the best vectors found so far until
none of them is new. The shards' results are merged.

Shards bound what a task holds, whatever the number of vectors. A wide search
(``WIDTH``) finds most neighbours even where vectors have no clusters.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.tables import read_table, stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHARD = 4096
DEGREE = 24
ROUNDS = 4
WIDTH = 96
STARTS = 32
# Queries that search a shard in one task.
BLOCK = 2048


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` (doubles) of the vectors that have an id, a value other than zero, and only finite values."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    nonzero = F.exists("embedding", lambda x: x != 0)
    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")).where(F.col("vec_id").isNotNull() & finite & nonzero)


def into_shards(vectors: DataFrame) -> DataFrame:
    """Vectors with their ``shard`` and ``node``, a number within it; a shard has vectors of one length only."""
    shards = max(1, math.ceil(vectors.count() / SHARD))
    placed = vectors.withColumn("shard", F.size("embedding").cast("long") * shards + F.pmod(F.xxhash64("vec_id"), F.lit(shards)))
    order = Window.partitionBy("shard").orderBy("vec_id")
    return stored(placed.withColumn("node", F.row_number().over(order) - 1), "vectors")


def matrix(rows: pd.DataFrame) -> np.ndarray:
    """The embeddings of a shard in the order of their nodes."""
    return np.stack(rows.sort_values("node")["embedding"].to_numpy()).astype(np.float64)


def neighbour_graph(placed: DataFrame) -> DataFrame:
    """The nearest vectors of each vector within its shard: ``shard``, ``node``, ``near`` (nodes)."""
    many = F.count("*").over(Window.partitionBy("shard"))
    draws = F.transform(F.sequence(F.lit(1), F.lit(DEGREE)), lambda i: F.pmod(F.xxhash64("node", "shard", i), F.col("many")).cast("int"))
    graph = placed.select("shard", "node", many.alias("many")).select("shard", "node", F.array_distinct(draws).alias("near"))

    def keep_nearest(near: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        x = matrix(vectors)
        best = []
        for node, lists in near.groupby("node")["further"]:
            found = np.unique(np.concatenate(lists.to_numpy()))
            found = found[found != node]
            likeness = x[found] @ x[node]
            best.append((node, found[np.argsort(-likeness, kind="stable")[:DEGREE]]))
        shard = vectors["shard"].iloc[0]
        return pd.DataFrame({"shard": shard, "node": [node for node, _ in best], "near": pd.Series([found.tolist() for _, found in best], dtype=object)})

    for _ in range(ROUNDS):
        graph = stored(graph, "vectors")
        ahead = graph.select("shard", "node", F.explode("near").alias("other"))
        both = ahead.unionByName(ahead.select("shard", F.col("other").alias("node"), F.col("node").alias("other")))
        around = both.groupBy("shard", F.col("node").alias("other")).agg(F.collect_set("other").alias("further"))
        further = ahead.join(around, ["shard", "other"]).select("shard", "node", "further")
        # The neighbours found so far stay candidates, so none is lost to a worse one.
        further = further.unionByName(graph.select("shard", "node", F.col("near").alias("further")))
        graph = further.groupBy("shard").cogroup(placed.groupBy("shard")).applyInPandas(keep_nearest, "shard long, node int, near array<int>")
    return stored(graph, "vectors")


def greedy_search(query: np.ndarray, x: np.ndarray, near: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes reached from ``starts`` and their inner products; ``near`` is -1 where a node has fewer neighbours."""
    likeness = np.full(len(x) + 1, -np.inf)
    reached, expanded = np.zeros(len(x) + 1, dtype=bool), np.zeros(len(x) + 1, dtype=bool)
    reached[-1] = True
    fresh = starts
    while len(fresh):
        reached[fresh] = True
        likeness[fresh] = x[fresh] @ query
        nodes = np.flatnonzero(reached[:-1])
        if len(nodes) > WIDTH:
            nodes = nodes[np.argpartition(-likeness[nodes], WIDTH)[:WIDTH]]
        nodes = nodes[~expanded[nodes]]
        expanded[nodes] = True
        fresh = near[nodes].ravel()
        fresh = np.unique(fresh[~reached[fresh]])
    nodes = np.flatnonzero(reached[:-1])
    return nodes, likeness[nodes]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` nearest found vectors of each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``embedding``; a query never finds its own
    id. Nearness is the inner product in double precision, ties go to the
    smaller id. Vectors that are null, zero or not finite take no part, and a
    query is compared only with vectors of its length. Repeated queries count
    once. Empty tables give no rows.
    """
    placed = into_shards(usable(vectors))
    graph = neighbour_graph(placed)
    index = stored(placed.join(graph, ["shard", "node"], "left"), "vectors")
    asked = stored(usable(queries).dropDuplicates(["vec_id"]), "vectors")
    blocks = max(1, math.ceil(asked.count() / BLOCK))
    shards = index.select("shard").distinct().select("shard", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    lengths = index.groupBy("shard").agg(F.first(F.size("embedding")).alias("length"))
    sent = asked.withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int")).withColumn("length", F.size("embedding"))
    sent = sent.join(lengths, "length").select(F.col("shard").alias("to_shard"), F.col("block").alias("to_block"), "vec_id", "embedding")

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        if asked.empty or held.empty:
            return empty
        held = held.sort_values("node")
        x, ids = matrix(held), held["vec_id"].to_numpy()
        near = np.full((len(x), DEGREE), -1)
        for node, found in enumerate(held["near"]):
            if found is not None:
                near[node, : len(found)] = found
        starts = np.unique(np.linspace(0, len(x) - 1, STARTS).astype(np.int64))
        parts = []
        for query_id, query in zip(asked["vec_id"], asked["embedding"], strict=True):
            nodes, likeness = greedy_search(np.asarray(query), x, near, starts)
            other = ids[nodes] != query_id
            nodes, likeness = nodes[other], likeness[other]
            best = np.lexsort((ids[nodes], -likeness))[:k]
            parts.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[nodes[best]], "score": likeness[best]}))
        return pd.concat(parts)

    copied = index.join(shards, "shard")
    found = sent.groupBy("to_shard", "to_block").cogroup(copied.groupBy("shard", "block")).applyInPandas(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest rows of every twentieth row of the ``embeddings`` table."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
