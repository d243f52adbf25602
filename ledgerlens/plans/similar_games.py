"""For each game, the games most like it by the labels they share.

Comparing all games would take time that grows with the square of the catalog.
Instead, the distinct sets of labels are sorted ``ORDERS`` times, each time with
the labels of a set in another random order: the more labels two sets share, the
likelier they begin alike and so stand close together. A set is compared with
the ``REACH`` sets on either side of it. As sets that begin alike are next to
each other however many there are, neither figure has to grow with the catalog.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.scalar import split_list
from ledgerlens.plans.games import games
from ledgerlens.session import new_run_dir
from ledgerlens.sources.tables import load_game_catalog

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ORDERS = 48
REACH = 48


def labelled_games(catalog: DataFrame) -> DataFrame:
    """``app_id`` and ``labels`` (sorted hashes) of the games that have any; a tag and a genre of one name differ."""
    kinds = ["tags", "genres", "categories"]

    def hashed(kind: str) -> Column:
        return F.transform(split_list(kind), lambda label: F.xxhash64(F.lit(kind), label))

    labels = F.array_sort(F.concat(*[hashed(kind) for kind in kinds]))
    return games(catalog, kinds).select("app_id", labels.alias("labels")).where(F.size("labels") > 0)


def shared_labels(rows: pd.Series, reach: int) -> np.ndarray:
    """Similarity of each row's labels to those of the rows up to ``reach`` before and after it; 0 past the ends."""
    sizes = rows.str.len().to_numpy()
    known, place = np.unique(np.concatenate(rows.to_numpy()), return_inverse=True)
    held = np.zeros((len(rows), len(known) // 64 + 1), dtype=np.uint64)
    np.bitwise_or.at(held, (np.repeat(np.arange(len(rows)), sizes), place // 64), np.uint64(1) << (place % 64).astype(np.uint64))
    similarity = np.zeros((len(rows), 2 * reach + 1))
    for step in range(1, min(reach, len(rows) - 1) + 1):
        both = np.bitwise_count(held[:-step] & held[step:]).sum(axis=1, dtype=np.int64)
        ratio = both / (sizes[:-step] + sizes[step:] - both)
        similarity[:-step, reach + step] = ratio
        similarity[step:, reach - step] = ratio
    return similarity


def similar_sets(sets: DataFrame, k: int) -> DataFrame:
    """The ``k`` most similar other sets found for each set: ``set_id`` and ``near`` (``similarity``, ``other``)."""
    orders = F.explode(F.sequence(F.lit(1), F.lit(ORDERS))).alias("number")
    shuffled = sets.select("set_id", "labels", orders).select(
        "set_id", "number", F.array_sort(F.transform("labels", lambda label: F.xxhash64(label, "number"))).alias("labels")
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, rows in batch.groupby("number"):
                similarity, ids = shared_labels(rows["labels"], REACH), rows["set_id"].to_numpy()
                best = np.argsort(-similarity, axis=1, kind="stable")[:, :k]
                value = np.take_along_axis(similarity, best, axis=1)
                row, column = np.nonzero(value)
                other = ids[row + best[row, column] - REACH]
                yield pd.DataFrame({"set_id": ids[row], "similarity": value[row, column], "other": other})

    # Sets at the edge of a batch miss some neighbours there, but not in the other orders.
    sorted_sets = shuffled.repartitionByRange("number", "labels").sortWithinPartitions("number", "labels")
    found = sorted_sets.mapInPandas(compare, "set_id long, similarity double, other long")
    near = F.sort_array(F.collect_set(F.struct("similarity", "other")), asc=False)
    return found.groupBy("set_id").agg(F.slice(near, 1, k).alias("near"))


def similar_games(catalog: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` games most like each game: ``app_id``, ``rank``, ``similar_app_id``, ``similarity``.

    Similarity is the number of labels (tags, genres and categories) that both
    games have over the number that at least one has. It is exact for every pair
    returned; now and then a slightly less similar game takes a better one's
    place. Of equally similar games the larger ``app_id`` comes first. Games
    without labels have no rows, and only games that share a label are listed.
    """
    spark = catalog.sparkSession
    folder = new_run_dir(spark, "similar_games")
    labelled_games(catalog).write.parquet(f"{folder}/games")
    labelled = spark.read.parquet(f"{folder}/games")
    # One more than k, as a game isn't its own neighbour. However many games share a set, few of them are kept.
    place = F.row_number().over(Window.partitionBy("labels").orderBy(F.desc("app_id")))
    members = labelled.withColumn("place", place).where(F.col("place") <= k + 1)
    members.groupBy("labels").agg(F.max("app_id").alias("set_id"), F.collect_list("app_id").alias("members")).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")

    near = similar_sets(sets, k).select("set_id", F.inline("near"))
    near = near.unionByName(sets.select("set_id", F.lit(1.0).alias("similarity"), F.col("set_id").alias("other")))
    reached = near.join(sets.select(F.col("set_id").alias("other"), F.explode("members").alias("similar_app_id")), "other")
    ranked = F.sort_array(F.collect_list(F.struct("similarity", "similar_app_id")), asc=False)
    choices = reached.groupBy("set_id").agg(F.slice(ranked, 1, k + 1).alias("choices")).join(sets.select("set_id", "labels"), "set_id")
    others = F.slice(F.filter("choices", lambda c: c["similar_app_id"] != F.col("app_id")), 1, k)
    each = labelled.join(choices, "labels").select("app_id", F.posexplode(others).alias("place", "c"))
    return each.select("app_id", (F.col("place") + 1).alias("rank"), "c.similar_app_id", "c.similarity")


def similar_games_job(spark: SparkSession, folder: str) -> DataFrame:
    """The five games most like each game of the catalog, for recommendations."""
    return similar_games(load_game_catalog(spark, folder))
