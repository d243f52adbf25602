"""Connected components of a large graph by alternating star joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import stored


def _to_least_neighbour(edges: DataFrame) -> DataFrame:
    """Link every node's neighbours ``b`` to the least node around ``a``.

    The minimum is aggregated before the join, so a node with very many
    neighbours is combined on the map side and its edges may be split.
    """
    least = edges.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return edges.join(least, "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (its least node) for every node of an edge.

    ``edges`` has two columns of one orderable type; direction, repeats and
    loops don't matter, and edges with a null end are ignored. Each round
    links the larger neighbours, then the smaller ones, to the least node
    around them; the graph has turned into stars when a round changes nothing,
    after a number of rounds that grows with the logarithm of its size.
    """
    a, b = edges.columns
    links = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))
    )
    links = stored(links.distinct(), "components")
    summary = [F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))]
    before = links.agg(*summary).first()
    while before[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_least_neighbour(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        joined = _to_least_neighbour(large)
        small = joined.select(F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("least").alias("b")), F.struct("a", F.col("least").alias("b")))).alias("e"))
        links = stored(small.select("e.a", "e.b").where("a != b").distinct(), "components")
        after = links.agg(*summary).first()
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
