"""Measures for several groupings of the same columns at once, totals included.

A level is the list of key columns that a result is grouped by; the other keys
are null in its rows, and ``grouped_by`` names the level's keys.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def all_levels(keys: list[str]) -> list[tuple[str, ...]]:
    """Every subset of the keys, from none to all of them."""
    return [level for size in range(len(keys) + 1) for level in combinations(keys, size)]


def distinct_by_level(df: DataFrame, value: str, keys: list[str], levels: list[tuple[str, ...]], alias: str) -> DataFrame:
    """Exact number of distinct non-null values per group of each level.

    The rows are shuffled once, by value: a value's set of key combinations says
    in which groups of every level it counts, so no row is copied per level. The
    keys together should have few combinations, as a value holds all of its own.
    """
    types = dict(df.dtypes)
    places = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.collect_set(F.struct(*keys)).alias("places"))

    def groups(level: tuple[str, ...]):
        def group(place):
            parts = [place[key] if key in level else F.lit(None).cast(types[key]) for key in keys]
            return F.struct(F.lit(",".join(level)).alias("grouped_by"), *[part.alias(key) for key, part in zip(keys, parts, strict=True)])

        return F.array_distinct(F.transform("places", group))

    each = places.select(F.inline(F.concat(*[groups(level) for level in levels])))
    return each.groupBy("grouped_by", *keys).agg(F.count(F.lit(1)).alias(alias))
