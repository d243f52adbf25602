"""Sources mixed to target weights by Poisson replication.

Each source gets a mean repetition rate that brings its share of all text to
its target weight. A document's number of copies is drawn from the Poisson
distribution of that mean by inverting it at a uniform number hashed from the
document, so the same document gets the same copies in every run. The copies
are then dealt to partitions, and ordered within them, by another hash.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.tables import read_table, stored


def uniform(*columns: Column | str, seed: int) -> Column:
    """A number between 0 and 1, both excluded, hashed from columns."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 12)
    return (bits.cast("double") + 0.5) / float(1 << 52)


def poisson_quantile(u: Column, mean: Column) -> Column:
    """The least n at which the Poisson distribution of ``mean`` reaches ``u``; 0 where ``mean`` is null or 0.

    Chances are summed from ten standard deviations below the mean, where
    nothing measurable has been passed; the first one comes from Stirling's
    formula.
    """
    spread = 10 * F.sqrt(mean)
    first = F.greatest(F.floor(mean - spread), F.lit(0))
    log_factorial = first * F.log(first) - first + F.log(2 * math.pi * first) / 2 + 1 / (12 * first)
    chance = F.when(first > 0, F.exp(first * F.log(mean) - mean - log_factorial)).otherwise(F.exp(-mean))
    start = F.struct(chance.alias("p"), chance.alias("reached"), F.lit(0).alias("n"))

    def step(state: Column, k: Column) -> Column:
        p = state["p"] * mean / (first + k)
        more = state["reached"] < u
        return F.struct(p.alias("p"), F.when(more, state["reached"] + p).otherwise(state["reached"]).alias("reached"), (state["n"] + more.cast("int")).alias("n"))

    steps = F.sequence(F.lit(1), F.ceil(2 * spread + 20).cast("int"))
    return F.when(mean > 0, first.cast("int") + F.aggregate(steps, start, step, lambda state: state["n"])).otherwise(0)


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None, temperature: float, scale: float) -> DataFrame:
    """Mean copies per document of each ``source`` (columns ``__source``, ``__rate``)."""
    sizes = stored(docs.groupBy("source").agg(F.sum(F.length("text")).alias("chars")), "mixing")
    if weights is None:
        rated = sizes.withColumn("weight", F.pow(F.coalesce("chars", F.lit(0)).cast("double"), F.lit(temperature)))
    else:
        wanted = docs.sparkSession.createDataFrame([(k, float(v)) for k, v in weights.items()], "name string, weight double")
        rated = sizes.join(wanted, F.col("source") == F.col("name"), "left").fillna(0.0, ["weight"])
    total = rated.agg(F.sum("chars"), F.sum(F.when(F.col("chars") > 0, F.col("weight")))).first()
    share = F.col("weight") / F.lit(float(total[1] or math.inf))
    rate = F.when(F.col("chars") > 0, share * F.lit(scale * float(total[0] or 0)) / F.col("chars")).otherwise(F.lit(scale))
    return stored(rated.select(F.col("source").alias("__source"), rate.alias("__rate")), "mixing")


def mix(docs: DataFrame, weights: dict[str, float] | None = None, temperature: float = 0.7, scale: float = 1.0, seed: int = 11) -> DataFrame:
    """Documents repeated so that each source's text reaches its target weight, in random order.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; all columns are kept
    and none added. ``weights`` gives relative weights by source name, other
    sources get none; without it, a source weighs its text to the power of
    ``temperature``, which lifts small sources. ``scale`` is the size of the
    mix as a multiple of the corpus.

    A null source is a source of its own (weighted only by size). A source
    without text keeps the rate ``scale``. Repeated rows get equal copies. An
    empty table gives no rows.
    """
    rates = repetition_rates(docs, weights, temperature, scale)
    rated = docs.join(rates, docs["source"].eqNullSafe(rates["__source"]), "left")
    identity = [F.col("doc_id"), F.xxhash64("text")]
    copies = rated.withColumn("__copies", poisson_quantile(uniform(*identity, seed=seed), F.col("__rate")))
    dealt = copies.where("__copies > 0").withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies"))))
    dealt = dealt.withColumn("__order", F.xxhash64(F.lit(seed + 1), *identity, F.col("__copy"))).select(*docs.columns, "__order")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return dealt.repartition(parts, "__order").sortWithinPartitions("__order").select(*docs.columns)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table with its small sources lifted, shuffled."""
    return mix(read_table(spark, folder, "documents"))
