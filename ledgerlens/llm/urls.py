"""URLs filtered by domain rules, and elsewhere by a character language model.

A rule allows or blocks a host with all its subdomains from a path on; the
longest fitting rule decides. URLs without a rule are judged by two smoothed
variable-order Markov models, one of the URLs that rules allow and one of those
they block: each character's chance given the two before it is mixed with its
chance given one and given none. The mean log-likelihood difference per
character is compared with a threshold at which both kinds of known URLs are
told apart best.

Characters are reduced to ``SYMBOLS``, so a model is a table of fixed size. It
is complete: unseen combinations have their smoothed chance.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.tables import read_table, stored

# Host and path from which a rule holds, and what it decides.
RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
# "^" begins a URL, "0" stands for any digit and "_" for any other character.
SYMBOLS = "^0_abcdefghijklmnopqrstuvwxyz/.-?=&#:"
# Weight of the shorter context's chance, in observations.
SMOOTHING = 4.0


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, A-Z lower-cased, and path; both empty for a null URL or one without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def decide(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest fitting rule as a struct (``rule``, ``verdict``), or null."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for name, start, verdict in sorted(rules, key=lambda rule: len(rule[0] + rule[1])):
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def trigrams(urls: DataFrame, *keep: str) -> DataFrame:
    """One row per character: ``gram`` is the character after the two before it."""
    plain = F.regexp_replace(F.regexp_replace(F.lower(F.coalesce("url", F.lit(""))), "[0-9]", "0"), r"[^0a-z/.\-?=&#:]", "_")
    text = F.concat(F.lit("^^"), plain)
    at = F.explode(F.sequence(F.lit(1), F.length("padded") - 2)).alias("at")
    return urls.select(*keep, text.alias("padded")).where(F.length("padded") > 2).select(*keep, "padded", at).select(*keep, F.substring("padded", F.col("at"), F.lit(3)).alias("gram"))


def character_models(known: DataFrame) -> DataFrame:
    """The log-likelihood ratio (``ratio``) of every possible ``gram``, from URLs with a ``verdict``."""
    counts = trigrams(known, "verdict").groupBy("verdict", "gram").agg(F.count("*").alias("n"))
    symbols = F.array(*map(F.lit, SYMBOLS))
    grid = known.sparkSession.range(1).select(F.explode(symbols).alias("a"))
    for name in "bc":
        grid = grid.select("*", F.explode(symbols).alias(name))
    grid = grid.select("*", F.explode(F.array(F.lit("allow"), F.lit("block"))).alias("verdict"), F.concat("a", "b", "c").alias("gram"))
    grid = grid.join(counts, ["verdict", "gram"], "left").fillna(0, ["n"])

    def seen(*given: str) -> Column:
        return F.sum("n").over(Window.partitionBy("verdict", *given))

    chance = F.lit(1.0 / len(SYMBOLS))
    for context in ([], ["b"], ["a", "b"]):
        chance = (seen(*context, "c") + SMOOTHING * chance) / (seen(*context) + SMOOTHING)
    sign = F.when(F.col("verdict") == "allow", 1).otherwise(-1)
    return grid.select("gram", (sign * F.log(chance)).alias("part")).groupBy("gram").agg(F.sum("part").alias("ratio"))


def with_ratio(urls: DataFrame, models: DataFrame) -> DataFrame:
    """Distinct ``url`` with its mean log-likelihood difference per character, ``score``."""
    return trigrams(urls.select("url").distinct(), "url").join(F.broadcast(models), "gram").groupBy("url").agg(F.avg("ratio").alias("score"))


def unseen_scores(known: DataFrame) -> DataFrame:
    """Known URLs with the ``score`` that they get from models of the other half of them."""
    halves = known.withColumn("half", F.pmod(F.xxhash64("url"), F.lit(2)))
    first, second = (halves.where(F.col("half") == half) for half in (0, 1))
    return with_ratio(first, character_models(second)).unionByName(with_ratio(second, character_models(first)))


def threshold(scored: DataFrame) -> float:
    """The least ``score`` to allow: it makes the fewest errors on known URLs, each ``verdict`` weighing the same.

    It lies halfway between the known scores around it. 0 unless both kinds are known. Scores are counted in hundredths, so Spark
    orders a small table.
    """
    good, bad = ((F.col("verdict") == verdict).cast("long") for verdict in ("allow", "block"))
    bins = scored.groupBy(F.round("score", 2).alias("least")).agg(F.sum(good).alias("good"), F.sum(bad).alias("bad"))
    below, every = Window.orderBy("least").rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    lost = F.coalesce(F.sum("good").over(below), F.lit(0)) / F.nullif(F.sum("good").over(every), F.lit(0))
    caught = F.coalesce(F.sum("bad").over(below), F.lit(0)) / F.nullif(F.sum("bad").over(every), F.lit(0))
    halfway = (F.col("least") + F.coalesce(F.lag("least").over(Window.orderBy("least")), "least")) / 2
    best = bins.select(halfway.alias("least"), (lost - caught).alias("cost")).where("cost is not null").orderBy("cost", "least").first()
    return float(best["least"]) if best else 0.0


def judge(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """Judge the ``url`` of every page: columns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``score``.

    One row per input row; other columns are ignored. ``rule`` is null where the
    models decide. A URL that is null or empty scores 0. An empty table gives no
    rows.
    """
    host, path = host_and_path(F.coalesce("url", F.lit("")))
    ruled = pages.select("page_id", "url", host.alias("host"), path.alias("path")).withColumn("found", decide(F.col("host"), F.col("path"), rules))
    known = ruled.where("found is not null").select("url", "found.verdict")
    models = stored(character_models(known), "urls")
    scores = stored(with_ratio(pages, models), "urls")
    least = threshold(known.join(unseen_scores(known), "url"))
    score = F.coalesce("score", F.lit(0.0))
    judged = F.coalesce("found.verdict", F.when(score >= least, "allow").otherwise("block"))
    return ruled.join(scores, "url", "left").select("page_id", "host", "path", F.col("found.rule").alias("rule"), judged.alias("verdict"), score.alias("score"))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The URLs of the ``pages`` table judged by ``RULES`` and the models learned from them."""
    return judge(read_table(spark, folder, "pages"))
