"""Document fingerprints by consistent weighted sampling.

A text is a bag of words. A word weighs as much as it has letters, because long
words tell more, times the number of its occurrences. For each of ``SAMPLES`` samples, every word draws two numbers
from a gamma distribution and one from a uniform one, all fixed by a hash of
the word. The draws turn its weight into a level and a rank, and the sample is
the word and level of the lowest rank. Two texts agree on a sample with a
chance equal to their generalised Jaccard similarity: over all words, the sum of
the lower of both weights over the sum of the higher.

Everything is Spark SQL. Rank and sampled value share one 64-bit number, so a
sample is a plain minimum.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.tables import read_table, stored

SAMPLES = 48
# Bits of a sample that name the sampled word and level; the rank has those above.
NAME_BITS = 26
# A word and its repeats in a sorted text. The possessive loop needs no stack, however long the run.
RUN = r"([^ ]+)(?: \1(?![^ ]))*+"


def fingerprints(texts: DataFrame, *keys: str) -> DataFrame:
    """The fingerprint of each text (column ``text``), as a string of four hexadecimal digits per sample.

    ``keys`` tell the texts apart; rows that share them count as one text, in
    which a word occurs as often as in the row that has it most. A table already
    partitioned by some of the keys isn't shuffled. A null text counts as empty,
    and all texts without words have one fingerprint.
    """
    words = F.sort_array(F.split(F.translate(F.coalesce("text", F.lit("")), "\n\t\r", "   "), " "))
    runs = F.regexp_extract_all(F.array_join(words, " "), F.lit(RUN), F.lit(0))
    terms = texts.select(*keys, F.explode_outer(runs).alias("run")).select(*keys, F.coalesce("run", F.lit("")).alias("run"))
    # With the spaces between, a run is as long as its words with one more letter each, less one.
    terms = terms.select(*keys, F.xxhash64(F.substring_index("run", " ", 1)).alias("term"), F.log(F.length("run") + F.lit(1.0)).alias("weight"))

    def sample(k: int) -> Column:
        bits = F.xxhash64(F.lit(k), "term")
        # Five uniform numbers of twelve bits each.
        u = [(F.shiftrightunsigned(bits, 12 * i).bitwiseAND(4095).cast("double") + 0.5) / 4096.0 for i in range(5)]
        # The negative logarithm of a product of two uniform numbers has a gamma distribution of shape 2.
        r, c, beta = -F.log(u[0] * u[1]), -F.log(u[2] * u[3]), u[4]
        level = F.floor(F.col("weight") / r + beta)
        rank = ((F.log(c) - r * (level - beta + 1) + 256) * float(1 << 28)).cast("long")
        name = bits.bitwiseXOR(F.shiftrightunsigned(bits, 29)).bitwiseXOR(level).bitwiseAND((1 << NAME_BITS) - 1)
        return F.min(F.shiftleft(rank, NAME_BITS).bitwiseOR(name)).alias(f"s{k}")

    sampled = terms.groupBy(*keys).agg(*(sample(k) for k in range(SAMPLES)))
    digits = [F.lpad(F.hex(F.col(f"s{k}").bitwiseAND(0xFFFF)), 4, "0") for k in range(SAMPLES)]
    return sampled.select(*keys, F.lower(F.concat(*digits)).alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """The share of samples on which two fingerprints agree."""
    agreed = [(F.substring(a, 4 * k + 1, 4) == F.substring(b, 4 * k + 1, 4)).cast("int") for k in range(SAMPLES)]
    return reduce(add, agreed) / float(SAMPLES)


def next_ids(docs: DataFrame) -> DataFrame:
    """Each ``doc_id`` with the next lower one, ``next_id``; the lowest is followed by the highest.

    Ids are sorted across partitions; the next id of a partition's last row is
    the first of the following partition.
    """
    ids = docs.select("doc_id", F.length("text").alias("n_chars")).repartitionByRange(F.col("doc_id").desc())
    ids = stored(ids.withColumn("part", F.spark_partition_id()), "fingerprints")
    heads = ids.groupBy("part").agg(F.max("doc_id").alias("head"))
    follow = heads.select("part", F.lead("head").over(Window.orderBy("part")).alias("after"))
    order = Window.partitionBy("part").orderBy(F.col("doc_id").desc())
    within = ids.withColumn("next_id", F.lead("doc_id").over(order)).join(F.broadcast(follow), "part")
    highest = ids.agg(F.max("doc_id")).first()[0]
    return within.select("doc_id", "n_chars", F.coalesce("next_id", "after", F.lit(highest)).alias("next_id"))


def with_spliced_text(docs: DataFrame) -> DataFrame:
    """Each document and a copy whose last third is replaced by the beginning of the next document.

    Columns ``doc_id``, ``n_chars``, ``next_id``, ``text``, ``edited``. The next
    document is that of the next lower id. Rows without an id are left out.
    """
    docs = docs.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    following = stored(next_ids(docs), "fingerprints")
    third = F.floor(F.col("n_chars") / 3).cast("int")
    # Both joins take the documents by id, so Spark shuffles their texts once.
    before = following.select(F.col("next_id").alias("doc_id"), F.col("doc_id").alias("before_id"), "n_chars", third.alias("third"))
    begins = docs.join(before, "doc_id").select(F.col("before_id").alias("doc_id"), "n_chars", F.col("doc_id").alias("next_id"), F.substring("text", F.lit(1), F.col("third")).alias("begin"))
    joined = docs.join(begins, "doc_id")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars") - third), "begin")
    return joined.select("doc_id", F.col("n_chars").cast("long").alias("n_chars"), "next_id", "text", edited.alias("edited"))


def splice_report(docs: DataFrame) -> DataFrame:
    """How alike fingerprints are of each document, its spliced copy and the next document."""
    both = with_spliced_text(docs)
    versions = F.explode(F.array(F.struct(F.lit(0).alias("version"), "text"), F.struct(F.lit(1).alias("version"), F.col("edited").alias("text")))).alias("v")
    facts = F.when(F.col("v.version") == 1, F.sha2("v.text", 256)).alias("edited_sha256")
    rows = both.select("doc_id", "n_chars", "next_id", versions).select("doc_id", "n_chars", "next_id", "v.version", "v.text", facts)
    prints = fingerprints(rows, "doc_id", "n_chars", "next_id", "version", "edited_sha256")
    of = {version: F.max(F.when(F.col("version") == version, F.col("fingerprint"))) for version in (0, 1)}
    prints = stored(prints.groupBy("doc_id", "n_chars", "next_id").agg(F.max("edited_sha256").alias("edited_sha256"), of[0].alias("fingerprint"), of[1].alias("edited_fingerprint")), "fingerprints")
    following = prints.select(F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("next_fingerprint"))
    joined = prints.join(following, "next_id")
    return joined.select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )


def spliced_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of the ``documents`` table and of spliced copies of its texts."""
    return splice_report(read_table(spark, folder, "documents"))
