"""Mail-style threads turned into conversations by linking their quotations.

A reply repeats what it answers behind ``>`` signs, one more for each level.
Lines are parsed into levels; the lines without a sign are a message's own
text. Lines of one level up to an empty one or one of another level are a
passage. The sentences of every quoted passage are hashed and looked up among
those of earlier messages' own text, which gives the message that is answered,
also if the quotation was wrapped anew. Single lines are looked up too, for
passages quoted in part. Where the message answered is missing, the one that it
quoted in turn takes its place. The
links are followed to the first message of the conversation, and each message
is returned without quotations, with its place in the reply order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import stored

QUOTE = r"^\s*((?:>\s?)+)"


def quoted_lines(text: Column) -> Column:
    """The lines of a text as structs: quote ``level`` (0 for own text) and ``line`` without its signs."""

    def parse(line: Column) -> Column:
        signs = F.regexp_extract(line, QUOTE, 1)
        return F.struct(F.length(F.regexp_replace(signs, r"\s", "")).alias("level"), F.regexp_replace(line, QUOTE, "").alias("line"))

    return F.transform(F.split(F.coalesce(text, F.lit("")), r"\r?\n"), parse)


def passages(lines: Column, level: Column) -> Column:
    """The passages at a quote level of a text's ``quoted_lines``, with their line breaks."""
    kept = F.transform(lines, lambda q: F.when(q["level"] == level, q["line"]).otherwise(""))
    return F.split(F.array_join(kept, "\n"), r"\n\s*\n")


def passage_keys(passage: Column) -> Column:
    """Hashes of a passage's sentences (``whole``) and of its other lines.

    Only letters and digits count: mail programs rewrap and restyle quotations.
    """

    def keys(ends: str) -> Column:
        plain = F.transform(F.split(F.lower(passage), ends), lambda part: F.regexp_replace(part, r"[^\p{L}\p{N}]+", ""))
        return F.array_distinct(F.transform(F.filter(plain, lambda part: part != ""), lambda part: F.xxhash64(part)))

    def marked(found: Column, whole: bool) -> Column:
        return F.transform(found, lambda key: F.struct(key.alias("key"), F.lit(whole).alias("whole")))

    sentences = keys(r"(?<=[.!?])\s+")
    return F.concat(marked(sentences, True), marked(F.array_except(keys(r"\n"), sentences), False))


def reply_links(messages: DataFrame) -> DataFrame:
    """The message that each message answers: ``conv_id``, ``turn``, ``parent`` (null for none).

    One row per distinct (``conv_id``, ``turn``) without nulls. An own sentence
    or line counts for the earliest message that has it, so a repeated one has
    one origin. A passage's lines count only if none of its sentences is found,
    as a wrapped line may be a few common words. Of the messages found at the
    lowest quote level that has any, the latest is answered.
    """
    named = messages.where("conv_id is not null and turn is not null")
    levels = F.array_union(F.array(F.lit(0)), F.transform("lines", lambda q: q["level"]))
    each = named.select("conv_id", "turn", quoted_lines(F.col("text")).alias("lines")).select("conv_id", "turn", "lines", F.explode(levels).alias("level"))
    parts = each.select("conv_id", "turn", "level", F.posexplode(passages(F.col("lines"), F.col("level"))).alias("place", "passage"))
    keyed = stored(parts.select("conv_id", "turn", "level", "place", F.explode_outer(passage_keys(F.col("passage"))).alias("k")).select("conv_id", "turn", "level", "place", "k.key", "k.whole"), "threads")
    origins = keyed.where("level = 0 and key is not null").groupBy("conv_id", "key").agg(F.min("turn").alias("origin"))
    quotes = keyed.where("level > 0 and key is not null").join(origins, ["conv_id", "key"]).where("origin < turn")
    answered = quotes.groupBy("conv_id", "turn", "level", "place").agg(F.coalesce(F.max(F.when(F.col("whole"), F.col("origin"))), F.max("origin")).alias("origin"))
    parents = answered.groupBy("conv_id", "turn").agg(F.max(F.struct(-F.col("level"), "origin"))["origin"].alias("parent"))
    return keyed.groupBy("conv_id", "turn").agg(F.count("*").alias("lines")).drop("lines").join(parents, ["conv_id", "turn"], "left")


def follow_links(links: DataFrame) -> DataFrame:
    """Each message's first ancestor and its distance: ``conv_id``, ``turn``, ``parent``, ``root``, ``depth``.

    Every round doubles the distance that a message sees, so the rounds grow
    with the logarithm of the longest chain of replies. Messages that have found
    their first ancestor take no further part.
    """
    parent = F.col("parent")
    seen = stored(links.select("conv_id", "turn", "parent", F.coalesce("parent", "turn").alias("root"), parent.isNotNull().cast("long").alias("depth"), parent.isNull().alias("settled")), "threads")
    while not seen.where("not settled").isEmpty():
        further = seen.select("conv_id", F.col("turn").alias("root"), F.col("root").alias("next_root"), F.col("depth").alias("more"), "settled")
        moved = seen.where("not settled").drop("settled").join(further, ["conv_id", "root"])
        moved = moved.select("conv_id", "turn", "parent", F.col("next_root").alias("root"), (F.col("depth") + F.col("more")).alias("depth"), "settled")
        seen = seen.where("settled").unionByName(stored(moved, "threads"))
    return seen.drop("settled")


def conversations(messages: DataFrame) -> DataFrame:
    """Messages without quotations, each with its place in the reply order.

    ``messages`` has ``conv_id`` (the mailbox or list in which quotations are
    looked up), ``turn`` (the order of arrival), ``role`` and ``text``; other
    columns are ignored. Sorted by ``conv_id``, ``root``, ``depth`` and
    ``turn``, every message comes after the one it answers (``parent``).

    One row per input row, repeats included. Messages without ``conv_id`` or
    ``turn`` can't be linked: their ``root`` is their own turn, at depth 0. A
    message that only quotes has an empty text, and so has a null text.
    """
    linked = follow_links(reply_links(messages))
    own = F.filter(quoted_lines(F.col("text")), lambda q: q["level"] == 0)
    text = F.trim(F.array_join(F.transform(own, lambda q: q["line"]), "\n"))
    plain = messages.select("conv_id", "turn", "role", text.alias("text"))
    joined = plain.join(linked, ["conv_id", "turn"], "left")
    return joined.select("conv_id", F.coalesce("root", "turn").alias("root"), F.coalesce("depth", F.lit(0)).cast("long").alias("depth"), "turn", "parent", "role", "text")
