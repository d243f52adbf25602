"""Documents packed into fixed-length token sequences by column generation.

Every document is tokenized, ended with a separator token and cut into pieces
of at most one sequence; all but its last piece are full sequences. What is
left is a cutting-stock problem: sequences of ``capacity`` tokens have to hold
pieces of given lengths with as little padding as possible.

Lengths are counted in classes of ``STEP`` tokens, so the histogram is small
however large the corpus. On the histogram a linear program chooses how often
to use each pattern (how many pieces of each class share a sequence). New
patterns are found by a knapsack over the program's prices until none improves
it; the solution is rounded down and the few pieces left over are packed
greedily. Spark then numbers the pieces of each class and looks up the sequence
of each number.
"""

from __future__ import annotations

import os
import re
import sys
from array import array
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from ledgerlens.llm.tables import read_table, stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Tokens in a length class.
STEP = 16
# The linear program ends within this share of the fewest sequences that could hold all tokens.
TOLERANCE = 2e-4
# Tokenized words that a task remembers before it starts afresh.
REMEMBERED = 400_000
# A run of Latin letters and a run of ASCII signs (no apostrophe), either of which may be missing: always tokens apart.
PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]*)([!-&(-/:-@\[-`{-~]*)")
PROBE = "Élan, naïve (words) aren't\nsplit: 12 apart..."
# How byte-level vocabularies write the accented letters among them.
LETTERS = {ord(c): ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(c)[0][0] for c in "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"}


class WordIds:
    """Token ids of texts as little-endian unsigned 32-bit integers; words are tokenized at first sight.

    The tokenizer drops white space and never joins words across it, so a
    text's ids are those of its space-separated parts in order.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.known: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {"": b""}
        self.special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]

    def lowered(self, text: str) -> str:
        """The text with A-Z in lower case, as the tokenizer takes it, so that fewer words differ."""
        lower = text.encode().lower().decode()
        return text if any(token in lower for token in self.special) else lower

    def part(self, part: str) -> bytes:
        """Ids of a run of letters or of signs, which the vocabulary's model takes as it is."""
        if part not in self.parts:
            self.parts[part] = array("I", [token.id for token in self.tokenizer.model.tokenize(part.lower().translate(LETTERS))]).tobytes()
        return self.parts[part]

    def learn(self, words: list[str]) -> None:
        """Tokenize new words: plain ones part by part, which is several times as fast, others in whole."""
        others = []
        for word in words:
            if plain := PLAIN.fullmatch(word):
                self.known[word] = self.part(plain[1]) + self.part(plain[2])
            else:
                others.append(word)
        found = self.tokenizer.encode_batch_fast(others, add_special_tokens=False)
        self.known.update(zip(others, (array("I", word.ids).tobytes() for word in found), strict=True))

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        for at in range(0, len(texts), 64):
            split = [self.lowered(text).replace("\n", " ").split(" ") for text in texts[at : at + 64]]
            new = list(set().union(*split).difference(self.known))
            if len(self.known) + len(new) > REMEMBERED:
                self.known, self.parts = {}, {"": b""}
                new = list(set().union(*split))
            self.learn(new)
            for words in split:
                yield b"".join(map(self.known.__getitem__, words))


def pieces(docs: DataFrame, tokenizer_json: str, separator: int, capacity: int, keep_ids: bool) -> DataFrame:
    """Tokenize documents and cut them into numbered pieces.

    ``task`` and ``number`` count the pieces of each length class within a
    task, so that no shuffle is needed to rank them; store the result before use.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds(Tokenizer.from_str(tokenizer_json))
        task, seen = TaskContext.get().partitionId(), {}
        for batch in batches:
            out = {name: [] for name in ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "size", "task", "number", "ids")}
            texts = [text or "" for text in batch["text"].to_pylist()]
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), words.encode(texts), strict=True):
                ids += separator.to_bytes(4, "little")
                total = len(ids) // 4
                for start in range(0, total, capacity):
                    piece = ids[4 * start : 4 * (start + capacity)]
                    length = len(piece) // 4
                    size = -(-length // STEP)
                    number = seen[size] = seen.get(size, -1) + 1
                    row = (doc_id, start, length, crc32(piece), total, size, task, number, np.frombuffer(piece, dtype="<i4") if keep_ids else None)
                    for column, value in zip(out.values(), row, strict=True):
                        column.append(value)
            if not keep_ids:
                del out["ids"]
            yield pa.RecordBatch.from_pydict(out, schema=pa.schema([(name, types[name]) for name in out]))

    types = dict.fromkeys(("start", "length", "ids_crc32", "doc_tokens", "number"), pa.int64()) | {"size": pa.int32(), "task": pa.int32(), "ids": pa.list_(pa.int32())}
    types["doc_id"] = pa.int64()
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, size int, task int, number long" + ", ids array<int>" * keep_ids
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def best_pattern(prices: np.ndarray, sizes: np.ndarray, room: int, stock: np.ndarray | None = None) -> np.ndarray:
    """Counts per size (ascending) of the most valuable pattern that fits into ``room``, unbounded or within ``stock``.

    Dynamic programming over the room: stock limits are met by splitting each
    size's count into powers of two, each used once at most.
    """
    if stock is None:
        value, choice = np.zeros(room + 1), np.full(room + 1, -1)
        for r in range(1, room + 1):
            fitting = int(np.searchsorted(sizes, r, side="right"))
            value[r] = value[r - 1]
            if fitting:
                gains = value[r - sizes[:fitting]] + prices[:fitting]
                k = int(gains.argmax())
                if gains[k] > value[r] + 1e-12:
                    value[r], choice[r] = gains[k], k
        counts, r = np.zeros(len(sizes), dtype=np.int64), room
        while r > 0:
            if choice[r] < 0:
                r -= 1
            else:
                counts[choice[r]] += 1
                r -= int(sizes[choice[r]])
        return counts
    value = np.zeros(room + 1)
    bundles, taken = [], []
    for k, size in enumerate(sizes):
        left, many = min(int(stock[k]), room // int(size)), 1
        while left > 0:
            many = min(many, left)
            bundles.append((k, many))
            left -= many
            many *= 2
    for k, many in bundles:
        weight = int(sizes[k]) * many
        better = np.zeros(room + 1, dtype=bool)
        if weight <= room:
            with_it = value[: room + 1 - weight] + prices[k] * many
            better[weight:] = with_it > value[weight:] + 1e-12
            value[weight:] = np.where(better[weight:], with_it, value[weight:])
        taken.append(better)
    counts, r = np.zeros(len(sizes), dtype=np.int64), room
    for (k, many), better in zip(reversed(bundles), reversed(taken), strict=True):
        if better[r]:
            counts[k] += many
            r -= int(sizes[k]) * many
    return counts


def plan_patterns(sizes: np.ndarray, demand: np.ndarray, room: int) -> list[tuple[int, np.ndarray]]:
    """How often to use which pattern, so that every piece has a place: (uses, pieces per size)."""
    # The basis starts with one pattern per size, filled with that size alone.
    basis = np.diag(room // sizes).astype(float)
    inverse, uses = np.diag(1 / (room // sizes)), demand / (room // sizes)
    fewest = (sizes * demand).sum() / room
    for _ in range(100 * len(sizes)):  # any basis is a valid plan, so degenerate steps may end here
        if uses.sum() <= fewest * (1 + TOLERANCE):
            break
        prices = inverse.sum(axis=0)
        column = best_pattern(prices, sizes, room).astype(float)
        if column @ prices <= 1 + 1e-6:
            break
        step = inverse @ column
        ratio = np.where(step > 1e-9, uses / np.where(step > 1e-9, step, 1), np.inf)
        out = int(np.argmin(ratio))
        uses = np.maximum(uses - ratio[out] * step, 0)
        uses[out] = ratio[out]
        basis[:, out] = column
        row = inverse[out] / step[out]
        inverse -= np.outer(step, row)
        inverse[out] = row
    whole = np.floor(uses + 1e-9).astype(np.int64)
    plan, left = [], demand.copy()
    for use, pattern in zip(whole, basis.T.round().astype(np.int64), strict=True):
        if use:
            plan.append((int(use), pattern))
            left -= use * pattern
    extra = np.maximum(-left, 0)  # places more than there are pieces stay empty
    left = np.maximum(left, 0)
    while left.any():
        pattern = best_pattern(sizes.astype(float) ** 1.01, sizes, room, left)
        use = int((left[pattern > 0] // pattern[pattern > 0]).min())
        plan.append((use, pattern))
        left -= use * pattern
    assert (sum(use * pattern for use, pattern in plan) - extra == demand).all()
    return plan


def pack(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = 4096,
    separator: int = 2,
    keep_ids: bool = False,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens; one row per piece.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Each row
    is a document of its own, also if its id repeats or is null. A null or
    empty text is its separator alone; an empty table gives no rows.

    Columns: ``doc_id``, ``start`` and ``length`` (the piece within its
    document's ids), ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset``
    (the piece within its sequence) and, with ``keep_ids``, the token ``ids``.
    ``tokenizer`` is the path of a tokenizer file on the Spark driver, of the
    kind that lower-cases, drops white space and has byte-level tokens.
    """
    spark = docs.sparkSession
    with open(tokenizer, encoding="utf-8") as file:
        rules = file.read()
    whole = Tokenizer.from_str(rules)
    if b"".join(WordIds(whole).encode([PROBE])) != array("I", whole.encode(PROBE, add_special_tokens=False).ids).tobytes():
        raise ValueError(f"{tokenizer} doesn't tokenize words one by one")
    cut = stored(pieces(docs, rules, separator, capacity, keep_ids), "packing")
    per_task = stored(cut.groupBy("size", "task").agg(F.count("*").alias("n")), "packing")
    histogram = sorted((r["size"], r["n"]) for r in per_task.groupBy("size").agg(F.sum("n").alias("n")).collect())
    sizes, demand = (np.array([row[i] for row in histogram], dtype=np.int64) for i in (0, 1))

    # Places of each size in the order of the plan: [first, first + uses * each) belong to one pattern.
    places, filled, sequences = [], np.zeros(len(sizes), dtype=np.int64), 0
    for use, pattern in plan_patterns(sizes, demand, capacity // STEP) if len(sizes) else []:
        for k in np.flatnonzero(pattern):
            places.append((int(sizes[k]), int(filled[k]), int(filled[k] + use * pattern[k]), int(pattern[k]), sequences))
        filled += use * pattern
        sequences += use
    place = spark.createDataFrame(places, "size int, first long, past long, each long, base long")

    before = Window.partitionBy("size").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_task.select("size", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    ranked = cut.join(stored(ranks, "packing"), ["size", "task"]).withColumn("rank", F.col("earlier") + F.col("number"))
    placed = ranked.join(F.broadcast(place), (ranked["size"] == place["size"]) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("past")))
    placed = placed.withColumn("sequence_id", F.expr("base + (rank - first) div each"))
    earlier = Window.partitionBy("sequence_id").orderBy("task", ranked["size"], "number").rowsBetween(Window.unboundedPreceding, -1)
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id"]
    return placed.select(*columns, F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("offset"), *["ids"] * keep_ids)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table packed into sequences of 4096 tokens."""
    return pack(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
