"""Near-duplicate documents: SimHash fingerprints joined through a binary trie.

A document's fingerprint has 64 bits, each the majority vote of the hashes of
its word shingles. Documents whose fingerprints differ in a few bits are
linked, and linked documents form a class.

The links are found by walking two binary tries of fingerprints together: a
pair of nodes carries the number of bits in which their prefixes differ, and
is given up once that number exceeds the allowed distance.

To spread this over tasks, the 64 bits are cut into one block more than bits may
differ, so close fingerprints agree on a whole block. For each block there is a
trie that begins with it; only nodes with equal blocks are paired. A fingerprint
thus goes to as many tasks as there are blocks, however many others there are.
Where more than ``TILE`` fingerprints share a block, their subtree is cut by
further bits into subtrees, joined pair by pair. A task returns its components
instead of its links, so a dense group of near copies yields one row per fingerprint.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.tables import read_table, stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Fingerprints under one trie node that a task holds, about.
TILE = 16384
# Node pairs and fingerprint pairs that a task expands at a time.
CHUNK = 1 << 20
# Value pairs below a node pair that are compared without going further down.
FEW = 4
SEED = 42


def simhash(text: bytes, shingle_words: int) -> int:
    """The 64-bit SimHash of UTF-8 text, A-Z lower-cased, over its word shingles."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(min(shingle_words, len(words)))), strict=False))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
    votes, count = np.zeros(64, dtype=np.int64), 0
    while len(block := np.fromiter(islice(hashes, CHUNK), dtype="<u8")):
        votes += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
        count += len(block)
    return int(np.packbits(2 * votes > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Columns ``doc_id``, ``text_key`` (a hash that tells texts apart) and ``bits``.

    One row per document. A null text counts as empty; a text without words
    has fingerprint zero, one with fewer words than a shingle is one shingle.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([simhash(text or b"", shingle_words) for text in batch["text"].cast(pa.binary()).to_pylist()], dtype=np.uint64)
            yield pa.record_batch([batch["doc_id"], batch["text_key"], pa.array(bits.view(np.int64))], ["doc_id", "text_key", "bits"])

    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(run, docs.select("doc_id", F.lit(0).cast("long").alias("text_key"), F.lit(0).cast("long").alias("bits")).schema)


class Trie:
    """The binary trie of sorted, distinct 64-bit values, down to where each has a node of its own.

    ``first[d]`` holds where each node of level ``d`` begins among the values
    (and the end); ``children[d][bit]`` its child on the next level, or -1.
    """

    def __init__(self, values: np.ndarray):
        self.values = values
        self.first = [np.array([0, len(values)])]
        self.children = []
        for level in range(64):
            if len(self.first[-1]) > len(values):
                break
            prefix = values >> np.uint64(63 - level)
            begins = np.flatnonzero(np.append(True, prefix[1:] != prefix[:-1]))
            parent = np.searchsorted(self.first[-1], begins, side="right") - 1
            table = np.full((2, len(self.first[-1]) - 1), -1, dtype=np.int32)
            table[(prefix[begins] & np.uint64(1)).astype(np.int8), parent] = np.arange(len(begins))
            self.children.append(table)
            self.first.append(np.append(begins, len(values)))


def close_pairs(left: Trie, right: Trie, distance: int, shared: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of the value pairs that differ in at most ``distance`` bits, in blocks.

    Joining a trie with itself returns each pair once, and only pairs with equal
    first ``shared`` bits; in two different tries, all values have these bits. Node
    pairs with few values below them are compared at once, the others go down a level.
    """
    depth = min(len(left.children), len(right.children))
    level = min(depth, shared)
    nodes = np.arange(len(left.first[level]) - 1 if left is right else 1, dtype=np.int32)
    stack = [(level, nodes, nodes, np.zeros(len(nodes), dtype=np.int8))]
    while stack:
        level, x, y, used = stack.pop()
        if len(x) > CHUNK:
            half = len(x) // 2
            stack += [(level, x[:half], y[:half], used[:half]), (level, x[half:], y[half:], used[half:])]
            continue
        few = np.diff(left.first[level])[x] * np.diff(right.first[level])[y] <= FEW
        if level == depth:
            few[:] = True
        if few.any():
            yield from _compare(left, right, level, x[few], y[few], distance)
            x, y, used = x[~few], y[~few], used[~few]
        if len(x):
            found = []
            for i in (0, 1):
                for j in (0, 1):
                    cx, cy, bits = left.children[level][i][x], right.children[level][j][y], used + np.int8(i != j)
                    keep = (cx >= 0) & (cy >= 0) & (bits <= distance)
                    if left is right:
                        keep &= cx <= cy
                    found.append((cx[keep], cy[keep], bits[keep]))
            stack.append((level + 1, *map(np.concatenate, zip(*found, strict=True))))


def _compare(left: Trie, right: Trie, level: int, x: np.ndarray, y: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The close pairs among the values below node pairs, expanded in bounded blocks."""
    rows, width = np.diff(left.first[level])[x], np.diff(right.first[level])[y]
    pair = np.repeat(np.arange(len(x)), rows)
    i = left.first[level][x][pair] + np.arange(len(pair)) - np.repeat(np.cumsum(rows) - rows, rows)
    ends = np.cumsum(width[pair])
    at = 0
    while at < len(pair):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + CHUNK, side="right")))
        w = width[pair[at:to]]
        a = np.repeat(i[at:to], w)
        b = np.repeat(right.first[level][y][pair[at:to]], w) + np.arange(len(a)) - np.repeat(np.cumsum(w) - w, w)
        near = np.bitwise_count(left.values[a] ^ right.values[b]) <= distance
        if left is right:
            near &= a < b
        yield a[near], b[near]
        at = to


def _unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Components (least position) after adding the links ``a``-``b``."""
    while True:
        ra, rb = root[a], root[b]
        apart = ra != rb
        if not apart.any():
            return root
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while (root != (up := root[root])).any():
            root = up


def linked_values(values: np.ndarray, prefix: np.ndarray, distance: int, shared: int) -> tuple[np.ndarray, np.ndarray]:
    """Values joined to another by links between two subtrees (or within one), and their component's least value."""
    order = np.argsort(values)
    values, prefix = values[order], prefix[order]
    sides = [np.flatnonzero(prefix == p) for p in np.unique(prefix)]
    tries = [Trie(values[side]) for side in sides]
    root = np.arange(len(values))
    for a, b in close_pairs(tries[0], tries[-1], distance, shared):
        root = _unite(root, sides[0][a], sides[-1][b])
    linked = root != np.arange(len(values))
    return values[linked], values[root[linked]]


def close_fingerprints(bits: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``bits`` within ``distance`` of each other."""
    width = 64 // (distance + 1)
    turns = F.explode(F.lit([width * block for block in range(distance + 1)])).alias("turn")
    turned = F.expr("shiftleft(bits, turn) | shiftrightunsigned(bits, 64 - turn)").alias("bits")
    tries = bits.select("bits", turns).select("turn", turned).withColumn("block", F.shiftrightunsigned("bits", 64 - width))

    # Blocks with few fingerprints share a task, those with too many are cut by the bits that follow.
    crowded = tries.groupBy("turn", "block").count().where(F.col("count") > TILE)
    crowded = crowded.select("turn", "block", F.ceil(F.log2(F.col("count") / TILE)).cast("int").alias("cut"))
    coarse = min(width, max(0, math.ceil(math.log2(max(1, bits.count()) / TILE))))
    placed = tries.join(crowded, ["turn", "block"], "left").fillna(0, ["cut"])
    group = F.when(F.col("cut") > 0, F.col("block")).otherwise(-1 - F.shiftright("block", width - coarse))
    masks = F.expr(f"filter(sequence(0L, shiftleft(1L, cut) - 1), mask -> bit_count(mask) <= {distance})")
    tile = F.expr(f"if(cut > 0, shiftrightunsigned(shiftleft(bits, {width}), 64 - cut), 0L)")
    tiles = placed.select("turn", "bits", group.alias("group"), tile.alias("tile"), F.explode(masks).alias("mask"))
    other = F.col("tile").bitwiseXOR(F.col("mask"))
    tiles = tiles.select("turn", "group", "bits", "tile", F.least("tile", other).alias("low"), F.greatest("tile", other).alias("high"))

    def subtree_pair(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        turn, _, low, high = (int(part) for part in key)
        values, prefix = rows["bits"].to_numpy().astype(np.uint64), rows["tile"].to_numpy()
        if low != high and (prefix == prefix[0]).all():
            values, prefix = values[:1], prefix[:1]  # the other subtree is empty
        back = [value >> np.uint64(turn) | value << np.uint64((64 - turn) % 64) for value in linked_values(values, prefix, distance, width)]
        return pd.DataFrame({"a": back[0].view(np.int64), "b": back[1].view(np.int64)})

    return tiles.groupBy("turn", "group", "low", "high").applyInPandas(subtree_pair, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """Each document's fingerprint and class: ``doc_id``, ``text_key``, ``bits``, ``class_bits``, ``component_id``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. One row
    per input row, repeats included. ``component_id`` is the least ``doc_id``
    reachable over links of at most ``distance`` differing bits, null if the
    class has no id; ``class_bits`` tells classes apart. Documents without
    words share fingerprint zero. An empty table gives no rows.
    """
    prints = stored(fingerprints(docs, shingle_words), "simhash")
    values = stored(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "simhash")
    member = connected_components(close_fingerprints(values, distance))
    classes = values.join(member, values["bits"] == member["node"], "left").select("bits", "first_id", F.coalesce("component", "bits").alias("class_bits"))
    least = classes.groupBy("class_bits").agg(F.min("first_id").alias("component_id"))
    named = stored(classes.join(least, "class_bits").select("bits", "class_bits", "component_id"), "simhash")
    return prints.join(named, "bits").select("doc_id", "text_key", "bits", "class_bits", "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """The documents without near duplicates: of each class, one row of the least ``doc_id``.

    Columns stay as they are. If several rows of a class have that id (or the
    class has only null ids), the one whose text has the least hash stays.
    """
    classes = near_duplicates(docs, shingle_words, distance)
    first = classes.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    kept = first.groupBy("class_bits", "component_id").agg(F.min("text_key").alias("kept_key"))
    kept = stored(kept.select(F.col("component_id").alias("kept_id"), "kept_key"), "simhash")
    keyed = docs.withColumn("__text_key", F.xxhash64("text"))
    same = keyed["doc_id"].eqNullSafe(kept["kept_id"]) & (keyed["__text_key"] == kept["kept_key"])
    return keyed.join(kept, same, "left_semi").dropDuplicates(["doc_id", "__text_key"]).select(docs.columns)


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of the ``documents`` table; fingerprints as 16 hexadecimal digits."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
