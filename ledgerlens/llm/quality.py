"""Document quality scored by a factorisation machine.

A document becomes a vector of hashed word shares, shares of character and
line kinds, and its length. The model scores single features and, through
low-rank factors, every pair of them; the pair sum costs time linear in the
features, as half the difference between the squared sum and the sum of
squares of their factors.

The model is fitted by gradient descent on at most ``sample`` labelled
documents, chosen by a hash of their id, which bounds what the Spark driver
holds at any corpus size. Every document is scored in whole.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.tables import read_table, stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WORDS = 2048
# Byte kinds whose shares are features: 0 other, then capitals, digits, line ends, and each ASCII sign.
SIGNS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
KIND = np.zeros(256, dtype=np.int64)
KIND[65:91], KIND[48:58], KIND[10] = 1, 2, 3
KIND[list(SIGNS)] = np.arange(4, 4 + len(SIGNS))
STRUCTURE = 4 + len(SIGNS) + 4
SIZE = WORDS + STRUCTURE
REMEMBERED = 400_000


class WordSlots(dict):
    """Feature slots of words, hashed at first sight."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        slot = self[word] = crc32(word) % WORDS
        return slot


def features(text: bytes, slots: WordSlots) -> np.ndarray:
    """The feature vector of a whole UTF-8 text; an empty text has only its length features."""
    words = text.lower().split()
    x = np.zeros(SIZE, dtype=np.float32)
    if words:
        counts = np.bincount(np.fromiter(map(slots.__getitem__, words), dtype=np.int64, count=len(words)), minlength=WORDS)
        x[:WORDS] = np.sqrt(counts / len(words))
        kinds = np.bincount(KIND, weights=np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256), minlength=4 + len(SIGNS))
        x[WORDS : WORDS + len(kinds)] = np.sqrt(kinds / len(text))
        x[-4] = len(set(words)) / len(words)
        x[-3] = min(1.0, len(text) / len(words) / 20)
    x[-2] = np.log1p(len(text)) / 12
    x[-1] = not words
    return x


@dataclass
class FactorisationMachine:
    """Bias, linear weights and pair factors; ``score`` gives the chance of good quality."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margin(self, x: np.ndarray) -> np.ndarray:
        pairs = ((x @ self.factors) ** 2).sum(axis=1) - (x**2) @ (self.factors**2).sum(axis=1)
        return self.bias + x @ self.weights + pairs / 2

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(x), -30, 30)))


def fit(x: np.ndarray, y: np.ndarray, rank: int = 8, steps: int = 200, rate: float = 0.05, decay: float = 1e-4, seed: int = 7) -> FactorisationMachine:
    """Fit by full-batch adaptive gradient steps on the log loss, both classes weighing the same."""
    model = FactorisationMachine(0.0, np.zeros(x.shape[1], dtype=np.float32), np.random.default_rng(seed).normal(0, 0.05, (x.shape[1], rank)).astype(np.float32))
    if len(y) == 0 or y.min() == y.max():
        model.factors[:] = 0
        model.bias = 4.0 if len(y) == 0 or y[0] else -4.0
        return model
    share = np.where(y > 0, 0.5 / (y > 0).sum(), 0.5 / (y <= 0).sum()).astype(np.float32)
    squares, moments = x**2, [[0.0, 0.0] for _ in range(3)]
    for step in range(1, steps + 1):
        error = (model.score(x) - y).astype(np.float32) * share
        sums = x @ model.factors
        slopes = (
            error.sum(),
            x.T @ error + decay * model.weights,
            x.T @ (error[:, None] * sums) - (squares.T @ error)[:, None] * model.factors + decay * model.factors,
        )
        moved = []
        for slope, moment in zip(slopes, moments, strict=True):
            moment[0] = 0.9 * moment[0] + 0.1 * slope
            moment[1] = 0.99 * moment[1] + 0.01 * slope**2
            moved.append(rate * (moment[0] / (1 - 0.9**step)) / (np.sqrt(moment[1] / (1 - 0.99**step)) + 1e-8))
        model.bias -= float(moved[0])
        model.weights -= moved[1].astype(np.float32)
        model.factors -= moved[2].astype(np.float32)
    return model


def train(docs: DataFrame, labels: DataFrame, sample: int = 4000) -> FactorisationMachine:
    """Fit a classifier on at most ``sample`` documents with a label in ``labels`` (``doc_id``, ``quality`` 0 or 1)."""
    marked = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    chosen = stored(marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample), "quality")
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(chosen), "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = WordSlots()
        for batch in batches:
            found = [features(text or b"", slots).tobytes() for text in batch["text"].to_pylist()]
            yield pa.record_batch([batch["doc_id"].cast(pa.int64()), batch["quality"].cast(pa.int32()), pa.array(found, pa.binary())], ["doc_id", "quality", "x"])

    found = rows.mapInArrow(run, "doc_id long, quality int, x binary").toPandas().sort_values(["doc_id", "x"])
    x = np.frombuffer(b"".join(found["x"]), dtype=np.float32).reshape(-1, SIZE)
    return fit(x, found["quality"].to_numpy().astype(np.float32))


def with_score(docs: DataFrame, model: FactorisationMachine, name: str = "quality_score") -> DataFrame:
    """Add a column ``name`` with each document's score (0 to 1); other columns pass through unchanged.

    A null text counts as empty; both get the score of a document without words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = WordSlots()
        for batch in batches:
            texts = batch[batch.schema.get_field_index("text")].cast(pa.binary()).to_pylist()
            scores = [model.score(np.stack([features(text or b"", slots) for text in texts[at : at + 256]])) for at in range(0, len(texts), 256)]
            scores = np.concatenate(scores or [np.zeros(0)]).astype(np.float64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=[*batch.schema.names, name])

    kept = docs.drop(name)
    return kept.mapInArrow(run, kept.withColumn(name, F.lit(0.0)).schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept for evaluation and never learned from: a fifth, by a checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labels that aren't held out."""
    docs = read_table(spark, folder, "documents")
    model = train(docs, read_table(spark, folder, "labels").where(~held_out()))
    scored = with_score(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out().alias("held_out"), F.col("quality_score").alias("score"), (F.col("quality_score") >= 0.3).cast("int").alias("predicted"))
