"""Personal data in documents: patterns, widened by a skip-chain random field.

Patterns find e-mail addresses, IP addresses, card and phone numbers. They miss
what is written in another form than they expect, such as a phone number given
in full once and without its country code later. A conditional random field
adds those.

Its nodes are the words that hold a digit or an at-sign; other words can't be
personal data of these kinds. A node's label depends on the shape of the word,
on the neighbouring node if only a space lies between (the chain), and on all
nodes of the document with the same or a similar value, however far away (the
skips). These are linked through one node that stands for the value, so distance
doesn't weaken the evidence. The potentials are learned factor by factor from counts over
all documents, with the patterns' spans as labels. Loopy message passing then
weighs all evidence of a document until the chances settle; words that a pattern
found keep their label, and so do their values.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

KINDS = ("email", "ip", "card", "phone")
LABELS = 1 + len(KINDS)

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A run of digits that starts no address is passed over whole, which keeps the search linear.
IP = re.compile(r"([0-9]++\.[0-9]++\.[0-9]++\.[0-9]++)|[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
MARKED = re.compile(r"[0-9@]\S*")
RUN = re.compile(r"(.)\1*")

# Hashed word shapes; bounds the model.
SHAPES = 1 << 16
# Message passing ends when no message changes by more than this.
SETTLED = 1e-3
# Characters of texts whose graph is held at a time; a longer text has one of its own.
GROUP = 1 << 20
# Chance of a label at which a span is added, and the digits it needs besides.
SURE = 0.9
LEAST_DIGITS = 7


def luhn(digits: str) -> bool:
    """Whether a digit string passes the card checksum."""
    twice = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(twice)) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Sorted (kind, start, end) of all pattern matches; the leftmost of each kind, not overlapping."""
    spans, past, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > past and text[start - 1] in LOCAL_PART:
            start -= 1
        found = DOMAIN.match(text, at) if start < at else None
        if found:
            past = found.end()
            spans.append((0, start, past))
        at = text.find("@", max(past, at + 1))
    for found in IP.finditer(text):
        if found[1] and all(len(digits) < 4 and int(digits or 0) <= 255 for digits in (part.lstrip("0") for part in found[1].split("."))):
            spans.append((1, *found.span()))
    for found in CARD.finditer(text):
        digits = re.sub("[ -]", "", found[0]) if found.end() - found.start() < 40 else ""
        if 13 <= len(digits) <= 19 and luhn(digits):
            spans.append((2, *found.span()))
    at = text.find("+")
    while at >= 0:
        found = PHONE.match(text, at)
        if found and 9 <= sum(c.isdigit() for c in found[0]) <= 15:
            spans.append((3, *found.span()))
        at = text.find("+", found.end() if found else at + 1)
    return spans


def shape(word: str) -> int:
    """A hash of how a word is written: letters and digits by kind, runs of digits by length."""
    kinds = "".join("9" if c.isdigit() else "a" if c.isalpha() else c for c in word[:64])
    return crc32(RUN.sub(lambda run: f"9{len(run[0])}" if run[1] == "9" else run[1], kinds).encode()) % SHAPES


@dataclass
class Graph:
    """Nodes and edges of some documents.

    Chain edges point from the earlier node to the later, skip edges from a node
    to its value. A value has the label that a pattern gave one of its nodes;
    values that occur once have no edge.
    """

    document: list[int]
    start: list[int]
    end: list[int]
    shape: list[int]
    label: list[int]
    chain: list[tuple[int, int]]
    skip: list[tuple[int, int]]
    value_label: list[int]


def build_graph(texts: list[str], spans: list[list[tuple[int, int, int]]]) -> Graph:
    """The random field of documents, each linked only within itself."""
    g = Graph([], [], [], [], [], [], [], [])
    for document, (text, found) in enumerate(zip(texts, spans, strict=True)):
        alike: dict[str, list[int]] = {}
        at, past, by_start = 0, 0, sorted((start, end, kind) for kind, start, end in found)
        for word in MARKED.finditer(text):
            start, end, node = word.start(), word.end(), len(g.start)
            while start > past and not text[start - 1].isspace():
                start -= 1
            if g.document and g.document[-1] == document and start - past == 1:
                g.chain.append((node - 1, node))
            while at < len(by_start) and by_start[at][1] <= start:
                at += 1
            label = 1 + by_start[at][2] if at < len(by_start) and by_start[at][0] < end else 0
            value = text[start:end].lower()
            digits = "".join(filter(str.isdigit, value))
            # Equal words are alike, and so are numbers that end in the same seven digits.
            alike.setdefault(digits[-LEAST_DIGITS:] if len(digits) >= LEAST_DIGITS else value, []).append(node)
            g.document.append(document)
            g.start.append(start)
            g.end.append(end)
            g.shape.append(shape(value))
            g.label.append(label)
            past = end
        for nodes in alike.values():
            if len(nodes) > 1:
                g.skip += [(node, len(g.value_label)) for node in nodes]
                g.value_label.append(next((g.label[node] for node in nodes if g.label[node]), 0))
    return g


@dataclass
class Potentials:
    """Log potentials: by shape and label, by the labels of chain and skip neighbours, and by a value's label."""

    shapes: np.ndarray
    chain: np.ndarray
    skip: np.ndarray
    values: np.ndarray


def label_chances(g: Graph, model: Potentials) -> np.ndarray:
    """Each node's chance of each label after loopy message passing; found labels are certain.

    The occurrences of a value say much the same, so together they tell it as
    much as one. Steps shrink slowly, which also settles messages that swing.
    """
    nodes, label = len(g.label), np.array(g.label + g.value_label, dtype=np.int64)
    known = np.full((len(label), LABELS), -30.0)
    known[np.arange(len(label)), label] = 0
    free = np.concatenate([model.shapes[np.array(g.shape, dtype=np.int64)], np.repeat(model.values[None], len(g.value_label), 0)])
    own = np.where(label[:, None] > 0, known, free)
    chain, skip = (np.array(edges, dtype=np.int64).reshape(-1, 2) for edges in (g.chain, g.skip))
    share = 1 / np.bincount(skip[:, 1], minlength=1)[skip[:, 1]]
    pairs = np.concatenate([chain, skip + [0, nodes]])
    tables = np.concatenate([np.repeat(model.chain[None], len(chain), 0), np.repeat(model.skip[None], len(skip), 0)])
    source, target = np.concatenate([pairs[:, 0], pairs[:, 1]]), np.concatenate([pairs[:, 1], pairs[:, 0]])
    tables = np.concatenate([tables, tables.transpose(0, 2, 1)])
    weight = np.concatenate([np.ones(len(chain)), share, np.ones(len(pairs))])[:, None]
    document = np.array(g.document, dtype=np.int64)[np.concatenate([pairs[:, 0], pairs[:, 0]])]
    belief, messages, step = own.copy(), np.zeros((len(source), LABELS)), 0.5
    while len(source):
        # The two directions of an edge lie half the edges apart.
        back = np.roll(messages, len(source) // 2, axis=0)
        sent = np.logaddexp.reduce((belief[source] - back)[:, :, None] + tables, axis=1)
        change = step * (weight * (sent - np.logaddexp.reduce(sent, axis=1, keepdims=True)) - messages)
        messages += change
        np.add.at(belief, target, change)
        step *= 0.995
        # Documents are independent: those that have settled are done.
        moving = np.zeros(document.max() + 1, dtype=bool)
        moving[document[np.abs(change).max(axis=1) > SETTLED]] = True
        going = moving[document]
        if not going.all():
            source, target, tables, weight, document, messages = (x[going] for x in (source, target, tables, weight, document, messages))
    belief = belief[:nodes]
    return np.exp(belief - np.logaddexp.reduce(belief, axis=1, keepdims=True))


def added_spans(texts: list[str], g: Graph, chances: np.ndarray) -> list[list[tuple[int, int, int]]]:
    """Spans of neighbouring nodes that share a sure label no pattern gave them."""
    added: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    sure = np.where((chances.max(axis=1) >= SURE) & (np.array(g.label) == 0), chances.argmax(axis=1), 0)
    chained = {later for _, later in g.chain}
    for node in np.flatnonzero(sure):
        kind, spans = int(sure[node]) - 1, added[g.document[node]]
        if node in chained and sure[node - 1] == sure[node]:
            spans[-1] = (kind, spans[-1][1], g.end[node])
        else:
            spans.append((kind, g.start[node], g.end[node]))
    for text, spans in zip(texts, added, strict=True):
        spans[:] = [s for s in spans if (text.find("@", s[1], s[2]) >= 0 if s[0] == 0 else sum(c.isdigit() for c in text[s[1] : s[2]]) >= LEAST_DIGITS)]
    return added


def in_groups(texts: list[str]) -> Iterator[list[str]]:
    """Texts in groups that are small enough for one graph."""
    start, size = 0, 0
    for at, text in enumerate(texts):
        if size and size + len(text) > GROUP:
            yield texts[start:at]
            start, size = at, 0
        size += len(text)
    yield texts[start:]


def learn(docs: DataFrame) -> Potentials:
    """Learn the potentials from the patterns' labels in all documents.

    Each factor is fitted alone, to how often its labels occur together; tasks
    send one row per counted combination, of which there is a fixed number. A
    word that no pattern found but that repeats one they found may be personal
    data too, so it isn't counted as an example of other words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for texts in (group for batch in batches for group in in_groups([text or "" for text in batch["text"].to_pylist()])):
            g = build_graph(texts, [pattern_spans(text) for text in texts])
            unsure = {node for node, value in g.skip if g.value_label[value] and not g.label[node]}
            counts.update(("shape", s, label) for node, (s, label) in enumerate(zip(g.shape, g.label, strict=True)) if node not in unsure)
            counts.update(("chain", g.label[a], g.label[b]) for a, b in g.chain if a not in unsure and b not in unsure)
            counts.update(("skip", g.label[node], g.value_label[value]) for node, value in g.skip if node not in unsure)
        factor, a, b = zip(*counts, strict=True) if counts else ([], [], [])
        yield pa.RecordBatch.from_pydict({"factor": factor, "a": a, "b": b, "n": list(counts.values())}, schema=pa.schema([("factor", pa.string()), ("a", pa.int32()), ("b", pa.int32()), ("n", pa.int64())]))

    counted = docs.select("text").mapInArrow(run, "factor string, a int, b int, n long").groupBy("factor", "a", "b").agg(F.sum("n").alias("n"))
    tables = {"shape": np.zeros((SHAPES, LABELS)), "chain": np.zeros((LABELS, LABELS)), "skip": np.zeros((LABELS, LABELS))}
    for row in counted.toLocalIterator():
        tables[row["factor"]][row["a"], row["b"]] = row["n"]
    prior = np.full(LABELS, 0.05)
    prior[0] = 2.0  # a shape that was never seen is most likely no personal data
    shapes = tables["shape"] + prior
    pairs = []
    for table in (tables["chain"], tables["skip"]):
        joint = (table + table.T) / 2 + 0.5
        joint /= joint.sum()
        alone = joint.sum(axis=1)
        pairs.append(np.log(joint / np.outer(alone, alone)))
    return Potentials(np.log(shapes / shapes.sum(axis=1, keepdims=True)), *pairs, np.log(alone))


def find(texts: list[str], model: Potentials) -> tuple[list, list]:
    """The patterns' spans and all spans of each text, as sorted (kind, start, end)."""
    base, spans = [], []
    for group in in_groups(texts):
        found = [pattern_spans(text) for text in group]
        g = build_graph(group, found)
        added = added_spans(group, g, label_chances(g, model)) if g.start else found
        base += found
        spans += [sorted({*a, *b}) for a, b in zip(found, added, strict=True)]
    return base, spans


def written(spans: list[tuple[int, int, int]]) -> str:
    """Spans as kind:start:end, joined by commas."""
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)


def find_entities(docs: DataFrame) -> DataFrame:
    """Personal data of each document (``doc_id``, ``text``; other columns are ignored).

    Counts per kind and a checksum of the patterns' spans, and all ``spans`` as
    text; positions count characters, ends excluded. One row per input row. A
    null or empty text has none; an empty table gives no rows.
    """
    model = learn(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base, spans = find([text or "" for text in batch["text"].to_pylist()], model)
            counts = [pa.array([sum(s[0] == kind for s in found) for found in base], pa.int64()) for kind in range(len(KINDS))]
            digest = pa.array([sha256(written(found).encode()).hexdigest() for found in base], pa.string())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *counts, digest, pa.array(map(written, spans), pa.string())], names=names)

    names = ["doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"]
    empty = docs.select("doc_id", *(F.lit(0).cast("long").alias(name) for name in names[1:5]), *(F.lit("").alias(name) for name in names[5:]))
    return docs.select("doc_id", "text").mapInArrow(run, empty.schema)


def redact(text: str, spans: list[tuple[int, int, int]]) -> str:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one."""
    parts, past = [], 0
    for start, end, kind in sorted((start, end, kind) for kind, start, end in spans):
        if start >= past:
            parts += [text[past:start], f"<{KINDS[kind]}>"]
        past = max(past, end)
    return "".join([*parts, text[past:]])


def without_entities(docs: DataFrame) -> DataFrame:
    """Documents with their personal data replaced by placeholders; ``n_chars``, if there, is counted again.

    Other columns pass through. A null text stays null.
    """
    model = learn(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = batch[at].to_pylist()
            _, spans = find([text or "" for text in texts], model)
            clean = pa.array([text if text is None else redact(text, found) for text, found in zip(texts, spans, strict=True)], batch.schema.field(at).type)
            yield batch.set_column(at, batch.schema.field(at), clean)

    clean = docs.mapInArrow(run, docs.schema)
    if "n_chars" not in docs.columns:
        return clean
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in the ``documents`` table."""
    return find_entities(read_table(spark, folder, "documents"))
