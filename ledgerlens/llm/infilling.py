"""Documents rearranged for fill-in-the-middle training.

A text of ``n`` units (characters or words) is cut at two random units into a
prefix, a middle and a suffix, and written in an order in which the middle comes
last, each part after its own mark. A model trained on such texts learns to
write what lies between two given parts.

To find the cuts, a rolling hash divides the text into chunks wherever the hash
of the last ``WINDOW`` bytes is small, so a passage that many documents share is
divided alike in all of them. A chunk is measured once: its summary holds its
number of units for either kind of text before it, and how it ends. Summaries
are remembered by the chunk's content. Added up over a text they give its number
of units and the chunk that holds a cut, and only that chunk is searched.
"""

from __future__ import annotations

import re
import struct
import sys
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WINDOW = 32
# Mean and greatest number of bytes in a chunk.
CHUNK, LONGEST = 512, 1 << 14
# Bytes hashed at a time, and bytes of chunks that a task remembers before it starts afresh.
BLOCK, REMEMBERED = 1 << 20, 1 << 26
# A random number for each byte.
BYTES = np.random.default_rng(5).integers(0, 1 << 32, 256, dtype=np.uint32)
WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
MARKS = ("<P>", "<S>", "<M>")


def chunk_ends(text: np.ndarray) -> np.ndarray:
    """Where the chunks of a text end; the bytes before an end decide on it, unless a chunk gets too long."""
    ends = [np.zeros(1, dtype=np.int64)]
    for at in range(0, len(text), BLOCK):
        begin = max(0, at - WINDOW + 1)
        hashes, width = BYTES[text[begin : at + BLOCK]], 1
        while width < WINDOW:  # hashes of twice as many bytes each time
            hashes[width:] += hashes[:-width] << np.uint32(width)
            width *= 2
        ends.append(np.flatnonzero(hashes[at - begin :] < (1 << 32) // CHUNK) + at + 1)
    ends = np.unique(np.concatenate([*ends, [len(text)]]))
    wide = np.flatnonzero(np.diff(ends) > LONGEST)
    return np.unique(np.concatenate([ends[1:], *(np.arange(ends[i] + LONGEST, ends[i + 1], LONGEST) for i in wide)]))


class Units:
    """The characters or words of UTF-8 texts, counted chunk by chunk. A word begins after white space."""

    def __init__(self, unit: str):
        self.words = {"character": False, "word": True}[unit]
        self.known: dict[bytes, tuple[int, int, bool]] = {}
        self.size = 0

    def begins(self, chunk: bytes, in_word: bool) -> np.ndarray:
        """Where units begin in a chunk, which follows white space or lies ``in_word``."""
        codes = np.frombuffer(chunk, dtype=np.uint8)
        if not self.words:
            return np.flatnonzero(codes & 0xC0 != 0x80)  # all but the later bytes of a character
        black = ~WHITE[codes]
        return np.flatnonzero(black & ~np.append(in_word, black[:-1]))

    def summary(self, chunk: bytes) -> tuple[int, int, bool]:
        """Units that begin in a chunk after white space and in a word, and whether it ends in a word."""
        found = self.known.get(chunk)
        if found is None:
            if self.size > REMEMBERED:
                self.known, self.size = {}, 0
            found = self.known[chunk] = (len(self.begins(chunk, False)), len(self.begins(chunk, True)), not WHITE[chunk[-1]])
            self.size += len(chunk)
        return found

    def measure(self, text: bytes) -> Measured:
        ends = chunk_ends(np.frombuffer(text, dtype=np.uint8)).tolist() if text else []
        counts, states, total, in_word, start = [], [], 0, False, 0
        for end in ends:
            found = self.summary(text[start:end])
            states.append(in_word)
            total += found[in_word]
            counts.append(total)
            in_word, start = found[2], end
        return Measured(self, text, ends, counts, states)


class Measured:
    """A text with the number of units up to the end of each chunk."""

    def __init__(self, units: Units, text: bytes, ends: list[int], counts: list[int], states: list[bool]):
        self.units, self.text, self.ends, self.counts, self.states = units, text, ends, counts, states
        self.total = counts[-1] if counts else 0

    def after(self, n: int) -> int:
        """The position behind the first ``n`` units: where the next one begins, or the end."""
        if n in (0, self.total):
            return len(self.text) if n else 0
        chunk = int(np.searchsorted(self.counts, n, side="right"))
        start, before = (self.ends[chunk - 1], self.counts[chunk - 1]) if chunk else (0, 0)
        return start + int(self.units.begins(self.text[start : self.ends[chunk]], self.states[chunk])[n - before])


def fill_in_middle(docs: DataFrame, unit: str = "character", rearranged: int = 90, suffix_first: int = 20, seed: int = 1, marks: tuple[str, str, str] = MARKS) -> DataFrame:
    """Rearrange documents (``doc_id``, ``text``; other columns are ignored) so that their middle comes last.

    ``rearranged`` percent of the documents are cut. Of these, ``suffix_first``
    percent begin with the suffix (form ``spm``), the others with the prefix
    (``psm``). ``marks`` stand before prefix, suffix and middle. Texts without
    units, and those that hold a mark, stay as they are (``plain``). All choices
    follow from ``seed`` and the document's id.

    Columns: ``doc_id``, ``units`` (in the whole text), ``form``,
    ``prefix_units`` and ``middle_units`` (null if plain), ``output``. One row per
    input row. A null text counts as empty; an empty table gives no rows.
    """
    if any(a.endswith(b[:n]) for a in marks for b in marks for n in range(1, len(b) + (a != b))) or "" in marks:
        raise ValueError("a mark must not begin within another")
    before_prefix, before_suffix, before_middle = (mark.encode() for mark in marks)

    def rearrange(doc_id: object, text: bytes, units: Units) -> tuple:
        measured = units.measure(text)
        n = measured.total
        draws = struct.unpack(">4I", sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()[:16])
        if not n or draws[2] % 100 >= rearranged or any(mark in text for mark in (before_prefix, before_suffix, before_middle)):
            return n, "plain", None, None, text
        first, second = sorted(draw % (n + 1) for draw in draws[:2])
        a, b = measured.after(first), measured.after(second)
        prefix, middle, suffix = before_prefix + text[:a], before_middle + text[a:b], before_suffix + text[b:]
        if draws[3] % 100 < suffix_first:
            return n, "spm", first, second - first, suffix + prefix + middle
        return n, "psm", first, second - first, prefix + suffix + middle

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units = Units(unit)
        for batch in batches:
            rows = [rearrange(doc_id, text or b"", units) for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist(), strict=True)]
            columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate((pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()))]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns[:4], columns[4].cast(pa.string())], names=names)

    names = ["doc_id", "units", "form", "prefix_units", "middle_units", "output"]
    kinds = ("long", "string", "long", "long", "string")
    schema = docs.select("doc_id", *(F.lit(None).cast(kind).alias(name) for name, kind in zip(names[1:], kinds, strict=True))).schema
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def original_text(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that ``fill_in_middle`` rearranged."""
    parts = F.split(output, "|".join(re.escape(mark) for mark in marks))
    first, second, middle = (F.get(parts, i) for i in (1, 2, 3))
    return F.when(form == "psm", F.concat(first, middle, second)).when(form == "spm", F.concat(second, middle, first)).otherwise(output)


def infilled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table rearranged at random characters: lengths and checksums of each result."""
    found = fill_in_middle(read_table(spark, folder, "documents"))
    restored = original_text(F.col("output"), F.col("form"))
    return found.select(
        "doc_id", F.col("units").alias("n"), "form", F.col("prefix_units").alias("prefix_chars"), F.col("middle_units").alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"),
    )
