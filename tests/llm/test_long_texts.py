"""Infilling and token counts against the plain way for short texts: slicing, and tokenizing in whole."""

from __future__ import annotations

import json
import os
import random
import re
from hashlib import sha256

import pytest

from ledgerlens.llm import infilling

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PARTS = ["ab", "é", "日本", "😀", " ", "  ", "\n\t", "it's", "we'll", "r", "'r", "e", "1234567", "!?", " word", "a" * 50, "<|endoftext|>", "<|endof", "text|>"]


def scraps(seed: int, parts: int) -> str:
    draw = random.Random(seed)
    return "".join(draw.choice(PARTS) for _ in range(parts))


# Texts made up for the tests.
TEXTS = ["", None, "x", " \n ", "a <P> mark", scraps(1, 30000), "z" * 60000, "ab " * 30000, *[scraps(i, i) for i in range(2, 120)]]


def plain_infilling(doc_id: int, text: str) -> tuple[str, int | None, int | None, str]:
    h = [int(sha256(f"1:{doc_id}".encode()).hexdigest()[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return "plain", None, None, text
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    prefix, middle, suffix = "<P>" + text[:a], "<M>" + text[a:b], "<S>" + text[b:]
    return ("spm", a, b - a, suffix + prefix + middle) if h[3] % 100 < 20 else ("psm", a, b - a, prefix + suffix + middle)


def test_infilling_cuts_at_the_drawn_characters(docs):
    found = infilling.fill_in_middle(docs(TEXTS).withColumnRenamed("lang", "output").withColumnRenamed("source", "units"))
    rows = sorted(found.select("*", infilling.original_text(found["output"], found["form"]).alias("original")).collect())
    assert [r.original for r in rows] == [t or "" for t in TEXTS]
    assert [(r.form, r.prefix_units, r.middle_units, r.output) for r in rows] == [plain_infilling(i, t or "") for i, t in enumerate(TEXTS)]
    assert {r.form for r in rows} == {"plain", "psm", "spm"} and [r.units for r in rows] == [len(t or "") for t in TEXTS]


@pytest.mark.parametrize("unit", ["character", "word"])
def test_units_are_found_across_chunks(monkeypatch, unit):
    monkeypatch.setattr(infilling, "CHUNK", 8)
    monkeypatch.setattr(infilling, "LONGEST", 40)
    monkeypatch.setattr(infilling, "BLOCK", 100)
    monkeypatch.setattr(infilling, "REMEMBERED", 2000)
    units = infilling.Units(unit)
    for text in [t for t in TEXTS if t and len(t) < 9000]:
        begins = [m.start() for m in re.finditer("(?s)." if unit == "character" else r"[^\x20\x09-\x0D]+", text)]
        measured = units.measure(text.encode())
        assert measured.total == len(begins)
        for n, at in enumerate(begins):
            assert measured.after(n) == (len(text[:at].encode()) if n else 0)
        assert measured.after(len(begins)) == (len(text.encode()) if begins else 0)


def test_equal_passages_are_chunked_alike():
    passage = scraps(7, 3000).encode()
    chunks = []
    for text in (passage, b"Another beginning. " + passage):
        ends = infilling.chunk_ends(infilling.np.frombuffer(text, dtype="u1")).tolist()
        chunks.append({text[a:b] for a, b in zip([0, *ends], ends, strict=False)})
    assert len(chunks[0] & chunks[1]) >= len(chunks[0]) - 1 > 10


def test_marks_must_be_told_apart(docs):
    with pytest.raises(ValueError, match="mark"):
        infilling.fill_in_middle(docs([]), marks=("<P>", "><", "<M>"))
