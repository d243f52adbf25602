"""Conversation repair against trying every repair, and against a plain reading of the faults."""

from __future__ import annotations

import random
import re
from hashlib import sha256
from itertools import product

import pytest

from ledgerlens.llm import repair

FORM = re.compile("(s?(ua)+)?")


def every_repair(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """The cheapest repair among all that insert at most one turn in each place."""
    found = []
    for letters in product("DKuaiI", repeat=len(turns)):  # small letters give a role; i and I insert before a kept turn
        roles, cost, audit = "", 0, ""
        for letter, (role, fault) in zip(letters, turns, strict=True):
            if letter in "iI":
                roles, cost, audit = roles + "ua"[letter == "I"], cost + 5, audit + "I"
            roles += "" if letter == "D" else letter if letter in "ua" else role
            audit += "D" if letter == "D" else "R" if letter in "ua" else "K"
            cost += 2 if letter == "D" else (letter in "ua") + 5 * (fault == "truncated") + (100 if fault in ("blank", "duplicate") else 0)
        if FORM.fullmatch(roles):
            found.append((cost, audit))
    return min(found)


def in_segments(turns: list[tuple[str, str]], size: int) -> tuple[int, str]:
    facts = dict.fromkeys(("first_role", "last_role"), "u") | dict.fromkeys(("first_turn", "last_turn", "n_turns", "illegal", "blank", "duplicate", "truncated", "task"), 0)
    found = repair.join_segments(facts | {"segment": at, "ways": repair.ways_through(turns[at : at + size])} for at in range(0, len(turns), size))
    return found["cost"], found["audit"]


def test_search_finds_the_first_of_the_cheapest_repairs():
    draw = random.Random(4)
    for _ in range(60):
        turns = [(draw.choice("uuaasx"), draw.choice(["", "", "", "truncated", "blank", "duplicate"])) for _ in range(draw.randrange(1, 6))]
        assert {in_segments(turns, size) for size in (1, 2, 9)} == {every_repair(turns)}


def test_insertions_are_used_where_deleting_costs_more(monkeypatch):
    monkeypatch.setattr(repair, "DELETE", 20)
    monkeypatch.setattr(repair, "RETYPE", 11)
    assert in_segments([("u", ""), ("u", "")], 1) == in_segments([("u", ""), ("u", "")], 2) == (10, "KIKI")


def plain_report(rows: list[tuple]) -> dict:
    """Faults of one conversation, read off its sorted turns."""
    seen, faults = set(), []
    for _, role, text in rows:
        kept = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not kept else "duplicate" if (role, text) in seen else "" if kept[-1] in ".!?" else "truncated")
        seen.add((role, text))
    numbers = [turn for turn, _, _ in rows if turn is not None]
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:], strict=False)]
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0, "illegal": sum(p not in ("su", "ua", "au") for p in pairs),
        **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
    }


@pytest.mark.parametrize("size", [3, 128])
def test_conversations_are_reported_and_repaired(spark, monkeypatch, size):
    monkeypatch.setattr(repair, "SEGMENT", size)
    # Made-up turns with every fault.
    draw, rows = random.Random(size), []
    for conv in [*range(25), None]:
        for turn in range(draw.randrange(1, 12) if conv else 60):
            row = (conv, draw.choice([turn, turn, turn + 3, None]), draw.choice(["user", "assistant", "system", "tool", None]), draw.choice([None, "", " \n", "Yes.", "No", "Fine!\n", f"Turn {turn}."]))
            rows += [row] * draw.choice([1, 1, 1, 2])
    table = spark.createDataFrame([(*row, "x") for row in rows], "conv_id long, turn int, role string, text string, cost string")
    ids = table.select("conv_id").union(spark.createDataFrame([(777,)], "conv_id long"))
    found = {r.conv_id: r.asDict() for r in repair.repair_summary(table, ids).collect()}
    assert len(found) == 27 and found[777] == {"conv_id": 777, "audit": "", "repaired_sha256": sha256(b"").hexdigest(), **dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal", "cost"), 0)}
    _, repaired = repair.repair(table)
    turns = sorted(((r.conv_id, r.position, r.role, r.text) for r in repaired.collect()), key=lambda r: (r[0] is None, r[:2] if r[0] is not None else (0, r[1])))
    for conv in [*range(25), None]:
        mine = sorted(((turn, role or " ", " " if text is None else text) for c, turn, role, text in rows if c == conv), key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
        assert {**found[conv], **plain_report(mine)} == found[conv]
        left = [r for r in turns if r[0] == conv]
        assert [r[1] for r in left] == list(range(len(left))) and FORM.fullmatch("".join(r[2][0] for r in left))
        assert found[conv]["repaired_sha256"] == sha256("\n".join(f"{role}:{text}" for *_, role, text in left).encode()).hexdigest()
        assert len(found[conv]["audit"].replace("I", "")) == len(mine)
        kept = [row for letter, row in zip(found[conv]["audit"].replace("I", ""), mine, strict=True) if letter != "D"]
        assert [text for *_, text in kept] == [text for *_, text in left]  # nothing is inserted at these prices


def test_no_turns_give_no_rows(spark):
    report, repaired = repair.repair(spark.createDataFrame([], "conv_id string, turn int, role string, text string"))
    assert (report.count(), repaired.count()) == (0, 0)
