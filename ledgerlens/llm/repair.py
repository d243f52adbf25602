"""Conversations brought into the order that chat templates expect, at the least cost.

A well-formed conversation is empty, or an optional system turn followed by
pairs of a user and an assistant turn. Turns may be kept, given the other role or
deleted, and empty turns may be inserted, each at a price. Of all cheapest repairs
the one whose letters (``D``, ``I``, ``K``, ``R`` in turn order) come first in the
alphabet is taken.

It is found by depth-first branch and bound. A node is a turn and the role
written last. An explicit stack holds the open nodes; a table keeps the best cost
and letters with which each node was reached, so that worse ways to it are
dropped; and lower bounds on the cost of the remaining turns cut off what can't
beat the best repair found so far.

A conversation may be of any length. Its turns are sorted across tasks and cut
into segments, and each segment is solved for every role that may be written
before it and last in it. These solutions are then joined along the conversation.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby, islice
from operator import add

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerlens.llm.tables import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Turns in a segment.
SEGMENT = 128
RETYPE, DELETE, INSERT, KEEP_TRUNCATED = 1, 2, 5, 5
# What may be written after nothing, a system, a user and an assistant turn.
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
# The turns that complete a conversation which ends after each role.
CLOSING = {"": "", "a": "", "u": "I", "s": "II"}
LEGAL = {"su", "ua", "au"}
WHITE = " \t\n\v\f\r"

SEGMENTS = """
    task int, segment int, turns array<struct<role string, text string>>, first_role string, last_role string,
    first_turn long, last_turn long, n_turns long, illegal long, blank long, duplicate long, truncated long,
    ways array<struct<before string, last string, cost long, audit string>>"""
REPORT = """
    gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string,
    steps array<struct<task int, segment int, before string, position long, audit string>>"""


def edits(initial: str, fault: str, written: str) -> list[tuple[str, str, int]]:
    """What can be done with a turn after the role ``written``: letter, role written then, cost; in alphabetical order."""
    options = [("D", written, DELETE)]
    if fault in ("", "truncated"):
        price = KEEP_TRUNCATED if fault else 0
        if initial == NEXT[written] or (initial == "s" and not written):
            options.append(("K", initial, price))
        if initial != NEXT[written]:
            options.append(("R", NEXT[written], price + RETYPE))
    return options


def lower_bounds(options: list[dict[str, list]], last: str) -> list[dict[str, float]]:
    """The least cost of the turns from each one on, by the role written before, if ``last`` is written last."""
    bounds = [{written: 0 if written == last else math.inf for written in NEXT}]
    for turn in reversed(options):
        best = {written: min(cost + bounds[-1][then] for _, then, cost in turn[written]) for written in NEXT}
        for written in ("a", "u", "a", "s", ""):
            best[written] = min(best[written], INSERT + best[NEXT[written]])
        bounds.append(best)
    return bounds[::-1]


def cheapest(options: list[dict[str, list]], before: str, last: str, bounds: list[dict[str, float]]) -> tuple[int, str] | None:
    """Cost and letters of the best repair between two written roles; None if there is none."""
    incumbent, reached = (math.inf, ""), {}
    stack = [(0, before, 0, "")]
    while stack:
        turn, written, cost, audit = stack.pop()
        if (cost + bounds[turn][written], audit) >= incumbent or reached.get((turn, written), (math.inf,)) < (cost, audit):
            continue
        if turn == len(options):
            incumbent = cost, audit
            continue
        opened = []
        for letter, then, price in [*options[turn][written], ("I", NEXT[written], INSERT)]:
            node, way = (turn + (letter != "I"), then), (cost + price, audit + letter)
            least = way[0] + bounds[node[0]][then]
            if least < math.inf and (least, way[1]) < incumbent and way < reached.get(node, (math.inf,)):
                reached[node] = way
                opened.append((least, way[1], *node, way[0]))
        # The most promising node is opened next.
        stack += [(turn, then, spent, letters) for _, letters, turn, then, spent in sorted(opened, reverse=True)]
    return None if incumbent[0] == math.inf else incumbent


def ways_through(turns: list[tuple[str, str]]) -> list[dict]:
    """The best repair of some turns (initial and fault) for each role before them and each written last."""
    options = [{written: edits(*turn, written) for written in NEXT} for turn in turns]
    found = []
    for last in NEXT:
        bounds = lower_bounds(options, last)
        found += [{"before": before, "last": last, "cost": way[0], "audit": way[1]} for before in NEXT if bounds[0][before] < math.inf and (way := cheapest(options, before, last, bounds))]
    return found


def by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[dict]]]:
    """The rows of sorted batches, one conversation after the other."""
    rows = (row for batch in batches for start in range(0, len(batch), 1024) for row in batch.slice(start, 1024).to_pylist())
    return groupby(rows, key=lambda row: row["conv_id"])


def in_batches(rows: Iterator[dict], schema: pa.Schema, size: int = 256) -> Iterator[pa.RecordBatch]:
    while held := list(islice(rows, size)):
        yield pa.RecordBatch.from_pylist(held, schema=schema)


def segment_of(rows: list[dict], faults: list[str]) -> dict:
    """What is known of some turns that follow each other."""
    initials, numbers = [row["role"][:1] for row in rows], [row["turn"] for row in rows if row["turn"] is not None]
    return {
        "conv_id": rows[0]["conv_id"], "turns": rows, "first_role": initials[0], "last_role": initials[-1],
        "first_turn": min(numbers, default=None), "last_turn": max(numbers, default=None), "n_turns": len(set(numbers)),
        "illegal": sum(pair not in LEGAL for pair in map(add, initials, initials[1:])),
        "ways": ways_through(list(zip(initials, faults, strict=True))),
    } | {fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")}


def solve_segments(turns: DataFrame) -> DataFrame:
    """The turns sorted and cut into segments, each with its faults counted and its best repairs."""
    role, text = (F.coalesce(F.col(name), F.lit(" ")).alias(name) for name in ("role", "text"))
    turns = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role, text).withColumn("said", F.md5(F.concat_ws("\n", "role", "text")))
    when = F.struct(F.col("turn").isNotNull(), F.col("turn"))
    first = turns.groupBy(F.col("conv_id").alias("in_conv"), F.col("said").alias("first_said")).agg(F.min(when).alias("first"))
    marked = turns.join(first, F.col("conv_id").eqNullSafe(F.col("in_conv")) & (F.col("said") == F.col("first_said")))
    order = ["conv_id", "turn", "role", "text"]
    ordered = marked.select(*order, (when > F.col("first")).alias("repeated")).repartitionByRange(*order).sortWithinPartitions(*order)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def solved() -> Iterator[dict]:
            for _, rows in by_conversation(batches):
                before = None
                while held := list(islice(rows, SEGMENT)):
                    faults = []
                    for row in held:
                        said, content = (row["role"], row["text"]), row["text"].strip(WHITE)
                        faults.append("blank" if not content else "duplicate" if row["repeated"] or said == before else "" if content[-1] in ".!?" else "truncated")
                        before = said
                    yield segment_of(held, faults)

        task = TaskContext.get().partitionId()
        return in_batches((found | {"task": task, "segment": number} for number, found in enumerate(solved())), arrow)

    schema = StructType([turns.schema["conv_id"], *StructType.fromDDL(SEGMENTS)])
    arrow = to_arrow_schema(schema)
    return ordered.mapInArrow(run, schema)


def join_segments(segments: Iterator[dict]) -> dict:
    """Faults and best repair of a conversation from its segments.

    For each role written last, the cheapest way there is kept with its rank
    among the others by letters: no way's letters begin another's, so the ranks
    and the next segment's letters decide which of two longer ways comes first.
    """
    counts = dict.fromkeys(("n_turns", "blank", "duplicate", "truncated", "illegal"), 0)
    best, earliest, previous = {"": (0, 0, None)}, None, None
    for segment in segments:
        for name in counts:
            counts[name] += segment[name]
        if previous:
            counts["illegal"] += previous["last_role"] + segment["first_role"] not in LEGAL
            counts["n_turns"] -= segment["first_turn"] is not None and previous["last_turn"] == segment["first_turn"]
        earliest = segment["first_turn"] if earliest is None else earliest
        found = {}
        for way in segment["ways"]:
            if way["before"] in best:
                cost, rank, path = best[way["before"]]
                new = cost + way["cost"], rank, way["audit"]
                if way["last"] not in found or new < found[way["last"]][:3]:
                    found[way["last"]] = *new, (path, {"task": segment["task"], "segment": segment["segment"], "before": way["before"], "audit": way["audit"]})
        ranks = sorted(found, key=lambda last: found[last][1:3])
        best = {last: (found[last][0], ranks.index(last), found[last][3]) for last in found}
        previous = segment
    complete = []
    for last, (cost, _, path) in best.items():
        steps = []
        while path:
            path, step = path
            steps.append(step)
        steps[0] = steps[0] | {"audit": steps[0]["audit"] + CLOSING[last]}
        complete.append((cost + INSERT * len(CLOSING[last]), "".join(step["audit"] for step in reversed(steps)), steps[::-1]))
    cost, audit, steps = min(complete, key=lambda repair: repair[:2])
    position = 0
    for step in steps:
        step["position"] = position
        position += len(step["audit"]) - step["audit"].count("D")
    gaps = 0 if earliest is None else previous["last_turn"] - earliest + 1 - counts.pop("n_turns")
    return counts | {"gaps": gaps, "cost": cost, "audit": audit, "steps": steps}


def repaired_turns(turns: list[dict], written: str, audit: str) -> Iterator[tuple[str, str]]:
    """Role and text of each turn that the letters of a repair leave or add."""
    remaining = iter(turns)
    for letter in audit:
        turn = {"role": "", "text": ""} if letter == "I" else next(remaining)
        if letter != "D":
            role = turn["role"] if letter == "K" else ROLES[NEXT[written]]
            written = role[:1]
            yield role, turn["text"]


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair conversations (``conv_id``, ``turn``, ``role``, ``text``; other columns are ignored).

    Returns a report and the repaired turns. The report has one row per
    conversation: ``gaps`` in the turn numbers, turns that are ``blank``,
    ``duplicate`` (said before by the same role) or ``truncated`` (no final
    ``.``, ``!`` or ``?``), neighbours in an ``illegal`` order, and the repair's
    ``cost`` and letters (``audit``). Blank and duplicate turns are always deleted;
    one that is truncated costs more to keep. The repaired turns are numbered by
    ``position`` from 0; those inserted have an empty text.

    Turns are taken by number, nulls first, and by role and text where numbers
    are equal. A null role or text is a single space, a null ``conv_id`` a
    conversation of its own. An empty table gives no rows.
    """
    solved = stored(solve_segments(turns), "repair")
    conv_id = solved.schema["conv_id"]

    def run_report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return in_batches(({"conv_id": found} | join_segments(segments) for found, segments in by_conversation(batches)), report_arrow)

    def run_repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            {"conv_id": row["conv_id"], "position": position, "role": role, "text": text}
            for _, segments in by_conversation(batches) for row in segments
            for position, (role, text) in enumerate(repaired_turns(row["turns"], row["before"], row["audit"]), row["position"])
        )
        return in_batches(rows, turn_arrow)

    report_schema, turn_schema = (StructType([conv_id, *StructType.fromDDL(ddl)]) for ddl in (REPORT, "position long, role string, text string"))
    report_arrow, turn_arrow = to_arrow_schema(report_schema), to_arrow_schema(turn_schema)
    facts = solved.drop("turns").repartition("conv_id").sortWithinPartitions("conv_id", "task", "segment")
    report = stored(facts.mapInArrow(run_report, report_schema), "repair")
    steps = report.select(F.inline("steps"))
    repaired = solved.select("conv_id", "task", "segment", "turns").join(steps, ["task", "segment"]).drop("task", "segment").mapInArrow(run_repair, turn_schema)
    return report.drop("steps"), repaired


def transcript_checksums(turns: DataFrame) -> DataFrame:
    """The SHA-256 checksum of each repaired conversation, written as lines of ``role:text``: ``conv_id``, ``sha256``.

    A conversation passes through one task, turn by turn.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def hashed() -> Iterator[dict]:
            for conv_id, rows in by_conversation(batches):
                digest, gap = sha256(), ""
                for row in rows:
                    digest.update(f"{gap}{row['role']}:{row['text']}".encode())
                    gap = "\n"
                yield {"conv_id": conv_id, "sha256": digest.hexdigest()}

        return in_batches(hashed(), arrow)

    schema = StructType([turns.schema["conv_id"], *StructType.fromDDL("sha256 string")])
    arrow = to_arrow_schema(schema)
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "position").mapInArrow(run, schema)


def repair_summary(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The report on every conversation of ``conversations`` (``conv_id``), and ``repaired_sha256``, its repaired text's checksum.

    A conversation without turns has nothing to repair.
    """
    report, repaired = repair(turns)
    sums = transcript_checksums(repaired)
    report = report.withColumnRenamed("conv_id", "of_conv")
    sums = sums.withColumnRenamed("conv_id", "in_conv")
    ids = conversations.select("conv_id").distinct()
    joined = ids.join(report, F.col("conv_id").eqNullSafe(F.col("of_conv")), "left").join(sums, F.col("conv_id").eqNullSafe(F.col("in_conv")), "left")
    counts = [F.coalesce(name, F.lit(0)).alias(name) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return joined.select("conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
