"""The most similar games against a comparison of all pairs."""

from __future__ import annotations

import random

from ledgerlens.plans.similar_games import similar_games

SCHEMA = "app_id long, tags string, genres string, categories string"
LABELS = ["Indie", "Action", "Puzzle", "Retro", "Space", "Co-op", "Horror", "Racing", "Chess", "Tycoon"]


def label_set(row: tuple) -> set[tuple[int, str]]:
    return {(kind, item.strip()) for kind, text in enumerate(row[1:]) for item in (text or "").split(",") if item.strip() not in ("", "None")}


def test_matches_all_pairs(spark):
    draw = random.Random(5)

    def some(most: int) -> str | None:
        return ", ".join(draw.choices(LABELS, k=draw.randint(1, most))) if draw.random() < 0.9 else None

    rows = [(i, some(6), some(2), some(4)) for i in range(150)]
    # Many games with one and the same label, games without any, copies, and a genre named like a tag.
    rows += [(i, "Sandbox", None, None) for i in range(200, 240)]
    rows += [(300, None, None, None), (301, " , ,None", "None", ""), rows[0], rows[0], (302, None, "Sandbox", None), (303, "Alone", None, None)]
    labels = {row[0]: label_set(row) for row in rows}
    found: dict[int, list] = {}
    for r in sorted(similar_games(spark.createDataFrame(rows, SCHEMA)).collect()):
        found.setdefault(r.app_id, []).append(r)
    close = 0
    for game, own in labels.items():
        alike = {other: len(own & theirs) / len(own | theirs) for other, theirs in labels.items() if other != game and own & theirs}
        got = found.get(game, [])
        best = sorted(alike.values(), reverse=True)[:5]
        assert [r.rank for r in got] == list(range(1, len(got) + 1))
        assert [r.similarity for r in got] == [alike[r.similar_app_id] for r in got] and len({r.similar_app_id for r in got}) == len(got)
        close += len(got) == len(best) and all(r.similarity >= 0.9 * b for r, b in zip(got, best, strict=True))
    assert close >= 0.95 * len(labels)
    assert not {300, 301, 302, 303} & set(found)


def test_catalog_without_games(spark):
    assert similar_games(spark.createDataFrame([], SCHEMA)).count() == 0
