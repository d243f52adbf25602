"""Each operator against a plain version of its definition, with odd rows: nulls, repeats, long and empty texts."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import combinations
from zlib import crc32

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlens.llm import entities, licenses, mixing, packing, quality, simhash, threads, urls, vectors, weighted_minhash
from ledgerlens.llm.components import connected_components

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
WORDS = "sun moon tide river stone cloud ember field lantern harbour meadow thunder willow copper granite".split()


def prose(words: int, seed: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(9) or "") for _ in range(words))


# Texts made up for the tests.
ODD = ["", None, "one", "  \n ", prose(9000, 1), "Élan vital, naïve: ça va?", prose(30, 2), prose(30, 2)]


def test_components_match_union_find(spark):
    draw = random.Random(3)
    edges = [(draw.randrange(60), draw.randrange(60)) for _ in range(45)] + [(100 + i, 101 + i) for i in range(40)] + [(None, 3), (7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "x long, y long")).collect()}
    least = {n: n for e in edges if None not in e for n in e}
    for _ in least:
        for a, b in edges:
            if a is not None:
                least[a] = least[b] = min(least[a], least[b])
    linked = {n for a, b in edges if a is not None and a != b for n in (a, b)}
    assert found == {n: least[n] for n in linked}


def test_trie_join_finds_every_close_pair():
    draw = np.random.default_rng(5)
    values = draw.integers(0, 1 << 63, 400, dtype=np.uint64)
    near = values[:150] ^ (np.uint64(1) << draw.integers(0, 64, 150, dtype=np.uint64))
    values = np.unique(np.concatenate([values, near, [np.uint64(0)]]))
    trie = simhash.Trie(values)
    found = {(int(a), int(b)) for i, j in simhash.close_pairs(trie, trie, 4) for a, b in zip(i, j, strict=True)}
    assert found == {(i, j) for i, j in combinations(range(len(values)), 2) if int(values[i] ^ values[j]).bit_count() <= 4}
    left, right = simhash.Trie(values[::2]), simhash.Trie(values[1::2])
    across = sum(len(i) for i, _ in simhash.close_pairs(left, right, 4))
    assert across == sum(int(a ^ b).bit_count() <= 4 for a in values[::2] for b in values[1::2])


@pytest.mark.parametrize("tile", [8, 1 << 14])
def test_close_fingerprints_are_linked_in_crowded_blocks_too(spark, monkeypatch, tile):
    monkeypatch.setattr(simhash, "TILE", tile)
    draw = np.random.default_rng(7)
    values = draw.integers(0, 1 << 64, 200, dtype=np.uint64)
    for size in (120, 120):  # near copies of one value, then near copies of any
        flips = np.bitwise_or.reduce(np.uint64(1) << draw.integers(0, 64, (3, size), dtype=np.uint64), axis=0)
        values = np.unique(np.concatenate([values, (values[0] if len(values) == 200 else draw.choice(values, size)) ^ flips]))
    table = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "bits long")
    links = connected_components(simhash.close_fingerprints(table, 4)).collect()
    found = {r.node % (1 << 64): r.component for r in links}
    root = np.arange(len(values))
    near = np.argwhere(np.triu(np.bitwise_count(values[:, None] ^ values) <= 4, 1))
    root = simhash._unite(root, near[:, 0], near[:, 1])
    classes = defaultdict(set)
    for value, group in zip(values.tolist(), root, strict=True):
        classes[group].add(value)
    want = {frozenset(group) for group in classes.values() if len(group) > 1}
    mine = defaultdict(set)
    for value, component in found.items():
        mine[component].add(value)
    assert {frozenset(group) for group in mine.values()} == want


def plain_simhash(text: str | None) -> int:
    words = [w for w in re.split("[ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(docs):
    texts = [*ODD, prose(300, 4), prose(300, 4) + " end", prose(300, 5)]
    rows = sorted(simhash.near_duplicates(docs(texts)).collect())
    prints = [plain_simhash(t) for t in texts]
    assert [r.bits % (1 << 64) for r in rows] == prints
    group = list(range(len(texts)))
    for _ in texts:
        for a, b in combinations(range(len(texts)), 2):
            if (prints[a] ^ prints[b]).bit_count() <= 4:
                group[a] = group[b] = min(group[a], group[b])
    assert [r.component_id for r in rows] == group
    kept = simhash.keep_one_of_each(docs(texts + ["one"], [*range(len(texts)), 2]))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group))


def test_documents_without_ids_keep_their_classes(docs):
    kept = simhash.keep_one_of_each(docs([prose(50, 1), prose(50, 1), prose(50, 2)], [None] * 3))
    assert kept.count() == 2


def test_packing_covers_every_token_once(docs):
    texts = ODD + [prose(n, n) for n in range(20, 900, 37)]
    whole = Tokenizer.from_file(TOKENIZER)
    ids = {i: [*whole.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(texts)}
    rows = packing.pack(docs(texts), TOKENIZER, keep_ids=True).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r.ids == ids[r.doc_id][r.start : r.start + r.length]
        assert r.ids_crc32 == crc32(np.array(r.ids, dtype="<u4").tobytes()) and r.doc_tokens == len(ids[r.doc_id])
        pieces[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    for spans in [*pieces.values(), *sequences.values()]:
        spans.sort()
        assert [s for s, _ in spans] == [sum(n for _, n in spans[:i]) for i in range(len(spans))]
    assert all(sum(n for _, n in spans) <= 4096 for spans in sequences.values())
    assert len(sequences) <= sum(map(len, ids.values())) // 4096 + 2


def test_patterns_reach_the_bound_where_pieces_fit():
    sizes, demand = np.array([56, 100, 156, 200]), np.array([500, 300, 300, 500])
    plan = packing.plan_patterns(sizes, demand, 256)
    assert sum(use for use, _ in plan) == 800
    assert all(pattern @ sizes <= 256 for _, pattern in plan)


def test_personal_data_patterns_and_additions(docs):
    # Made-up personal data.
    card = "4111 1111 1111 1111"
    texts = [
        *ODD,
        "mail a.b@c-d.example.org, a@b@c.de or x@y",
        "at 10.0.0.255 not 10.0.0.256 but 1.2.3.4.5.6.7.8",
        f"card {card}; wrong 4111111111111112; +49 (30) 1234-5678 and +1 2",
        *[f"call +1 (415) 555-01{i:02d} today, 555-01{i:02d} later" for i in range(40)],
    ]
    rows = sorted(entities.find_entities(docs(texts)).collect())
    assert [(r.n_email, r.n_ip, r.n_card, r.n_phone) for r in rows[8:11]] == [(2, 0, 0, 0), (0, 3, 0, 0), (0, 0, 1, 1)]
    assert all(r.spans == "" for r in rows[:8])
    assert all(r.n_phone == 1 and r.spans.count("phone:") == 2 for r in rows[11:])
    clean = sorted(entities.without_entities(docs(texts)).collect())
    assert clean[11].text == "call <phone> today, <phone> later" and clean[11].n_chars == len(clean[11].text)
    assert [r.text for r in clean[:8]] == ODD


def plain_spans(text: str) -> str:
    """Spans of the patterns by plain regular expressions."""
    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(part[-9:]) <= 255 and not part[:-9].strip("0") for part in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(d := re.sub("[ -]", "", s)) <= 19 and sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(re.sub("[^0-9]", "", s)) <= 15),
    }
    return ",".join(f"{kind}:{m.start()}:{m.end()}" for kind, (pattern, fits) in patterns.items() for m in re.finditer(pattern, text) if fits(m[0]))


def test_pattern_spans_equal_plain_searches(docs):
    # Scraps of made-up addresses and numbers.
    draw = random.Random(9)
    scraps = ["a.b@c-d.org", "x@", "@y.z", ".", "10.0.0.1", "256", "4111 1111-11111111", "+49 (30) 12345", "+1", "-", " ", " ", "7", "0" * 20, "é", ".25.3.4"]
    texts = ["0" * 5000 + "1.2.3.4", "0" * 5000 + "1.2.3.4.5"] + ["".join(draw.choice(scraps) for _ in range(draw.randrange(1, 25))) for _ in range(600)]
    rows = sorted(entities.find_entities(docs(texts)).collect())
    assert [r.base_sha256 for r in rows] == [sha256(plain_spans(text).encode()).hexdigest() for text in texts]
    assert all({*plain_spans(text).split(",")} <= {"", *r.spans.split(",")} for r, text in zip(rows, texts, strict=True))


def test_columns_of_any_name_pass_unchanged(spark):
    rows = [(i, prose(40, i), "s", f"r{i}", f"k{i}", f"q{i}") for i in range(30)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, rate string, text_key string, quality_score string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(30)], "doc_id long, quality int")
    scored = quality.with_score(table, quality.train(table, labels), "__quality")
    for found in (mixing.mix(table, scale=5.0), simhash.keep_one_of_each(table), entities.without_entities(table), scored):
        left = found.select(table.columns).distinct().collect()
        assert left and {tuple(r) for r in left} <= set(rows)


def test_repeats_of_personal_data_are_found_at_any_distance(docs):
    # Made-up personal data: phone numbers whose short forms are written like order numbers.
    texts = [f"call +1 415 555{i:04d} today, +1 415 555{i:04d} at night" + f", or 555-{i:04d} later" * (60 if i < 10 else 1) for i in range(200)]
    texts += ["room 12, " * 3000, "ab1@example.org, 10.0.0.1, 4111111111111111, " * 100, "order 777-1234, " * 5, *[f"order 777-{i:04d}" for i in range(10)]]
    rows = sorted(entities.find_entities(docs(texts)).collect())
    assert [r.spans.count("phone:") for r in rows] == [62] * 10 + [3] * 190 + [0] * 13


def test_poisson_counts_invert_the_distribution(spark):
    rows = spark.range(40000).select(*(mixing.poisson_quantile(mixing.uniform("id", seed=3), F.lit(m)).alias(f"m{i}") for i, m in enumerate((0.0, 0.3, 4.0, 2500.0))))
    stats = rows.agg(*(f(c) for c in rows.columns for f in (F.avg, F.variance))).first()
    assert stats[:2] == (0, 0)
    for i, mean in ((1, 0.3), (2, 4.0), (3, 2500.0)):
        assert stats[2 * i] == pytest.approx(mean, rel=0.04) and stats[2 * i + 1] == pytest.approx(mean, rel=0.06)


def test_mixing_reaches_target_weights(spark):
    rows = [(i, prose(20, i), "big" if i % 10 else "small") for i in range(3000)] + [(None, None, None), (1, "", "big")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix(docs, {"big": 1, "small": 1})
    assert mixed.columns == docs.columns
    chars = Counter()
    for r in mixed.collect():
        chars[r.source] += len(r.text or "")
    assert chars["small"] / chars["big"] == pytest.approx(1, rel=0.15)


def test_quality_is_learned_and_every_document_scored(spark, docs):
    texts = [prose(60, i) if i % 2 else re.sub(" ", "### ", prose(60, i)) for i in range(200)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)] + [(None, 1), (5000, None)], "doc_id long, quality int")
    model = quality.train(docs(texts), labels)
    scored = quality.with_score(docs(texts + ODD), model).collect()
    assert len(scored) == 208 and all(0 <= r.quality_score <= 1 for r in scored)
    assert all((r.quality_score > 0.5) == bool(r.doc_id % 2) for r in scored if 100 <= r.doc_id < 200)


def test_fingerprints_estimate_weighted_jaccard(docs):
    texts = [prose(200, i) for i in range(60)] + ["", None, "a\tb"]
    rows = {r.doc_id: r for r in weighted_minhash.splice_report(docs(texts)).collect()}
    off = []
    for i, text in enumerate(texts):
        text, other = text or "", texts[i - 1] or ""
        cut = len(text) // 3
        off.append(rows[i].near_edited - weighted_jaccard(text, text[: len(text) - cut] + other[:cut]))
    assert abs(np.mean(off)) < 0.04 and np.std(off) < 0.12
    assert rows[60].fingerprint == rows[61].fingerprint


def weighted_jaccard(*texts: str) -> float:
    a, b = (Counter(t.split() or [""]) for t in texts)
    return sum((len(w) + 1) * n for w, n in (a & b).items()) / sum((len(w) + 1) * n for w, n in (a | b).items())


def test_fingerprints_tell_how_often_words_occur(docs):
    pairs = [(f"from{i} to{i}", f"to{i} " + f"from{i} " * (1 + i % 4)) for i in range(80)] + [("from", "from " * 30000), (" \n ", "")]
    prints = weighted_minhash.fingerprints(docs([t for pair in pairs for t in pair]), "doc_id")
    odd = prints.select((F.col("doc_id") - 1).alias("doc_id"), F.col("fingerprint").alias("other"))
    near = [r[0] for r in prints.join(odd, "doc_id").where("doc_id % 2 = 0").orderBy("doc_id").select(weighted_minhash.likeness(F.col("fingerprint"), F.col("other"))).collect()]
    for n in range(4):
        assert np.mean(near[n:80:4]) == pytest.approx(np.mean([weighted_jaccard(*pair) for pair in pairs[n:80:4]]), abs=0.06)
    assert near[80] < 0.1 and near[81] == 1


def test_url_rules_and_models(spark):
    known = [f"https://a{i}.Example.org/x?q#/es/" for i in range(30)] + [f"http://b{i}.shop.com/de/{i}" for i in range(30)]
    other = ["http://example.org/es/1", "http://example.org", "nothing", None, "ftp://x.net/de/3#a", "https://a7.example.net/x", "https://a7.example.net/x"]
    pages = spark.createDataFrame(list(enumerate(known + other)), "page_id long, url string")
    rows = {r.page_id: r for r in urls.judge(pages).collect()}
    assert len(rows) == 67 and (rows[0].host, rows[0].path, rows[0].rule, rows[0].verdict) == ("a0.example.org", "/x", "org/", "allow")
    assert [rows[i].rule for i in (30, 60, 61, 62, 63)] == ["com/de/", "example.org/es/", None, None, None]
    assert (rows[62].host, rows[62].path, rows[64].host, rows[64].path) == ("", "", "x.net", "/de/3")
    assert rows[65].verdict == "allow" and rows[64].score < rows[65].score


def test_licenses_need_their_sentences_in_order(docs):
    bsd = [licenses.SENTENCES[name][0] for name in ("bsd-grant", "bsd-source", "bsd-binary")]
    texts = [*ODD, "Text.\nReleased under the\nMIT License.", ". ".join(bsd), ". ".join(reversed(bsd)), "We have a licence to sell. ALL RIGHTS RESERVED!", "All rights\n reserved."]
    found = [r.licenses for r in sorted(licenses.find_licenses(docs(texts)).collect())]
    assert found == [""] * 8 + ["MIT", "BSD-2-Clause", "", "all rights reserved", "all rights reserved"]
    assert all(any(m in s.lower() for m in licenses.MARKS) for texts in licenses.SENTENCES.values() for s in texts)


def test_common_notices_are_recognised(docs):
    notices = {
        "This project is licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "This project is released under the MIT License.": "MIT",
        "This project is licensed under the MIT License - see the LICENSE file for details": "MIT",
        "Copyright 2020 Foo, all rights reserved.": "all rights reserved",
        "This work is licensed under the Creative Commons Attribution 4.0 International License.": "CC-BY-4.0",
        "Nothing here is licensed to you - or anyone else": "",
    }
    assert [r.licenses for r in sorted(licenses.find_licenses(docs(list(notices))).collect())] == list(notices.values())


def test_every_license_is_found_by_its_own_sentences(docs):
    cases = [(licence, ".\n".join(licenses.SENTENCES[name][way % len(licenses.SENTENCES[name])] for name in names) + ".") for licence, names in licenses.RULES for way in range(max(len(licenses.SENTENCES[name]) for name in names))]
    found = [r.licenses.split(",") for r in sorted(licenses.find_licenses(docs([text for _, text in cases])).collect())]
    assert [case for case, names in zip(cases, found, strict=True) if case[0] not in names] == []
    assert all(len(names) == 1 for (licence, _), names in zip(cases, found, strict=True) if licence != "BSD-3-Clause")


def test_threads_follow_quotations(spark):
    # A made-up thread: 1 and 2 answer 0, 3 answers 2 with a nested quotation.
    rows = [
        (1, 0, "a", "Shall we meet?\nOn Friday."),
        (1, 1, "b", "> Shall we meet?\nNo."),
        (1, 2, "c", "> On friday\nYes, at noon."),
        (1, 3, "a", ">> On Friday.\n> Yes,  at noon.\nGood."),
        (1, 3, "a", ">> On Friday.\n> Yes,  at noon.\nGood."),
        (2, 0, "a", None),
        (2, None, None, "> lost"),
        (2, 5, "d", "> Shall we meet?"),
    ]
    found = threads.conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert Counter((r.conv_id, r.turn, r.root, r.depth, r.text) for r in found) == Counter(
        [(1, 0, 0, 0, "Shall we meet?\nOn Friday."), (1, 1, 0, 1, "No."), (1, 2, 0, 1, "Yes, at noon."), (1, 3, 0, 2, "Good."), (1, 3, 0, 2, "Good."), (2, 0, 0, 0, ""), (2, None, None, 0, ""), (2, 5, 5, 0, "")]
    )


def test_threads_follow_rewrapped_and_partial_quotations(spark):
    # A made-up thread: 2 wraps the line of 0 that it quotes, 3 quotes one line of 1.
    rows = [
        (1, 0, "a", "The harbour is closed until the storm has passed, so we meet at noon. Bring the charts."),
        (1, 1, "b", "so we meet\n\nred lanterns\nblue lanterns\ngreen lanterns"),
        (1, 2, "c", "> The harbour is closed until the storm has passed,\n> so we meet\n> at noon. Bring the\n> charts.\nFine."),
        (1, 3, "a", "> blue lanterns\nHow many?"),
    ]
    found = threads.conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert {r.turn: r.parent for r in found} == {0: None, 1: None, 2: 0, 3: 1}


def test_threads_bridge_missing_messages(spark):
    # A made-up thread: 2 quotes a lost answer to 0, 3 quotes 2 and what that quoted, 4 has quotations of many levels.
    rows = [
        (1, 0, "a", "Where is the red boat?"),
        (1, 2, "c", "> > Where is the red boat?\n> It was sold.\nTo whom?"),
        (1, 3, "a", "> > > Where is the red boat?\n>> It was sold.\n> To whom?\nTo Ann."),
        (1, 4, "b", ">>>> Where is the red boat?\n>>> gone\n" + ">" * 300 + " To Ann.\nAh."),
    ]
    found = threads.conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert {r.turn: (r.parent, r.depth) for r in found} == {0: (None, 0), 2: (0, 1), 3: (2, 2), 4: (0, 1)}


def test_long_chains_of_replies_reach_their_first_message(spark):
    links = [(1, i, i - 1 if i else None) for i in range(37)] + [(2, i, i // 2 if i else None) for i in range(20)] + [(3, 5, None)]
    found = {(r.conv_id, r.turn): (r.root, r.depth) for r in threads.follow_links(spark.createDataFrame(links, "conv_id long, turn int, parent int")).collect()}
    want = {(1, i): (0, i) for i in range(37)} | {(2, i): (0, i.bit_length()) for i in range(20)} | {(3, 5): (5, 0)}
    assert found == want


def test_nearest_vectors_recall(spark):
    draw = np.random.default_rng(1)
    x = draw.normal(size=(1500, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [1.0, None]), (None, x[0].tolist()), (2004, [1.0, 2.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in sorted(vectors.nearest(table, table.where("vec_id % 50 = 0"), k=10).collect()):
        found[r.query_id].append(r.vec_id)
    hits = 0
    for q in range(0, 1500, 50):
        likeness = x @ x[q]
        likeness[q] = -np.inf
        hits += len({*np.argsort(-likeness)[:10].tolist()} & {*found[q]})
    assert set(found) == set(range(0, 1500, 50)) and hits >= 0.9 * 300


def test_neighbours_never_get_worse(spark, monkeypatch):
    x = np.random.default_rng(2).normal(size=(1200, 8))
    placed = vectors.into_shards(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>"))
    best = []
    for rounds in (0, 1):
        monkeypatch.setattr(vectors, "ROUNDS", rounds)
        best.append({r.node: max(x[n] @ x[r.node] for n in r.near if n != r.node) for r in vectors.neighbour_graph(placed).collect()})
    assert len(best[1]) == 1200 and all(best[1][node] >= likeness for node, likeness in best[0].items())


def test_empty_tables_give_no_rows(spark, docs):
    empty = docs([])
    results = [
        simhash.near_duplicates(empty), simhash.keep_one_of_each(empty), packing.pack(empty, TOKENIZER), entities.find_entities(empty), entities.without_entities(empty),
        mixing.mix(empty), weighted_minhash.splice_report(empty), licenses.find_licenses(empty), urls.judge(spark.createDataFrame([], "page_id long, url string")),
        threads.conversations(spark.createDataFrame([], "conv_id long, turn int, role string, text string")),
        quality.with_score(empty, quality.train(empty, spark.createDataFrame([], "doc_id long, quality int"))),
    ]
    table = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert [r.count() for r in [*results, vectors.nearest(table, table)]] == [0] * 12
