"""Licence notices recognised from their sentences.

A text is cut into sentences, each reduced to its letters and digits. Sentences
known from licences get their identifier, and a licence is recognised where the
identifiers of one of its rules occur in the rule's order. Wording around or
between them, punctuation, case and line breaks don't matter.
"""

from __future__ import annotations

import re
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.tables import read_table

# After a full stop, colon or semicolon, at a dash between spaces, and before "all rights reserved".
SENTENCE_END = r"(?<=[.:;])\s+|\s+[-–—]+\s+|,\s+(?=(?i:all\s+rights\s+reserved))"


def _notices(*names: str) -> list[str]:
    """The usual one-sentence notices of a licence, by the names it goes by."""
    return [f"{subject}{verb} under {name}" for subject in ("", "This project is ", "This software is ", "This work is ") for verb in ("licensed", "released") for name in names]


def _gnu(work: str, name: str, version: str) -> list[str]:
    """The grant in notices of a GNU licence, in the punctuations of its versions."""
    return [
        f"This {work} is free software{a} you can redistribute it and/or modify it under the terms of the GNU {name} as published by the Free Software Foundation{b} either version {version} of the License, or (at your option) any later version"
        for a in ":;" for b in ",;"
    ]


# Known sentences by identifier, as they are written in licences and notices.
SENTENCES = {
    "mit-notice": _notices("the MIT License", "the terms of the MIT License"),
    "mit-grant": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"],
    "mit-condition": ["The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software"],
    "apache-2-notice": _notices("the Apache License, Version 2.0", "the Apache License, Version 2.0 (the \"License\");", "the Apache License 2.0", "the Apache-2.0 License", "the terms of the Apache License, Version 2.0"),
    "apache-2-limits": ["See the License for the specific language governing permissions and limitations under the License"],
    "gpl-2-notice": _notices("the GNU General Public License, version 2", "the GNU General Public License v2.0", "the GPL-2.0 License"),
    "gpl-3-notice": _notices("the GNU General Public License, version 3", "the GNU General Public License v3.0", "the GPL-3.0 License"),
    "gpl-2-grant": _gnu("program", "General Public License", "2"),
    "gpl-grant": _gnu("program", "General Public License", "3"),
    "lgpl-2.1-notice": _notices("the GNU Lesser General Public License, version 2.1", "the GNU Lesser General Public License v2.1", "the LGPL-2.1 License"),
    "lgpl-3-notice": _notices("the GNU Lesser General Public License, version 3", "the GNU Lesser General Public License v3.0", "the LGPL-3.0 License"),
    "lgpl-2.1-grant": _gnu("library", "Lesser General Public License", "2.1") + _gnu("program", "Lesser General Public License", "2.1"),
    "lgpl-3-grant": _gnu("library", "Lesser General Public License", "3") + _gnu("program", "Lesser General Public License", "3"),
    "agpl-3-notice": _notices("the GNU Affero General Public License, version 3", "the GNU Affero General Public License v3.0", "the AGPL-3.0 License"),
    "agpl-3-grant": _gnu("program", "Affero General Public License", "3"),
    "mpl-2-notice": [*_notices("the Mozilla Public License, version 2.0", "the Mozilla Public License 2.0", "the MPL-2.0 License"), "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "isc-notice": _notices("the ISC License"),
    "isc-grant": [f"Permission to use, copy, modify, and{either} distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies" for either in ("/or", "")],
    "cc0-notice": [*_notices("CC0 1.0", "CC0 1.0 Universal", "the CC0 1.0 Universal License", "the Creative Commons Zero v1.0 Universal License"), "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"],
    "gpl-copy": ["You should have received a copy of the GNU General Public License along with this program"],
    "bsd-grant": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"],
    "bsd-source": ["Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer"],
    "bsd-binary": ["Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution"],
    "bsd-names": ["Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission"],
    "cc-by-4": _notices("CC BY 4.0", "a Creative Commons Attribution 4.0 International License", "the Creative Commons Attribution 4.0 International License"),
    "cc-by-sa-4": _notices("CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0 International License", "the Creative Commons Attribution-ShareAlike 4.0 International License"),
    "cc-by-nc-4": _notices("CC BY-NC 4.0", "a Creative Commons Attribution-NonCommercial 4.0 International License", "the Creative Commons Attribution-NonCommercial 4.0 International License"),
    "reserved": ["All rights reserved"],
}
# Licences (SPDX identifiers where there are) and the sentences that have to occur, in this order.
RULES = [
    ("MIT", ["mit-notice"]),
    ("MIT", ["mit-grant", "mit-condition"]),
    ("Apache-2.0", ["apache-2-notice"]),
    ("GPL-2.0-only", ["gpl-2-notice"]),
    ("GPL-2.0-or-later", ["gpl-2-grant"]),
    ("GPL-3.0-only", ["gpl-3-notice"]),
    ("GPL-3.0-or-later", ["gpl-grant"]),
    ("LGPL-2.1-only", ["lgpl-2.1-notice"]),
    ("LGPL-2.1-or-later", ["lgpl-2.1-grant"]),
    ("LGPL-3.0-only", ["lgpl-3-notice"]),
    ("LGPL-3.0-or-later", ["lgpl-3-grant"]),
    ("AGPL-3.0-only", ["agpl-3-notice"]),
    ("AGPL-3.0-or-later", ["agpl-3-grant"]),
    ("MPL-2.0", ["mpl-2-notice"]),
    ("ISC", ["isc-notice"]),
    ("ISC", ["isc-grant"]),
    ("CC0-1.0", ["cc0-notice"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("CC-BY-4.0", ["cc-by-4"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4"]),
    ("all rights reserved", ["reserved"]),
]
# Every known sentence has one of these; texts without them aren't cut up. Marks are
# single words or parts of them, so it doesn't matter what lies between words.
MARKS = ["licen", "released", "permission", "redistribut", "reserved", "copyright", "cc0"]


def normalised(sentence: Column) -> Column:
    """Lower-case letters and digits with single spaces between."""
    return F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))


def _plain(sentence: str) -> str:
    """What ``normalised`` makes of a known sentence."""
    return " ".join("".join(c if c.isalnum() else " " for c in sentence.lower()).split())


def _known_parts() -> tuple[dict[str, str], dict[str, list[list[str]]]]:
    """The identifier of each part of the known sentences, and the parts of each way to write a sentence.

    Known sentences are cut as texts are. A sentence in one part gives it its
    own identifier; of others, parts are numbered, and sentences may share them.
    """
    ids: dict[str, str] = {}
    ways: dict[str, list[list[str]]] = {}
    for name, sentences in SENTENCES.items():
        for sentence in sentences:
            parts = [_plain(part) for part in re.split(SENTENCE_END, sentence)]
            for part in parts:
                if part not in ids:
                    ids[part] = name if len(parts) == 1 else f"{name}-part-{sum(i.startswith(f'{name}-part-') for i in ids.values()) + 1}"
            way = [ids[part] for part in parts]
            if way not in ways.setdefault(name, []):
                ways[name].append(way)
    return ids, ways


PARTS, WAYS = _known_parts()


def sentence_ids(text: Column) -> Column:
    """The identifiers of a text's known sentences and their parts, in order.

    Sentences end as ``SENTENCE_END`` says. A line
    break ends one too, but licence texts also wrap their lines, so a text is
    read both ways: a sentence counts where either reading has it.
    """
    known = F.create_map(*(F.lit(x) for part in PARTS.items() for x in part))

    def read(ends: str) -> Column:
        return F.filter(F.transform(F.split(text, ends), lambda s: F.try_element_at(known, normalised(s))), lambda s: s.isNotNull())

    return F.concat(read(SENTENCE_END + r"|[\r\n]+"), read(SENTENCE_END))


def find_licenses(docs: DataFrame) -> DataFrame:
    """Licences recognised in each whole text: ``doc_id``, ``sentences`` and ``licenses`` (joined by commas).

    One row per input row; other columns are ignored. A null or empty text has
    none. A licence is listed once, in the order of ``RULES``; one whose
    sentences are part of another's (BSD) is listed with it.
    """
    lower = F.lower("text")
    marked = F.lit(False)
    for mark in MARKS:
        marked = marked | F.contains(lower, F.lit(mark))
    ids = F.when(marked, sentence_ids(F.col("text")))
    sequence = F.concat(F.lit(" "), F.array_join("ids", "  "), F.lit(" "))
    orders = [(licence, sum(ways, [])) for licence, names in RULES for ways in product(*(WAYS[name] for name in names))]
    found = [F.when(F.col("sequence").like("%" + "%".join(f" {name} " for name in order) + "%"), F.lit(licence)) for licence, order in orders]
    read = docs.select("doc_id", ids.alias("ids")).select("doc_id", "ids", sequence.alias("sequence"))
    licences = F.array_distinct(F.array_compact(F.array(*found)))
    return read.select("doc_id", F.coalesce(F.array_join(F.array_distinct("ids"), ","), F.lit("")).alias("sentences"), F.array_join(licences, ",").alias("licenses"))


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Licences of the ``documents`` table."""
    return find_licenses(read_table(spark, folder, "documents"))
