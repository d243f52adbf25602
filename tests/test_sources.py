"""Readers and writers: exact round trips and malformed input.

All files here are made up for the tests.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import tempfile
import zipfile

from ledgerlens.sources import  workbook

HEADER = [
    "AppID", "Name", "Release date", "Estimated owners", "Peak CCU", "Required age", "Price",
    "DiscountDLC count", "About the game", "Supported languages", "Full audio languages", "Reviews",
    "Header image", "Website", "Support url", "Support email", "Windows", "Mac", "Linux",
    "Metacritic score", "Metacritic url", "User score", "Positive", "Negative", "Score rank",
    "Achievements", "Recommendations", "Notes", "Average playtime forever",
    "Average playtime two weeks", "Median playtime forever", "Median playtime two weeks",
    "Developers", "Publishers", "Categories", "Genres", "Tags", "Screenshots", "Movies",
]


def game_record(app_id, name, about, price="4.99", windows="True", discount="10"):
    values = [str(app_id), name, "Aug 5, 2016", "0 - 20000", "12", "0", price, discount, "2", about,
              "['English']", "[]", "", "", "", "", "", windows, "False", "True", "0", "", "0", "40",
              "2", "", "3", "0", "", "30", "0", "25", "0", "Dev", "Pub", "Single-player", "Action", "Indie",
              "", ""]
    assert len(values) == len(HEADER) + 1
    return values


def csv_text(rows) -> str:
    buf = io.StringIO()
    w = csv.writer(buf, lineterminator="\r\n")
    for r in rows:
        w.writerow(r)
    return buf.getvalue()


NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'


def write_test_workbook(path: str, sheets: dict[str, str], shared: list[str]) -> None:
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("[Content_Types].xml", "<Types/>")
        rels = "".join(
            f'<Relationship Id="r{i}" Target="worksheets/s{i}.xml" Type="ws"/>' for i in range(len(sheets))
        )
        z.writestr("xl/_rels/workbook.xml.rels",
                   f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>')
        names = "".join(
            f'<sheet name="{n}" sheetId="{i + 1}" r:id="r{i}"/>' for i, n in enumerate(sheets)
        )
        z.writestr("xl/workbook.xml",
                   f'<workbook {NS} xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
                   f"<sheets>{names}</sheets></workbook>")
        z.writestr("xl/sharedStrings.xml", f"<sst {NS}>" + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>")
        for i, body in enumerate(sheets.values()):
            z.writestr(f"xl/worksheets/s{i}.xml", f"<worksheet {NS}><sheetData>{body}</sheetData></worksheet>")


def test_workbook_sheets_union_across_files(spark):
    folder = tempfile.mkdtemp(prefix="books-")
    shared = ["id", "name", "when", "ok", "Alpha", "Beta"]
    orders1 = ('<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c>'
               '<c r="D1" t="s"><v>3</v></c></row>'
               '<row r="2"><c r="A2"><v>1</v></c><c r="B2" t="s"><v>4</v></c><c r="C2"><v>43831.5</v></c>'
               '<c r="D2" t="b"><v>1</v></c></row>'
               '<row r="3"><c r="A3"><v>2</v></c><c r="C3" t="inlineStr"><is><t>2020-02-01 00:00:00</t></is></c></row>')
    orders2 = ('<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c>'
               '<c r="D1" t="s"><v>3</v></c></row>'
               '<row r="2"><c r="A2"><v>3</v></c><c r="B2" t="s"><v>5</v></c><c r="D2" t="b"><v>0</v></c></row>')
    write_test_workbook(f"{folder}/a.xlsx", {"Orders": orders1, "Other": '<row r="1"><c r="A1" t="s"><v>0</v></c></row>'}, shared)
    write_test_workbook(f"{folder}/b.xlsx", {"Orders": orders2}, shared)
    sheets = workbook.read_workbooks(spark, folder)
    assert sorted(sheets) == ["Orders", "Other"]
    typed = workbook.typed_sheet(
        sheets["Orders"], [("id", "id", "bigint"), ("name", "name", "string"),
                           ("when", "when", "timestamp_ntz"), ("ok", "ok", "boolean")]
    )
    got = sorted(tuple(r) for r in typed.collect())
    assert got == [
        (1, "Alpha", dt.datetime(2020, 1, 1, 12, 0), True),
        (2, None, dt.datetime(2020, 2, 1), None),
        (3, "Beta", None, False),
    ]
    assert sheets["Other"].count() == 0


def test_workbook_rich_text_keeps_runs_and_drops_phonetics(spark):
    folder = tempfile.mkdtemp(prefix="books-rich-")
    path = f"{folder}/r.xlsx"
    write_test_workbook(path, {"S": '<row r="1"><c r="A1" t="s"><v>0</v></c></row>'
                                    '<row r="2"><c r="A2" t="s"><v>1</v></c></row>'}, ["label"])
    # Replace the shared strings with a made-up rich-text item and phonetic guide.
    with zipfile.ZipFile(path) as z:
        members = {n: z.read(n) for n in z.namelist()}
    members["xl/sharedStrings.xml"] = (
        f'<sst {NS}><si><t>label</t></si><si><r><t>Bold</t></r><r><t xml:space="preserve"> part</t></r>'
        "<rPh><t>guide</t></rPh></si></sst>"
    ).encode()
    with zipfile.ZipFile(path, "w") as z:
        for n, data in members.items():
            z.writestr(n, data)
    rows = workbook.read_workbooks(spark, folder)["S"].collect()
    assert [r["label"] for r in rows] == ["Bold part"]
