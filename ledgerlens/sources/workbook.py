"""Spreadsheet workbooks (XLSX) as Spark tables, one table per sheet name.

A folder of workbooks is scanned with Spark's ``binaryFile`` source; each
workbook is decoded on an executor by a Python table function using only the
standard library (``zipfile`` and streaming ``iterparse`` of the sheet XML),
so a workbook is the unit of parallelism and memory is bounded by the largest
workbook. XLSX is a zip archive and cannot be split, so the job scales with
the number of files.

The decoder emits long rows (file, sheet, row number, cell texts). Sheets of
the same name in different workbooks form one table; each workbook's first
row of a sheet is its header. Values stay text until :func:`typed_sheet`
casts them, so typing is native Spark work.

Cell values read: shared strings, inline strings, numbers, booleans and
formula results as stored; skipped cells are null. Dates stored as serial
numbers (days since 1899-12-30) are converted when a sheet is typed.
"""

from __future__ import annotations

import io
import re
import sys
import zipfile
from collections.abc import Collection
from xml.etree.ElementTree import iterparse

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import udtf

# Decoding runs in Python workers on executors; ship this module by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAIN_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"

CELL_DDL = "source_file string, sheet string, row_no bigint, cells array<string>"

# Columns added to every sheet table: the workbook a row came from and its
# row number in that sheet.
WORKBOOK_COL = "_workbook"
SHEET_ROW_COL = "_sheet_row"

_REF = re.compile(r"([A-Z]+)(\d+)")


def column_index(ref: str) -> int:
    """0-based column of a cell reference such as ``AB12``."""
    letters = _REF.match(ref).group(1)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _string_item(el) -> str:
    """Text of a string item: its own text or its rich-text runs, without
    phonetic guides."""
    parts = [t.text or "" for t in el.findall(MAIN_NS + "t")]
    parts += [t.text or "" for r in el.findall(MAIN_NS + "r") for t in r.findall(MAIN_NS + "t")]
    return "".join(parts)


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    out = []
    with z.open("xl/sharedStrings.xml") as f:
        for _, el in iterparse(f):
            if el.tag == MAIN_NS + "si":
                out.append(_string_item(el))
                el.clear()
    return out


def _sheet_paths(z: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, archive path) in workbook order."""
    rels = {}
    with z.open("xl/_rels/workbook.xml.rels") as f:
        for _, el in iterparse(f):
            if el.tag == PKG_REL_NS + "Relationship":
                target = el.get("Target")
                target = target.lstrip("/")
                rels[el.get("Id")] = target if target.startswith("xl/") else "xl/" + target
    out = []
    with z.open("xl/workbook.xml") as f:
        for _, el in iterparse(f):
            if el.tag == MAIN_NS + "sheet":
                out.append((el.get("name"), rels[el.get(REL_NS + "id")]))
    return out


def _cell_text(cell, strings: list[str]) -> str | None:
    kind = cell.get("t")
    if kind == "inlineStr":
        inline = cell.find(MAIN_NS + "is")
        return _string_item(inline) if inline is not None else None
    v = cell.find(MAIN_NS + "v")
    if v is None or v.text is None:
        return None
    if kind == "s":
        return strings[int(v.text)]
    if kind == "b":
        return "TRUE" if v.text == "1" else "FALSE"
    return v.text


def workbook_rows(path: str, content: bytes, sheets: Collection[str] | None = None):
    """Yield (file, sheet, row_no, cells) for every row of every sheet, or of the named ones.

    Rows are decoded one at a time and other sheets not at all.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        wanted = [(sheet, member) for sheet, member in _sheet_paths(z) if sheets is None or sheet in sheets]
        strings = _shared_strings(z) if wanted else []
        for sheet, member in wanted:
            with z.open(member) as f:
                number, rows = 0, None
                for event, el in iterparse(f, events=("start", "end")):
                    if event == "start":
                        rows = el if el.tag == MAIN_NS + "sheetData" else rows
                        continue
                    if el.tag != MAIN_NS + "row":
                        continue
                    values: dict[int, str | None] = {}
                    for cell in el.iter(MAIN_NS + "c"):
                        ref = cell.get("r")
                        idx = column_index(ref) if ref else max(values, default=-1) + 1
                        values[idx] = _cell_text(cell, strings)
                    number = int(el.get("r") or number + 1)
                    yield path, sheet, number, [values.get(i) for i in range(max(values, default=-1) + 1)]
                    rows.clear()


@udtf(returnType=CELL_DDL)
class WorkbookCells:
    """One workbook (path, content) in, one row per sheet row out."""

    def eval(self, row):
        yield from workbook_rows(row["path"], bytes(row["content"]))


def read_workbook_cells(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """Every row of every sheet of the workbooks in a folder (recursively)."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", "content")
    )
    return WorkbookCells(files.asTable())


def sheet_names(cells: DataFrame) -> list[str]:
    """Distinct sheet names of decoded workbook rows, sorted."""
    return [r["sheet"] for r in cells.select("sheet").distinct().orderBy("sheet").collect()]


def sheet_table(cells: DataFrame, sheet: str) -> DataFrame:
    """One sheet of all workbooks as text columns named after its header row.

    Each workbook's first row of the sheet is its header; the workbooks must
    agree on it. Only the distinct headers (one per layout) reach the Spark
    driver.
    """
    rows = cells.filter(F.col("sheet") == sheet)
    first = rows.groupBy("source_file").agg(F.min("row_no").alias("header_row"))
    marked = rows.join(first, "source_file")
    headers = marked.filter(F.col("row_no") == F.col("header_row")).select("cells").distinct().collect()
    if len(headers) != 1:
        raise ValueError(f"sheet {sheet!r} has {len(headers)} different headers across workbooks")
    labels = [c if c is not None else f"column_{i + 1}" for i, c in enumerate(headers[0]["cells"])]
    body = marked.filter(F.col("row_no") > F.col("header_row"))
    return body.select(
        F.col("source_file").alias(WORKBOOK_COL),
        F.col("row_no").alias(SHEET_ROW_COL),
        *[F.get(F.col("cells"), i).alias(label) for i, label in enumerate(labels)],
    )


def read_workbooks(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """All sheets of all workbooks in a folder: {sheet name: text table}.

    The workbooks are decoded once; the decoded rows are stored in the shared
    checkpoint folder and every sheet table reads them from there.
    """
    from ledgerlens.session import materialize

    cells = materialize(read_workbook_cells(spark, folder))
    return {name: sheet_table(cells, name) for name in sheet_names(cells)}


EXCEL_EPOCH = "1899-12-30 00:00:00"


def _as_timestamp(text: F.Column) -> F.Column:
    serial = text.try_cast("double")
    from_serial = F.timestamp_add(
        "MICROSECOND",
        F.round(serial * F.lit(86_400_000_000.0)).cast("bigint"),
        F.lit(EXCEL_EPOCH).cast("timestamp_ntz"),
    )
    return F.when(serial.isNotNull(), from_serial).otherwise(F.try_to_timestamp(text).cast("timestamp_ntz"))


def _checked(text: F.Column, typed: F.Column, label: str, kind: str) -> F.Column:
    """The typed value; a text that has none stops the job instead of turning into a null."""
    problem = F.concat(F.lit(f"{label}: not a {kind}: "), text)
    return F.when(text.isNotNull() & typed.isNull(), F.raise_error(problem).cast(kind)).otherwise(typed)


def typed_sheet(table: DataFrame, columns: list[tuple[str, str, str]]) -> DataFrame:
    """Cast a text sheet to typed columns: (header label, output name, type).

    A cell that doesn't fit its type raises an error; an absent one is null.
    """
    out = []
    for label, name, kind in columns:
        c = F.col(f"`{label}`")
        if kind == "timestamp_ntz":
            out.append(_checked(c, _as_timestamp(c), label, kind).alias(name))
        elif kind == "string":
            out.append(c.alias(name))
        elif kind == "boolean":
            out.append(_checked(c, F.upper(c).try_cast("boolean"), label, kind).alias(name))
        else:
            out.append(_checked(c, c.try_cast(kind), label, kind).alias(name))
    return table.select(*out)
