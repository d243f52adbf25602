"""Jobs that start from raw files: CSV tables, branch workbooks and catalog exports.

All files here are made up for the tests.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import zipfile

from ledgerlens.plans import branch_workbooks
from ledgerlens.sources import workbook
from test_sources import write_test_workbook


def row_xml(no: int, cells: list) -> str:
    """A sheet row of inline texts and numbers; None leaves the cell out."""
    xml = []
    for i, value in enumerate(cells):
        ref = f"{chr(65 + i)}{no}"
        if isinstance(value, str):
            xml.append(f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{value}</t></is></c>')
        elif value is not None:
            xml.append(f'<c r="{ref}"><v>{value}</v></c>')
    return f'<row r="{no}">{"".join(xml)}</row>'


def sheet_xml(rows: list[list]) -> str:
    return "".join(row_xml(no, cells) for no, cells in enumerate(rows, start=1))


def branch(path: str, customer: str) -> bytes:
    """A workbook with shuffled columns, labels in capitals and a sheet to ignore."""
    orders = [
        ["ORDERDATE", "OrderNumber", "Customer Name Index", "Product Description Index", "Delivery Region Index", "Line Total", "Order Quantity", "Unit Price", "Total Unit Cost", "Channel", "Warehouse Code"],
        ["2017-05-01", "SO-1", 1, 1, 7, 20, 2, 10, 4, "Export", "W1"],
        [42370, "SO-2", 9, 1, None, None, 3, 1.5, 1, " Export", "W1"],
    ]
    sheets = {
        "Notes": [["ignore me"]],
        "Sales Orders": orders,
        "Customers": [["Customer Names", "Customer Index"], [customer, 1]],
        "Products": [["Index", "Product Name"], [1, "Lamp"]],
        "Regions": [["id", "name", "county", "state_code", "state", "type", "latitude", "longitude", "water_area"], [7, "Town", "C", "AA", "Aland", "City", 1.5, 2.5, 0]],
        "State Regions": [["Column1", "Column2", "Column3"], ["State Code", "State", "Region"], ["AA", "Aland", "North"]],
        "2017 Budgets": [["Product Name", "2017 Budgets"], ["Lamp", 100], ["Lamp", 200]],
    }
    write_test_workbook(path, {name: sheet_xml(rows) for name, rows in sheets.items()}, [])
    with open(path, "rb") as f:
        return f.read()


def damaged(content: bytes, member: str) -> bytes:
    """The workbook with the last byte of a member's data changed."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        info = z.getinfo(member)
    at = info.header_offset + 30 + len(member) + info.compress_size - 1
    return content[:at] + bytes([content[at] ^ 255]) + content[at + 1 :]


def test_workbooks_damaged_in_one_sheet_give_no_rows(spark, tmp_path):
    good = branch(str(tmp_path / "a.xlsx"), "Ann")
    files = spark.createDataFrame([("a", good), ("b", damaged(good, "xl/worksheets/s3.xml"))], "path string, content binary")
    sheets, unreadable = branch_workbooks.read_sheets(files, str(tmp_path / "rows"))
    assert [r["source_path"] for r in unreadable.collect()] == ["b"]
    assert {r["source_path"] for table in sheets.values() for r in table.select("source_path").collect()} == {"a"}


def test_only_the_wanted_sheets_are_decoded(tmp_path):
    good = branch(str(tmp_path / "a.xlsx"), "Ann")
    rows = list(workbook.workbook_rows("a", damaged(good, "xl/worksheets/s3.xml"), ["Customers", "Products of another kind"]))
    assert [row[1:3] for row in rows] == [("Customers", 1), ("Customers", 2)]


def test_rows_and_cells_without_numbers_are_counted(tmp_path):
    body = "<row><c><v>1</v></c><c><v>2</v></c></row><row r='4'><c r='B4'><v>3</v></c><c><v>4</v></c></row><row><c><v>5</v></c></row>"
    write_test_workbook(str(tmp_path / "a.xlsx"), {"S": body}, [])
    rows = workbook.workbook_rows("a", (tmp_path / "a.xlsx").read_bytes())
    assert [row[2:] for row in rows] == [(1, ["1", "2"]), (4, [None, "3", "4"]), (5, ["5"])]


def test_branch_workbooks_use_their_own_lookups(spark, tmp_path):
    first, second = branch(str(tmp_path / "a.xlsx"), "Ann"), branch(str(tmp_path / "b.xlsx"), "Bob")
    files = spark.createDataFrame([("a", first), ("b", second), ("cut", first[: len(first) // 2]), ("none", None)], "path string, content binary")
    sheets, unreadable = branch_workbooks.read_sheets(files, str(tmp_path / "rows"))
    assert sorted(r["source_path"] for r in unreadable.collect()) == ["cut", "none"]
    rows = branch_workbooks.consolidated(sheets).collect()
    # The budget is listed twice, so each line occurs twice.
    assert len(rows) == 8
    got = {(r["source_path"], r["order_number"], r["budget"]): r for r in rows}
    assert got["a", "SO-1", 100.0]["customer_name"] == "Ann" and got["b", "SO-1", 200.0]["customer_name"] == "Bob"
    assert got["a", "SO-1", 100.0]["order_date"] == dt.datetime(2017, 5, 1) and got["a", "SO-1", 100.0]["region"] == "North"
    old = got["b", "SO-2", None]
    assert old["order_date"] == dt.datetime(2016, 1, 1) and old["channel"] == " Export"
    assert old["revenue"] is None and old["customer_name"] is None and old["name"] is None


def test_every_branch_line_is_kept(spark, small_dir):
    report = {r["sheet"]: r for r in branch_workbooks.load_job(spark, small_dir).collect()}
    assert branch_workbooks.consolidate_job(spark, small_dir).count() >= report["Sales Orders"]["n_rows"] > 0
