"""Sales workbooks of branch offices, brought together into one sales table.

Each workbook holds its own order lines and lookup sheets, and its indexes mean
nothing outside it. Sheets are found by name and their columns by label, in any
case and order. Workbooks that can't be opened are reported, the others go on.
"""

from __future__ import annotations

import sys
import zipfile
import zlib
from collections.abc import Iterator
from functools import reduce
from xml.etree.ElementTree import ParseError

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import udtf

from ledgerlens.plans.sales import fact_columns
from ledgerlens.session import new_run_dir
from ledgerlens.sources.tables import read_table
from ledgerlens.sources.workbook import typed_sheet, workbook_rows

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Per sheet: its columns as (label, name, type).
SHEETS = {
    "Sales Orders": [
        ("OrderNumber", "order_number", "string"), ("OrderDate", "order_date", "timestamp_ntz"),
        ("Customer Name Index", "customer_name_index", "bigint"), ("Channel", "channel", "string"),
        ("Warehouse Code", "warehouse_code", "string"), ("Delivery Region Index", "delivery_region_index", "bigint"),
        ("Product Description Index", "product_description_index", "bigint"),
        ("Order Quantity", "order_quantity", "bigint"), ("Unit Price", "unit_price", "double"),
        ("Line Total", "line_total", "double"), ("Total Unit Cost", "total_unit_cost", "double"),
    ],
    "Customers": [("Customer Index", "customer_index", "bigint"), ("Customer Names", "customer_names", "string")],
    "Products": [("Index", "product_index", "bigint"), ("Product Name", "product_name", "string")],
    "Regions": [
        ("id", "id", "bigint"), ("name", "name", "string"), ("county", "county", "string"),
        ("state_code", "state_code", "string"), ("state", "state", "string"), ("type", "type", "string"),
        ("latitude", "latitude", "double"), ("longitude", "longitude", "double"), ("water_area", "water_area", "bigint"),
    ],
    "State Regions": [("State Code", "sheet_state_code", "string"), ("State", "sheet_state", "string"), ("Region", "region", "string")],
    "2017 Budgets": [("Product Name", "budget_product_name", "string"), ("2017 Budgets", "budget_value", "double")],
}

# The row that holds a sheet's labels, where it isn't the first.
LABEL_ROW = {"State Regions": 2}

# What decoding a damaged, encrypted or foreign workbook raises.
DAMAGE = (zipfile.BadZipFile, zlib.error, ParseError, EOFError, LookupError, ValueError, AttributeError, RuntimeError)

ROWS_DDL = "source_path string, row_no bigint, cells array<string>, problem string, sheet string"


def labelled_rows(path: str, content: bytes, sheet: str) -> Iterator[tuple]:
    """Rows of one sheet of a workbook, their cells in the order of ``SHEETS``.

    If the sheet can't be read to its end, the last row holds the problem.
    """
    places: list[int | None] = []
    try:
        for _, _, row_no, cells in workbook_rows(path, content, [sheet]):
            if row_no == LABEL_ROW.get(sheet, 1):
                labels = [(label or "").lower() for label in cells]
                places = [labels.index(label.lower()) if label.lower() in labels else None for label, _, _ in SHEETS[sheet]]
            elif places:
                yield path, row_no, [cells[i] if i is not None and i < len(cells) else None for i in places], None, sheet
    except DAMAGE as error:
        yield path, None, None, f"{type(error).__name__}: {error}", "unreadable"


@udtf(returnType=ROWS_DDL)
class WorkbookSheet:
    """One sheet of a workbook (path, content, sheet) in, its rows out."""

    def eval(self, row):
        yield from labelled_rows(row["path"], bytes(row["content"] or b""), row["sheet"])


def read_sheets(workbooks: DataFrame, out: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """The typed table of each sheet over all workbooks, and the workbooks that can't be opened.

    ``workbooks`` has the columns ``path`` and ``content``. Their sheets are
    decoded in parallel, each row as it is read, and stored in ``out``. A workbook
    that is damaged anywhere gives no rows at all. Each table has ``source_path``
    besides its sheet's columns.
    """
    # The files are compressed, so passing one on for each sheet moves about as much as its rows would.
    sheets = workbooks.select("path", "content", F.explode(F.lit(list(SHEETS))).alias("sheet")).repartition("path", "sheet")
    WorkbookSheet(sheets.asTable()).write.partitionBy("sheet").parquet(out)
    stored = workbooks.sparkSession.read.schema(ROWS_DDL).parquet(out)
    unreadable = stored.where("sheet = 'unreadable'").groupBy("source_path").agg(F.min("problem").alias("problem"))
    rows = stored.join(unreadable, "source_path", "left_anti")
    tables = {}
    for sheet, columns in SHEETS.items():
        cells = [F.get("cells", i).alias(label) for i, (label, _, _) in enumerate(columns)]
        table = rows.where(F.col("sheet") == sheet).select("source_path", *cells)
        tables[sheet] = typed_sheet(table, [("source_path", "source_path", "string"), *columns])
    return tables, unreadable


def consolidated(sheets: dict[str, DataFrame]) -> DataFrame:
    """The sales table of all workbooks: ``source_path`` and the 19 columns of the company's sales table.

    Every line is looked up in the sheets of its own workbook. A key that is
    null or finds no row leaves nulls; one listed twice repeats the line.
    """
    joined = sheets["Sales Orders"]
    for sheet, key, index in (
        ("Customers", "customer_name_index", "customer_index"),
        ("Products", "product_description_index", "product_index"),
        ("Regions", "delivery_region_index", "id"),
        ("State Regions", "state_code", "sheet_state_code"),
        ("2017 Budgets", "product_name", "budget_product_name"),
    ):
        found = sheets[sheet].withColumnRenamed("source_path", "found_in")
        joined = joined.join(found, (F.col("source_path") == F.col("found_in")) & (F.col(key) == F.col(index)), "left").drop("found_in")
    return joined.select("source_path", *fact_columns())


def consolidate_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store the sales table of all branch workbooks and return it.

    The workbooks that can't be opened are stored next to it, under ``unreadable``.
    """
    out = new_run_dir(spark, "branch_workbooks")
    sheets, unreadable = read_sheets(read_table(spark, folder, "sales_workbooks"), f"{out}/rows")
    unreadable.write.parquet(f"{out}/unreadable")
    consolidated(sheets).write.parquet(f"{out}/sales")
    return spark.read.parquet(f"{out}/sales")


def load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store one table per sheet of all branch workbooks; return each one's workbooks, rows and columns."""
    out = new_run_dir(spark, "workbook_sheets")
    sheets, _ = read_sheets(read_table(spark, folder, "sales_workbooks"), f"{out}/rows")
    counts = []
    for sheet, table in sheets.items():
        path = f"{out}/{sheet.lower().replace(' ', '_')}"
        table.write.parquet(path)
        stored = spark.read.schema(table.schema).parquet(path)
        counts.append(stored.agg(
            F.lit(sheet).alias("sheet"), F.count_distinct("source_path").alias("n_workbooks"),
            F.count(F.lit(1)).alias("n_rows"), F.lit(len(table.columns) - 1).alias("n_columns"),
        ))
    return reduce(DataFrame.unionAll, counts)
