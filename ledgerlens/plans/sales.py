"""The sales pipeline: from workbook sheets to the analysis table.

Stages, each a lazy DataFrame:

1. ``state_table``: the headerless state sheet with its first row promoted
   to column labels.
2. ``joined_lines``: every order line left-joined to its customer, product,
   delivery place and state region (28 columns). A key that is null or finds
   no row keeps nulls; a key listed twice repeats the line.
3. ``sales_fact``: the joined lines further joined to the budget sheet by
   product name and cut to 19 named columns; the budget is kept only on lines
   of the budget year.
4. ``analysis_lines``: the sales table without the incomplete year, with
   line profit and profit margin (21 columns). Every sales report reads it.

Spark broadcasts a lookup table whose files are small and shuffles the others;
adaptive execution splits the partitions of hot keys. Filters on ``order_date`` compare the raw column with timestamps, so they reach the
Parquet scan of the order lines through the left joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.scalar import in_year, not_in_year, ratio
from ledgerlens.operators.cleaning import promote_header
from ledgerlens.operators.relational import lookup
from ledgerlens.sources.tables import SalesTables

BUDGET_YEAR = 2017
INCOMPLETE_YEAR = 2018

JOINED_COLUMNS = [
    ("order_number", "string"), ("order_date", "timestamp_ntz"), ("customer_name_index", "bigint"),
    ("channel", "string"), ("warehouse_code", "string"), ("delivery_region_index", "bigint"),
    ("product_description_index", "bigint"), ("order_quantity", "bigint"), ("unit_price", "double"),
    ("line_total", "double"), ("total_unit_cost", "double"), ("loaded_at", "timestamp_ntz"),
    ("customer_index", "bigint"), ("customer_names", "string"), ("product_index", "bigint"),
    ("product_name", "string"), ("id", "bigint"), ("name", "string"), ("county", "string"),
    ("state_code", "string"), ("state", "string"), ("type", "string"), ("latitude", "double"),
    ("longitude", "double"), ("water_area", "bigint"), ("sheet_state_code", "string"),
    ("sheet_state", "string"), ("region", "string"),
]

FACT_COLUMNS = [
    ("order_number", "string"), ("order_date", "timestamp_ntz"), ("channel", "string"),
    ("warehouse_code", "string"), ("order_quantity", "bigint"), ("unit_price", "double"),
    ("revenue", "double"), ("cost", "double"), ("customer_name", "string"),
    ("product_name", "string"), ("name", "string"), ("county", "string"),
    ("state_code", "string"), ("state", "string"), ("type", "string"), ("region", "string"),
    ("lat", "double"), ("long", "double"), ("budget", "double"),
]

ANALYSIS_COLUMNS = FACT_COLUMNS + [("profit", "double"), ("profit_margin", "double")]


def ddl(columns: list[tuple[str, str]]) -> str:
    """A DDL schema string for (name, type) pairs."""
    return ", ".join(f"`{n}` {t}" for n, t in columns)


def state_table(state_sheet: DataFrame) -> DataFrame:
    """The state sheet with its first row promoted to labels (row_no kept)."""
    return promote_header(state_sheet, "row_no")


def state_lookup(state_sheet: DataFrame) -> DataFrame:
    """The state sheet's data rows as (sheet_state_code, sheet_state, region).

    Columns are taken by position (code, state, region after row_no), and the
    header row (smallest row_no) is dropped inside the plan by a scalar
    subquery, so building the lookup runs no job of its own.
    """
    order_col, code, state, region = state_sheet.columns[:4]
    first = state_sheet.select(F.min(order_col)).scalar()
    return state_sheet.filter(F.col(order_col) != first).select(
        F.col(code).alias("sheet_state_code"),
        F.col(state).alias("sheet_state"),
        F.col(region).alias("region"),
    )


def dimensions(tables: SalesTables) -> dict[str, DataFrame]:
    """The five lookup tables, each cut to the columns the sales table uses."""
    budget_name, budget_value = tables.product_budgets.columns[:2]
    return {
        "customers": tables.customers.select("customer_index", "customer_names"),
        "products": tables.products.select("product_index", "product_name"),
        "places": tables.delivery_regions.select(
            "id", "name", "county", "state_code", "state", "type", "latitude", "longitude", "water_area"
        ),
        "sheet": state_lookup(tables.state_sheet),
        "budgets": tables.product_budgets.select(
            F.col(budget_name).alias("budget_product_name"), F.col(budget_value).alias("budget_value")
        ),
    }


def _joined(tables: SalesTables, dims: dict[str, DataFrame]) -> DataFrame:
    lines = tables.order_lines.select(*[n for n, _ in JOINED_COLUMNS[:12]])
    out = lookup(lines, dims["customers"], "customer_name_index", "customer_index")
    out = lookup(out, dims["products"], "product_description_index", "product_index")
    out = lookup(out, dims["places"], "delivery_region_index", "id")
    return lookup(out, dims["sheet"], "state_code", "sheet_state_code")


def joined_lines(tables: SalesTables) -> DataFrame:
    """Order lines with customer, product, delivery place and state region."""
    return _joined(tables, dimensions(tables)).select(*[n for n, _ in JOINED_COLUMNS])


def fact_columns(budget_year: int = BUDGET_YEAR) -> list[Column]:
    """The sales table's 19 columns, from lines joined to their lookups and budgets."""
    return [
        *map(F.col, ("order_number", "order_date", "channel", "warehouse_code", "order_quantity", "unit_price")),
        F.col("line_total").alias("revenue"),
        F.col("total_unit_cost").alias("cost"),
        F.col("customer_names").alias("customer_name"),
        *map(F.col, ("product_name", "name", "county", "state_code", "state", "type", "region")),
        F.col("latitude").alias("lat"),
        F.col("longitude").alias("long"),
        F.when(in_year("order_date", budget_year), F.col("budget_value")).alias("budget"),
    ]


def sales_fact(tables: SalesTables, budget_year: int = BUDGET_YEAR) -> DataFrame:
    """The cleaned 19-column sales table, all years, duplicate lines kept."""
    dims = dimensions(tables)
    with_budget = lookup(_joined(tables, dims), dims["budgets"], "product_name", "budget_product_name")
    return with_budget.select(*fact_columns(budget_year))


def with_profit(df: DataFrame, cost_basis: str = "as_given") -> DataFrame:
    """Add line ``profit`` and ``profit_margin`` (percent of revenue).

    ``cost_basis="as_given"`` subtracts the cost column as it stands;
    ``"per_unit"`` multiplies it by the order quantity first. The margin is
    null when revenue is null or 0.
    """
    if cost_basis == "as_given":
        cost = F.col("cost")
    elif cost_basis == "per_unit":
        cost = F.col("cost") * F.col("order_quantity")
    else:
        raise ValueError(f"cost_basis must be 'as_given' or 'per_unit', not {cost_basis!r}")
    profit = F.col("revenue") - cost
    return df.withColumn("profit", profit).withColumn(
        "profit_margin", ratio("profit", "revenue") * F.lit(100.0)
    )


def analysis_lines(fact: DataFrame, exclude_year: int = INCOMPLETE_YEAR,
                   cost_basis: str = "as_given") -> DataFrame:
    """The sales table without the incomplete year (null dates kept), with profit."""
    return with_profit(fact.filter(not_in_year("order_date", exclude_year)), cost_basis)


def budget_year_lines(fact: DataFrame, year: int = BUDGET_YEAR) -> DataFrame:
    """Lines of the budget year; null dates are left out."""
    return fact.filter(in_year("order_date", year))


def analysis_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The analysis lines built from the six tables in a folder."""
    from ledgerlens.sources.tables import load_sales_tables

    return analysis_lines(sales_fact(load_sales_tables(spark, folder)))


def fact_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The sales table built from the six tables in a folder."""
    from ledgerlens.sources.tables import load_sales_tables

    return sales_fact(load_sales_tables(spark, folder))


# SQL statements (DuckDB) of the pipeline stages, over views named after the
# six tables. Report SQL in ``sales_reports`` starts from ANALYSIS_LINES_CTE.

STATE_TABLE_SQL = """
SELECT row_no, column_1 AS state_code, column_2 AS state, column_3 AS region
FROM state_sheet
WHERE row_no <> (SELECT min(row_no) FROM state_sheet)
"""

JOINED_LINES_CTE = f"""
WITH state_table AS ({STATE_TABLE_SQL}),
joined_lines AS (
  SELECT o.order_number, o.order_date, o.customer_name_index, o.channel, o.warehouse_code,
         o.delivery_region_index, o.product_description_index, o.order_quantity, o.unit_price,
         o.line_total, o.total_unit_cost, o.loaded_at,
         c.customer_index, c.customer_names, p.product_index, p.product_name,
         d.id, d.name, d.county, d.state_code, d.state, d.type, d.latitude, d.longitude,
         d.water_area, s.state_code AS sheet_state_code, s.state AS sheet_state, s.region
  FROM order_lines o
  LEFT JOIN customers c ON o.customer_name_index = c.customer_index
  LEFT JOIN products p ON o.product_description_index = p.product_index
  LEFT JOIN delivery_regions d ON o.delivery_region_index = d.id
  LEFT JOIN state_table s ON d.state_code = s.state_code
)"""

JOINED_LINES_SQL = JOINED_LINES_CTE + "\nSELECT * FROM joined_lines"

SALES_FACT_CTE = JOINED_LINES_CTE + """,
sales_fact AS (
  SELECT j.order_number, j.order_date, j.channel, j.warehouse_code, j.order_quantity,
         j.unit_price, j.line_total AS revenue, j.total_unit_cost AS cost,
         j.customer_names AS customer_name, j.product_name, j.name, j.county, j.state_code,
         j.state, j.type, j.region, j.latitude AS lat, j.longitude AS long,
         CASE WHEN j.order_date >= TIMESTAMP '2017-01-01' AND j.order_date < TIMESTAMP '2018-01-01'
              THEN b.budget_2017 END AS budget
  FROM joined_lines j
  LEFT JOIN product_budgets b ON j.product_name = b.product_name
)"""

SALES_FACT_SQL = SALES_FACT_CTE + "\nSELECT * FROM sales_fact"

ANALYSIS_LINES_CTE = SALES_FACT_CTE + """,
analysis_lines AS (
  SELECT *, revenue - cost AS profit,
         (revenue - cost) / nullif(revenue, 0) * 100 AS profit_margin
  FROM sales_fact
  WHERE order_date IS NULL OR order_date < TIMESTAMP '2018-01-01'
     OR order_date >= TIMESTAMP '2019-01-01'
)"""

ANALYSIS_LINES_SQL = ANALYSIS_LINES_CTE + "\nSELECT * FROM analysis_lines"
