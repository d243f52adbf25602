"""Runnable sales jobs: each takes a session and the folder of source tables.

Jobs that export write into a fresh folder under the session's shared folder
(``spark.checkpoint.dir``) and return the table read back from what they
wrote, so the caller's action reads the stored rows instead of re-running the
joins.
"""

from __future__ import annotations

from contextlib import AbstractContextManager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import profiling
from ledgerlens.plans import sales, sales_reports as reports
from ledgerlens.session import new_run_dir, session_setting, spread
from ledgerlens.sources.csv_io import read_csv, write_csv
from ledgerlens.sources.tables import load_sales_tables


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return sales.analysis_from_folder(spark, folder)


def _fact(spark: SparkSession, folder: str) -> DataFrame:
    return sales.fact_from_folder(spark, folder)


def _spread_tables(spark: SparkSession, folder: str):
    """Source tables with the order lines spread over every task slot.

    Exports format and write every row, so they use all cores even when the
    order lines arrive in fewer files or row groups than there are slots.
    """
    tables = load_sales_tables(spark, folder)
    d = tables.as_dict()
    d["order_lines"] = spread(tables.order_lines)
    return type(tables)(**d)


# Largest lookup table, in bytes of its files, that exports send to every executor.
EXPORT_LOOKUP_BYTES = 32 << 20


def _whole_lookups(spark: SparkSession) -> AbstractContextManager[None]:
    """Exports join lookup tables of up to ``EXPORT_LOOKUP_BYTES`` without shuffling the order lines.

    From 10 MB on Spark would shuffle every line, with all its columns, once
    per lookup table. A limit that the user has set is kept.
    """
    return session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", str(EXPORT_LOOKUP_BYTES), keep_set=True)


YEAR_PARTITION = "order_year"
# Years whose files a task keeps open at once, and the bytes that each of them gathers before it writes a row group.
OPEN_YEARS, YEAR_ROW_GROUP = 10, 32 << 20


def write_by_year(df: DataFrame, date: str, path: str) -> None:
    """Store a table as Parquet, partitioned by the year of a date column.

    Spark would sort all lines by year first, which spills whole tables to
    disk. As there are few years, each task keeps one file open per year
    instead; only lines met after ``OPEN_YEARS`` different years are sorted.
    """
    by_year = df.withColumn(YEAR_PARTITION, F.year(date)).write.partitionBy(YEAR_PARTITION)
    with session_setting(df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", str(OPEN_YEARS)):
        by_year.option("parquet.block.size", str(YEAR_ROW_GROUP)).parquet(path)


def write_table_and_csv(df: DataFrame, run_dir: str, by_year: str | None = None) -> DataFrame:
    """Store a table as Parquet, export it as CSV, and return the stored table.

    With ``by_year`` (a date column) the Parquet table is partitioned by that
    column's year, so readers of some years skip the other years' files (see
    :func:`read_stored`); the returned table has the original columns.
    """
    spark = df.sparkSession
    if by_year:
        write_by_year(df, by_year, f"{run_dir}/table")
    else:
        df.write.parquet(f"{run_dir}/table")
    stored = read_stored(spark, f"{run_dir}/table")
    write_csv(stored, f"{run_dir}/csv")
    return stored


def read_stored(spark: SparkSession, path: str, years: list[int] | None = None) -> DataFrame:
    """A stored table; for a year-partitioned one, only the given years' files.

    Lines without a date live in their own partition and are read only when
    ``years`` is not given.
    """
    df = spark.read.parquet(path)
    if YEAR_PARTITION not in df.columns:
        return df
    if years is not None:
        df = df.filter(F.col(YEAR_PARTITION).isin(years))
    return df.drop(YEAR_PARTITION)


def state_header_fix(spark: SparkSession, folder: str) -> DataFrame:
    """The state sheet with its first row promoted to column labels."""
    return sales.state_table(load_sales_tables(spark, folder, infer=True).state_sheet)


def joined_export(spark: SparkSession, folder: str) -> DataFrame:
    """Join order lines to all four lookups and export the wide table as CSV."""
    joined = sales.joined_lines(_spread_tables(spark, folder))
    out = new_run_dir(spark, "joined_lines")
    with _whole_lookups(spark):
        write_csv(joined, out)
    return read_csv(spark, out, sales.ddl(sales.JOINED_COLUMNS))


def fact_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build, store and export the 19-column sales table."""
    fact = sales.sales_fact(_spread_tables(spark, folder))
    with _whole_lookups(spark):
        return write_table_and_csv(fact, new_run_dir(spark, "sales_fact"), by_year="order_date")


def analysis_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build, store and export the 21-column analysis table."""
    lines = sales.analysis_lines(sales.sales_fact(_spread_tables(spark, folder)))
    with _whole_lookups(spark):
        return write_table_and_csv(lines, new_run_dir(spark, "analysis_table"), by_year="order_date")


def budget_year_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Null counts per column over the sales table's budget-year lines."""
    lines = sales.budget_year_lines(_fact(spark, folder))
    counts = profiling.null_counts(lines, with_rows=True)
    return counts.select(F.col("position").cast("int"), "column_name", "n_rows", "n_null")


def table_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and columns of each workbook sheet as loaded."""
    shp = profiling.shape(load_sales_tables(spark, folder, infer=True).as_dict())
    return shp.select("table_name", F.col("n_rows").cast("bigint"), F.col("n_cols").cast("int"))


def column_info(spark: SparkSession, folder: str) -> DataFrame:
    """Position, name, type and non-null count of each analysis column."""
    i = profiling.info(_lines(spark, folder))
    return i.select(F.col("position").cast("int"), "column_name", "data_type", "non_null")


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Null counts per column of the budget sheet and of the sales table."""
    tables = load_sales_tables(spark, folder, infer=True)
    parts = [
        profiling.null_counts(tables.product_budgets).select(F.lit("product_budgets").alias("table_name"), "column_name", "n_null"),
        profiling.null_counts(sales.sales_fact(tables)).select(F.lit("sales_fact").alias("table_name"), "column_name", "n_null"),
    ]
    return reduce(DataFrame.unionByName, parts)


def _report_job(report):
    """A job running one report over the analysis lines built from a folder."""

    def run(spark: SparkSession, folder: str) -> DataFrame:
        return report(_lines(spark, folder))

    run.__name__ = report.__name__
    run.__qualname__ = report.__name__
    run.__doc__ = report.__doc__
    return run


monthly_revenue = _report_job(reports.monthly_revenue)
seasonality = _report_job(reports.seasonality)
top_products = _report_job(reports.top_products)
channel_mix = _report_job(reports.channel_mix)
order_aov = _report_job(reports.order_aov)
aov_histogram = _report_job(reports.aov_histogram)
aov_density = _report_job(reports.aov_density)
aov_stats = _report_job(reports.aov_stats)
mean_aov = _report_job(reports.mean_aov)
top_states_revenue = _report_job(reports.top_states_revenue)
top_states_orders = _report_job(reports.top_states_orders)
bottom_states_revenue = _report_job(reports.bottom_states_revenue)
bottom_states_orders = _report_job(reports.bottom_states_orders)
state_orders_approx = _report_job(reports.state_orders_approx)
channel_margin = _report_job(reports.channel_margin)
warehouse_channel_mix = _report_job(reports.warehouse_channel_mix)
region_revenue = _report_job(reports.region_revenue)
top_products_profit = _report_job(reports.top_products_profit)
customer_revenue_margin = _report_job(reports.customer_revenue_margin)
correlations = _report_job(reports.correlations)
budget_vs_actual = _report_job(reports.budget_vs_actual)
order_outliers = _report_job(reports.order_outliers)
concentration = _report_job(reports.concentration)
product_warehouse = _report_job(reports.product_warehouse)
geo_customers = _report_job(reports.geo_customers)
aov_quantiles_approx = _report_job(reports.aov_quantiles_approx)
yearly_revenue_growth = _report_job(reports.yearly_revenue_growth)
years_present = _report_job(reports.years_present)
fact_preview = _report_job(reports.fact_preview)
revenue_driver_regression = _report_job(reports.revenue_driver_regression)
monthly_channel_revenue = _report_job(reports.monthly_channel_revenue)
channel_seasonality = _report_job(reports.channel_seasonality)
customer_order_frequency = _report_job(reports.customer_order_frequency)
customer_segments = _report_job(reports.customer_segments)
product_lifecycle = _report_job(reports.product_lifecycle)


# SQL statements (DuckDB) of what the jobs above return, over views named after the six
# source tables.

STATE_HEADER_FIX_SQL = sales.STATE_TABLE_SQL

JOINED_EXPORT_SQL = sales.JOINED_LINES_SQL

FACT_BUILD_SQL = sales.SALES_FACT_SQL

ANALYSIS_TABLE_SQL = sales.ANALYSIS_LINES_SQL


def _null_count_sql(source: str, columns: list[str], with_rows: bool) -> str:
    rows = ", count(*) AS n_rows" if with_rows else ""
    parts = [
        f"SELECT CAST({i + 1} AS INTEGER) AS position, '{c}' AS column_name{rows}, "
        f"count(*) FILTER (WHERE {c} IS NULL) AS n_null FROM {source}"
        for i, c in enumerate(columns)
    ]
    return "\nUNION ALL\n".join(parts)


BUDGET_YEAR_PROFILE_SQL = sales.SALES_FACT_CTE + """,
budget_year AS (SELECT * FROM sales_fact
                WHERE order_date >= TIMESTAMP '2017-01-01' AND order_date < TIMESTAMP '2018-01-01')
""" + _null_count_sql("budget_year", [c for c, _ in sales.FACT_COLUMNS], True)

TABLE_SHAPES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS n_rows, "
    f"CAST((SELECT count(*) FROM (DESCRIBE {t})) AS INTEGER) AS n_cols FROM {t}"
    for t in ["order_lines", "customers", "products", "delivery_regions", "state_sheet", "product_budgets"]
)

COLUMN_INFO_SQL = sales.ANALYSIS_LINES_CTE + "\n" + "\nUNION ALL\n".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS position, '{c}' AS column_name, '{t}' AS data_type, "
    f"count({c}) AS non_null FROM analysis_lines"
    for i, (c, t) in enumerate(sales.ANALYSIS_COLUMNS)
)

NULL_COUNTS_SQL = sales.SALES_FACT_CTE + "\n" + "\nUNION ALL\n".join(
    [
        f"SELECT 'product_budgets' AS table_name, '{c}' AS column_name, "
        f"count(*) FILTER (WHERE {c} IS NULL) AS n_null FROM product_budgets"
        for c in ["product_name", "budget_2017"]
    ]
    + [
        f"SELECT 'sales_fact' AS table_name, '{c}' AS column_name, "
        f"count(*) FILTER (WHERE {c} IS NULL) AS n_null FROM sales_fact"
        for c, _ in sales.FACT_COLUMNS
    ]
)
