"""Wholesale dashboard measures over the sales table, all years.

The wholesale view reads every row of the sales table (every year, the
partial last month included, duplicate lines and lookup fan-out counted) and
takes cost per unit: a line's profit is revenue - cost x quantity, null when
any of the three is null. Margins are ratios of sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.scalar import count_sum, money_sum, money_total, percent, steady_mean
from ledgerlens.operators.relational import ranked
from ledgerlens.plans import sales
from ledgerlens.plans.sales_reports import monthly_revenue
from ledgerlens.session import materialize


def with_unit_profit(fact: DataFrame) -> DataFrame:
    """Add ``line_profit`` = revenue - cost x order_quantity (cost per unit)."""
    return fact.withColumn("line_profit", F.col("revenue") - F.col("cost") * F.col("order_quantity"))


def revenue_by_month(fact: DataFrame) -> DataFrame:
    """Revenue per calendar month over all years of the sales table."""
    return monthly_revenue(fact)


def top_customers(fact: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the highest total profit, cost taken per unit."""
    g = (
        with_unit_profit(fact).filter(F.col("customer_name").isNotNull())
        .groupBy("customer_name").agg(money_sum("line_profit").alias("profit"))
    )
    return ranked(g, [("profit", True), ("customer_name", False)], k)


def product_margins(fact: DataFrame) -> DataFrame:
    """Per product: revenue, profit and margin_pct = profit / revenue x 100."""
    return (
        with_unit_profit(fact).filter(F.col("product_name").isNotNull())
        .groupBy("product_name")
        .agg(money_total("revenue").alias("rev"), money_total("line_profit").alias("prf"))
        .select(
            "product_name",
            F.col("rev").cast("double").alias("revenue"),
            F.col("prf").cast("double").alias("profit"),
        )
        .withColumn("margin_pct", percent("profit", "revenue"))
    )


def top_margin_products(fact: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the highest margin (total profit over total revenue)."""
    return ranked(product_margins(fact), [("margin_pct", True), ("product_name", False)], k)


def below_avg_margin(fact: DataFrame) -> DataFrame:
    """Products whose margin is strictly below the unweighted mean product margin.

    The per-product table is stored once, its mean computed in one pass and
    applied as a literal in a filter.
    """
    margins = materialize(product_margins(fact))
    avg = margins.agg(steady_mean("margin_pct").alias("a")).first()["a"]
    if avg is None:
        return margins.select("product_name", "margin_pct", F.lit(None).cast("double").alias("avg_margin_pct")).limit(0)
    return margins.filter(F.col("margin_pct") < F.lit(avg)).select(
        "product_name", "margin_pct", F.lit(avg).cast("double").alias("avg_margin_pct")
    )


def kpis(fact: DataFrame) -> DataFrame:
    """Total revenue, total profit (cost per unit) and quantity sold, one pass."""
    return with_unit_profit(fact).agg(
        money_sum("revenue").alias("total_revenue"),
        money_sum("line_profit").alias("total_profit"),
        count_sum("order_quantity").alias("quantity_sold"),
    )


def _fact(spark: SparkSession, folder: str) -> DataFrame:
    return sales.fact_from_folder(spark, folder)


def revenue_by_month_job(spark, folder):
    """Revenue per calendar month over all years of the sales table."""
    return revenue_by_month(_fact(spark, folder))


def top_customers_job(spark, folder):
    """The ten most profitable customers, cost taken per unit."""
    return top_customers(_fact(spark, folder))


def top_margin_products_job(spark, folder):
    """The ten products with the highest profit margin."""
    return top_margin_products(_fact(spark, folder))


def below_avg_margin_job(spark, folder):
    """Products whose margin is below the mean product margin."""
    return below_avg_margin(_fact(spark, folder))


def total_revenue_job(spark, folder):
    """Total revenue over every row of the sales table."""
    return kpis(_fact(spark, folder)).select("total_revenue")


def total_profit_job(spark, folder):
    """Total profit over every row of the sales table, cost per unit."""
    return kpis(_fact(spark, folder)).select("total_profit")


def quantity_sold_job(spark, folder):
    """Total quantity sold over every row of the sales table."""
    return kpis(_fact(spark, folder)).select("quantity_sold")


def kpi_card_job(spark, folder):
    """Total revenue, total profit and quantity sold in one row."""
    return kpis(_fact(spark, folder))


# SQL statements (DuckDB) of the measures, over the six source tables.

_LINES = sales.SALES_FACT_CTE + """,
w AS (SELECT *, revenue - cost * order_quantity AS line_profit FROM sales_fact)"""

_MONEY = "CAST(coalesce(sum(CAST({} AS DECIMAL(38,10))), 0) AS DOUBLE)"

REVENUE_BY_MONTH_SQL = _LINES + f"""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, {_MONEY.format('revenue')} AS revenue
FROM w WHERE order_date IS NOT NULL GROUP BY 1"""

TOP_CUSTOMERS_SQL = _LINES + f""",
g AS (SELECT customer_name, {_MONEY.format('line_profit')} AS profit FROM w
      WHERE customer_name IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY profit DESC, customer_name) AS INTEGER) AS rank, customer_name, profit
FROM g ORDER BY profit DESC, customer_name LIMIT 10"""

_MARGINS = _LINES + f""",
m AS (SELECT product_name, {_MONEY.format('revenue')} AS revenue, {_MONEY.format('line_profit')} AS profit
      FROM w WHERE product_name IS NOT NULL GROUP BY 1),
pm AS (SELECT *, profit / nullif(revenue, 0) * 100 AS margin_pct FROM m)"""

TOP_MARGIN_PRODUCTS_SQL = _MARGINS + """
SELECT CAST(row_number() OVER (ORDER BY margin_pct DESC NULLS LAST, product_name) AS INTEGER) AS rank,
       product_name, revenue, profit, margin_pct
FROM pm ORDER BY margin_pct DESC NULLS LAST, product_name LIMIT 10"""

BELOW_AVG_MARGIN_SQL = _MARGINS + """
SELECT product_name, margin_pct, (SELECT avg(margin_pct) FROM pm) AS avg_margin_pct
FROM pm WHERE margin_pct < (SELECT avg(margin_pct) FROM pm)"""

TOTAL_REVENUE_SQL = _LINES + f"\nSELECT {_MONEY.format('revenue')} AS total_revenue FROM w"

TOTAL_PROFIT_SQL = _LINES + f"\nSELECT {_MONEY.format('line_profit')} AS total_profit FROM w"

QUANTITY_SOLD_SQL = _LINES + "\nSELECT CAST(coalesce(sum(order_quantity), 0) AS BIGINT) AS quantity_sold FROM w"

KPI_CARD_SQL = _LINES + f"""
SELECT {_MONEY.format('revenue')} AS total_revenue, {_MONEY.format('line_profit')} AS total_profit,
       CAST(coalesce(sum(order_quantity), 0) AS BIGINT) AS quantity_sold
FROM w"""
