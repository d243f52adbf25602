"""Checks across the tables of the wholesale dataset: ids that lead nowhere, and orders against invoices."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.plans.wholesale_dataset import clean_dataset
from ledgerlens.session import new_run_dir
from ledgerlens.sources.tables import read_table

# Ids that refer to a table other than the one whose own id has their name, or that several tables begin with.
REFERRED_TABLES = {"stock_item_id": "stock_items", "delivery_city_id": "cities", "salesperson_id": "people"}


def references(tables: dict[str, DataFrame]) -> list[tuple[str, str, str]]:
    """(table, column, table referred to) for each column that holds another table's ids."""
    owners = {table.columns[0]: name for name, table in tables.items()} | REFERRED_TABLES
    return [
        (name, column, owners[column])
        for name, table in tables.items() for at, column in enumerate(table.columns)
        if column.endswith("_id") and column in owners and owners[column] != name and (at > 0 or column in REFERRED_TABLES)
    ]


def held_ids(tables: dict[str, DataFrame]) -> DataFrame:
    """Every row's references: ``table_name``, ``column_name``, ``refers_to``, the ``row_id`` and the ``id`` it holds."""
    parts = []
    for name, table in tables.items():
        held = [
            F.struct(F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), F.lit(to).alias("refers_to"),
                     F.col(table.columns[0]).alias("row_id"), F.col(column).try_cast("bigint").alias("id"))
            for owner, column, to in references(tables) if owner == name
        ]
        if held:
            parts.append(table.select(F.inline(F.array(*held))))
    return reduce(DataFrame.unionByName, parts)


def key_check(tables: dict[str, DataFrame], out: str) -> DataFrame:
    """Per reference, its rows, missing ids, orphans, and the rows referred to that nothing uses.

    The orphans are stored under ``out`` with their table, column and row. Ids
    are counted before they meet the table they refer to, so one that most rows
    hold costs no more than others.
    """
    spark = next(iter(tables.values())).sparkSession
    held = held_ids(tables)
    own = reduce(DataFrame.unionByName, [
        tables[name].select(F.lit(name).alias("refers_to"), F.col(tables[name].columns[0]).try_cast("bigint").alias("id"))
        for name in sorted({to for _, _, to in references(tables)})
    ]).groupBy("refers_to", "id").agg(F.count(F.lit(1)).alias("n_own"))
    key = ["table_name", "column_name", "refers_to"]
    met = held.groupBy(*key, "id").agg(F.count(F.lit(1)).alias("n")).join(own, ["refers_to", "id"], "left")
    counts = met.groupBy(*key).agg(
        F.sum("n").alias("n_rows"), F.sum(F.when(F.col("id").isNull(), F.col("n"))).alias("n_missing"),
        F.sum(F.when(F.col("id").isNotNull() & F.col("n_own").isNull(), F.col("n"))).alias("n_orphans"), F.sum("n_own").alias("n_used"),
    )
    held.where("id is not null").join(own, ["refers_to", "id"], "left_anti").select("table_name", "column_name", "row_id", "refers_to", "id").write.parquet(out)
    sizes = own.groupBy("refers_to").agg(F.sum("n_own").alias("n_own"))
    listed = spark.createDataFrame(references(tables), "table_name string, column_name string, refers_to string")

    def number(name: str) -> F.Column:
        return F.coalesce(name, F.lit(0))

    return listed.join(counts, key, "left").join(sizes, "refers_to", "left").select(
        *key, *[number(name).alias(name) for name in ("n_rows", "n_missing", "n_orphans")], (number("n_own") - number("n_used")).alias("n_unused"),
    )


def order_invoice_match(tables: dict[str, DataFrame], out: str) -> DataFrame:
    """Items of orders whose invoiced quantity differs from the ordered one, and what the difference is worth.

    Lines without an order or an item can't be matched; they are stored under
    ``out`` with the table they come from.
    """
    order, item, quantity = F.col("order_id").try_cast("bigint"), F.col("stock_item_id").try_cast("bigint"), F.col("quantity").try_cast("bigint")
    ordered = tables["order_lines"].select(F.lit("order_lines").alias("table_name"), F.col("order_line_id").alias("line_id"), order.alias("order_id"), item.alias("stock_item_id"), quantity.alias("quantity"))
    billed = tables["invoice_lines"].join(tables["invoices"].select("invoice_id", "order_id"), "invoice_id", "left")
    billed = billed.select(F.lit("invoice_lines").alias("table_name"), F.col("invoice_line_id").alias("line_id"), order.alias("order_id"), item.alias("stock_item_id"), quantity.alias("quantity"))
    lines = ordered.unionByName(billed)
    lines.where("order_id is null or stock_item_id is null").write.parquet(out)

    def total(table: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("table_name") == table, F.col("quantity"))), F.lit(0))

    sums = lines.where("order_id is not null and stock_item_id is not null").groupBy("order_id", "stock_item_id").agg(
        total("order_lines").alias("ordered"), total("invoice_lines").alias("invoiced")
    )
    prices = tables["stock_items"].select(item.alias("stock_item_id"), F.col("unit_price").try_cast("double").alias("price"))
    difference = F.col("invoiced") - F.col("ordered")
    return sums.where("ordered <> invoiced").join(prices, "stock_item_id", "left").select(
        "order_id", "stock_item_id", "ordered", "invoiced", difference.alias("difference"), (difference * F.col("price")).alias("value")
    )


def _cleaned(spark: SparkSession, folder: str, out: str) -> dict[str, DataFrame]:
    return clean_dataset(read_table(spark, folder, "wholesale_csv_files"), out)[0]


def key_check_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the dataset, store the ids that lead nowhere, and count them per reference."""
    out = new_run_dir(spark, "key_check")
    return key_check(_cleaned(spark, folder, out), f"{out}/orphans")


def order_invoice_match_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the dataset, store the lines that can't be matched, and return the items billed wrongly."""
    out = new_run_dir(spark, "order_invoice_match")
    return order_invoice_match(_cleaned(spark, folder, out), f"{out}/unmatched")
