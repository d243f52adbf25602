"""Order lines repaired before reporting: spelling, copies, and gaps that the order or the line itself can fill."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import materialize, new_run_dir
from ledgerlens.sources.tables import load_sales_tables

WHITE_SPACE = " \t\r\n"

# Columns that all lines of an order share.
ORDER_COLUMNS = ["order_date", "customer_name_index", "channel", "delivery_region_index"]

AMOUNTS = ["order_quantity", "unit_price", "line_total"]


def respelled(lines: DataFrame) -> DataFrame:
    """Order numbers in capitals, channels with one capital first letter, both without outer white space."""
    number = F.upper(F.btrim("order_number", F.lit(WHITE_SPACE)))
    channel = F.btrim("channel", F.lit(WHITE_SPACE))
    channel = F.concat(F.upper(F.left(channel, F.lit(1))), F.lower(F.substring(channel, 2, 1 << 30)))
    changed = ~(number.eqNullSafe(F.col("order_number")) & channel.eqNullSafe(F.col("channel")))
    return lines.withColumns({"order_number": number, "channel": channel, "respelled": changed})


def _filled_from_order(lines: DataFrame) -> DataFrame:
    """Gaps take the one value that the order's other lines hold, if there is exactly one.

    Only lines with a gap are joined to what is known of their order.
    """
    gap = F.greatest(*[F.col(name).isNull() for name in ORDER_COLUMNS])
    known = lines.groupBy("order_number").agg(
        *[F.when(F.min(name) == F.max(name), F.min(name)).alias(f"known_{name}") for name in ORDER_COLUMNS]
    )
    filled = lines.where(gap).join(known, "order_number", "left")
    columns = [F.coalesce(name, f"known_{name}").alias(name) if name in ORDER_COLUMNS else F.col(name) for name in lines.columns]
    return lines.where(~gap).unionByName(filled.select(*columns))


def _filled_amounts() -> dict[str, Column]:
    """The missing one of quantity, price and total, from the other two."""
    quantity, price, total = map(F.col, AMOUNTS)
    found = {
        "order_quantity": F.round(F.try_divide(total, price)).try_cast("bigint"),
        "unit_price": F.try_divide(total, quantity.cast("double")),
        "line_total": quantity * price,
    }
    return {name: F.coalesce(F.col(name), value) for name, value in found.items()}


def repaired_lines(order_lines: DataFrame) -> DataFrame:
    """The lines after all repairs, equal ones once with their number ``n_copies``.

    ``n_respelled`` tells how many of the copies had a stray spelling, and
    ``filled`` lists the columns that were filled. A gap stays where the order
    has no value or several, or where two amounts are missing.
    """
    names = order_lines.columns
    spelled = respelled(order_lines)
    single = materialize(spelled.groupBy(*names).agg(F.count(F.lit(1)).alias("n_copies"), F.count_if("respelled").alias("n_respelled")))
    gaps = F.array_compact(F.array(*[F.when(F.col(name).isNull(), name) for name in ORDER_COLUMNS + AMOUNTS]))
    repaired = _filled_from_order(single.withColumn("gaps", gaps)).withColumns(_filled_amounts())
    left = F.array_compact(F.array(*[F.when(F.col(name).isNull(), name) for name in ORDER_COLUMNS + AMOUNTS]))
    return repaired.select(*names, "n_copies", "n_respelled", F.array_except("gaps", left).alias("filled"))


def repair_report(repaired: DataFrame) -> DataFrame:
    """How many order lines each repair changed: ``repair``, ``n_lines``."""
    changes = F.concat(
        F.array(F.struct(F.lit("spelling").alias("repair"), F.col("n_respelled").alias("n")), F.struct(F.lit("copies").alias("repair"), (F.col("n_copies") - 1).alias("n"))),
        F.transform("filled", lambda name: F.struct(F.concat(F.lit("missing "), name).alias("repair"), F.col("n_copies").alias("n"))),
    )
    return repaired.select(F.inline(changes)).groupBy("repair").agg(F.sum("n").alias("n_lines"))


LINES_REPAIR_SQL = r"""
WITH spelled AS (
  SELECT * REPLACE (upper(trim(order_number, e' \t\r\n')) AS order_number,
                    upper(left(trim(channel, e' \t\r\n'), 1)) || lower(substr(trim(channel, e' \t\r\n'), 2)) AS channel)
  FROM order_lines),
single AS (SELECT *, count(*) AS n_copies FROM spelled GROUP BY ALL),
known AS (
  SELECT order_number, count(DISTINCT order_date) AS dates, any_value(order_date) AS a_date,
         count(DISTINCT customer_name_index) AS customers, any_value(customer_name_index) AS a_customer,
         count(DISTINCT channel) AS channels, any_value(channel) AS a_channel,
         count(DISTINCT delivery_region_index) AS regions, any_value(delivery_region_index) AS a_region
  FROM single GROUP BY 1)
SELECT order_number, coalesce(order_date, CASE WHEN dates = 1 THEN a_date END) AS order_date,
       coalesce(customer_name_index, CASE WHEN customers = 1 THEN a_customer END) AS customer_name_index,
       coalesce(channel, CASE WHEN channels = 1 THEN a_channel END) AS channel, warehouse_code,
       coalesce(delivery_region_index, CASE WHEN regions = 1 THEN a_region END) AS delivery_region_index,
       product_description_index,
       coalesce(order_quantity, CAST(round(line_total / nullif(unit_price, 0)) AS BIGINT)) AS order_quantity,
       coalesce(unit_price, line_total / nullif(order_quantity, 0)) AS unit_price,
       coalesce(line_total, order_quantity * unit_price) AS line_total, total_unit_cost, loaded_at, n_copies
FROM single LEFT JOIN known USING (order_number)
"""


def lines_repair_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store the repaired order lines and a report of the repairs; return the lines."""
    out = new_run_dir(spark, "lines_repair")
    order_lines = load_sales_tables(spark, folder).order_lines
    repaired_lines(order_lines).write.parquet(f"{out}/lines")
    repaired = spark.read.parquet(f"{out}/lines")
    repair_report(repaired).write.parquet(f"{out}/report")
    return repaired.select(*order_lines.columns, "n_copies")
