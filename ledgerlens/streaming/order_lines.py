"""Order lines as a stream: keep the sales table and monthly revenue current.

Order lines land as Parquet files in a landing folder, in ``loaded_at``
order; late lines (landing long after their order date) are ordinary rows of
a later file. The dimension sheets are static.

- :func:`merge_sales_fact` appends each batch's sales-table rows through
  Spark's file sink. The sink records every committed batch in its own log
  and readers of the table only see committed files, so a restart resumes
  after the last committed batch and no line is applied twice.
- :func:`stream_monthly_revenue` keeps a running revenue per month in the
  streaming state store (no watermark: a late line still updates its month,
  however old). Each batch writes the months it changed into a folder named
  after the batch id, overwriting it on replay, so a restarted batch leaves
  no duplicate; the current figure of a month is the one from its latest
  batch (:func:`read_monthly_revenue`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.functions.scalar import MONEY_SUM_TYPE, month_period
from ledgerlens.plans import sales
from ledgerlens.sources.tables import SalesTables


def stream_order_lines(spark: SparkSession, landing_dir: str, schema, files_per_batch: int = 1) -> DataFrame:
    """Order-line files of a landing folder as a stream, oldest file first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(landing_dir)
    )


def _with_stream(tables: SalesTables, lines: DataFrame) -> SalesTables:
    d = tables.as_dict()
    d["order_lines"] = lines
    return SalesTables(**d)


def merge_sales_fact(tables: SalesTables, landing_dir: str, table_dir: str, checkpoint_dir: str,
                     files_per_batch: int = 1) -> StreamingQuery:
    """Process every landed file into the stored sales table, then stop.

    Run it again after more files land (or after a crash): it resumes from
    the checkpoint and appends only what was not committed before.
    """
    spark = tables.order_lines.sparkSession
    lines = stream_order_lines(spark, landing_dir, tables.order_lines.schema, files_per_batch)
    fact = sales.sales_fact(_with_stream(tables, lines))
    query = (
        fact.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(table_dir)
    )
    query.awaitTermination()
    return query


def read_sales_fact(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored sales table (committed batches only)."""
    return spark.read.parquet(table_dir)


def stream_monthly_revenue(tables: SalesTables, landing_dir: str, out_dir: str, checkpoint_dir: str,
                           files_per_batch: int = 1) -> StreamingQuery:
    """Maintain revenue per month of the analysis lines while lines arrive."""
    spark = tables.order_lines.sparkSession
    lines = stream_order_lines(spark, landing_dir, tables.order_lines.schema, files_per_batch)
    analysis = sales.analysis_lines(sales.sales_fact(_with_stream(tables, lines)))
    monthly = (
        analysis.filter(F.col("order_date").isNotNull())
        .groupBy(month_period("order_date").alias("month"))
        .agg(F.sum(F.col("revenue").cast(MONEY_SUM_TYPE)).alias("revenue"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    query = (
        monthly.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def read_monthly_revenue(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current revenue per month: each month's value from its latest batch."""
    updates = spark.read.parquet(out_dir)
    return updates.groupBy("month").agg(
        F.coalesce(F.max_by("revenue", "batch_id"), F.lit(0).cast(MONEY_SUM_TYPE)).cast("double").alias("revenue")
    )
