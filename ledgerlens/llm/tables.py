"""Reading source tables and storing intermediate ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.session import new_run_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write a table once to the shared checkpoint folder and read it back.

    Later steps see fixed rows however often they read them and whichever
    executors are lost, and Spark knows the table's real size when it chooses
    between a broadcast and a shuffle.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
