"""Every version of each game, from the catalog through all export files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.plans.game_refresh import valid_records
from ledgerlens.plans.games import clean_catalog
from ledgerlens.session import new_run_dir
from ledgerlens.sources.tables import load_game_catalog


def history(catalog: DataFrame, records: DataFrame) -> DataFrame:
    """One row per version of a game: its number, the file that brought it, and the cleaned columns.

    The catalog's row comes first, then the records by path and position. A
    state equal to the one before is no change; a game that changes and changes
    back has three versions.
    """
    nothing = F.lit(None)
    old = clean_catalog(catalog).dropDuplicates(["app_id"])
    columns = old.columns
    old = old.withColumns({"source_path": nothing.cast("string"), "record_no": nothing.cast("bigint")})
    new = clean_catalog(records.where("app_id is not null")).select(old.columns)
    game = Window.partitionBy("app_id")
    order = game.orderBy(F.asc_nulls_first("source_path"), F.asc_nulls_first("record_no"))
    states = old.unionByName(new).withColumn("state", F.struct(*columns))
    changed = ~F.lag("state").over(order).eqNullSafe(F.col("state"))
    numbered = states.withColumn("changed", changed).withColumn("version", F.count_if("changed").over(order).cast("int"))
    current = F.col("version") == F.max("version").over(game)
    return numbered.withColumn("is_current", current).where("changed").select("app_id", "version", "source_path", "is_current", *columns[1:])


def history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store the versions of all games as a table and return it; malformed records go to quarantine."""
    out = new_run_dir(spark, "game_history")
    history(load_game_catalog(spark, folder), valid_records(spark, folder, f"{out}/records")).write.parquet(f"{out}/history")
    return spark.read.parquet(f"{out}/history")
