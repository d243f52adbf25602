"""Game CSV export files ingested as they arrive in a folder.

Each file is read whole (one row per file), parsed and typed exactly as the
batch ingest does (``sources.game_csv``), and written per micro-batch into a
folder named after the batch id, overwritten if that batch is replayed after a
restart. The checkpoint records which files each committed batch consumed, so
every file is processed once: no record is lost or doubled, and quarantined
records appear once.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.sources import game_csv


def stream_files(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """(path, content) of the files of a landing folder, oldest first.

    ``path`` is relative to the landing folder.
    """
    root = landing_dir.rstrip("/")
    raw = (
        spark.readStream.format("text")
        .option("wholetext", "true")
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .load(root)
    )
    # Spark gives file paths as URIs: escaped, and with one or three slashes after the scheme.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    rel = F.regexp_extract(path, _escape(re.sub(r"^[A-Za-z][\w+.-]*:/+", "/", root)) + "/(.*)$", 1)
    return raw.select(rel.alias("path"), F.col("value").alias("content"))


def _escape(text: str) -> str:
    specials = set(r"\.^$|?*+()[]{}")
    return "".join("\\" + c if c in specials else c for c in text)


def ingest_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                  files_per_batch: int = 1) -> StreamingQuery:
    """Ingest every file that has landed, then stop; run again to continue."""
    files = stream_files(spark, landing_dir, files_per_batch)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        typed = game_csv.typed_records(game_csv.parse_records(batch))
        game_csv.write_ingest(typed, f"{out_dir}/batch_id={batch_id}", mode="overwrite")

    query = (
        files.writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    """Typed rows of every committed batch."""
    return game_csv.read_valid(spark, out_dir)


def read_quarantined(spark: SparkSession, out_dir: str) -> DataFrame:
    """Quarantined records of every committed batch."""
    return game_csv.read_quarantine(spark, out_dir)
