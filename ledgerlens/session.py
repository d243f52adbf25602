"""Session helpers: where jobs keep their written tables and checkpoints.

Jobs that export files, cut lineage or keep streaming progress need a folder
that every executor and the Spark driver can reach. That folder is the one the
cluster names in ``spark.checkpoint.dir``. A local session without that
setting (tests, a laptop) gets a fresh temporary folder; any other master must
configure it, because a machine-local folder is invisible to other nodes.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for this session's written tables and checkpoints."""
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder shared by all nodes; "
            "jobs write their tables and checkpoints there"
        )
    local = tempfile.mkdtemp(prefix="ledgerlens-")
    spark.conf.set(CHECKPOINT_CONF, local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used, under the shared folder."""
    return f"{shared_dir(spark)}/ledgerlens/{job}/{uuid.uuid4().hex}"


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str, keep_set: bool = False) -> Iterator[None]:
    """Run jobs with one session setting changed, then put the old value back.

    With ``keep_set`` a value that the user has set is left alone.
    """
    before = spark.conf.get(name, None)
    if keep_set and before is not None:
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame once to the shared checkpoint folder and read it back.

    Used before several passes over the same derived table, so the passes
    read the stored rows instead of recomputing the plan behind them (and a
    lost executor re-reads them rather than re-running that plan).
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def spread(df: DataFrame) -> DataFrame:
    """Spread a table over every task slot when it sits in fewer partitions.

    Used before CPU-heavy work per row on a small derived table (one that
    adaptive execution coalesced into a few partitions). A table that already
    has at least as many partitions as the session has slots is returned
    unchanged, so large inputs are never reshuffled.
    """
    try:
        slots = df.sparkSession.sparkContext.defaultParallelism
        parts = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without the RDD interface (Spark Connect) keep the table as is.
        return df
    return df if parts >= slots else df.repartition(slots)
