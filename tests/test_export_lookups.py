"""Exports of order lines don't shuffle the lines for lookup tables of some 10 MB."""

from __future__ import annotations

import os
import subprocess
import sys
import uuid
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

# A session of its own, as only its event log tells how the lines were joined.
RUN = """
import sys
from pyspark.sql import SparkSession
from ledgerlens.plans import sales_jobs
job, tables, scratch, *limit = sys.argv[1:]
conf = {"spark.ui.enabled": "false", "spark.checkpoint.dir": scratch + "/shared", "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": "file://" + scratch, "spark.eventLog.compress": "false", "spark.eventLog.rolling.enabled": "false"}
conf |= {"spark.sql.autoBroadcastJoinThreshold": value for value in limit}
spark = SparkSession.builder.master("local[2]").config(map=conf).getOrCreate()
before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
getattr(sales_jobs, job)(spark, tables)
assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == before
spark.stop()
"""


@pytest.fixture(scope="module")
def many_customers(small_dir, tmp_path_factory):
    """The small tables, with 350,000 more customers, whose names are made up for the test."""
    folder = tmp_path_factory.mktemp("many_customers")
    for table in Path(small_dir).glob("*.parquet"):
        (folder / table.name).symlink_to(table)
    customers = pq.read_table(f"{small_dir}/customers.parquet")
    ids = range(10**6, 10**6 + 350_000)
    more = pa.table([pa.array(ids), pa.array([uuid.UUID(int=i * 0x9E3779B97F4A7C15F39CC0605CEDC835 % 2**128).hex for i in ids])],
                    schema=customers.schema)
    (folder / "customers.parquet").unlink()
    pq.write_table(pa.concat_tables([customers, more]), folder / "customers.parquet")
    assert (folder / "customers.parquet").stat().st_size > 10 << 20
    return str(folder)


@pytest.mark.parametrize(("job", "limit", "shuffled"), [
    ("fact_build", [], False), ("analysis_table", [], False), ("joined_export", [], False), ("fact_build", ["10485760"], True),
])
def test_lines_are_joined_without_a_shuffle(many_customers, tmp_path, job, limit, shuffled):
    env = os.environ | {"PYTHONPATH": os.pathsep.join([str(Path(__file__).parents[1]), os.environ.get("PYTHONPATH", "")])}
    subprocess.run([sys.executable, "-c", RUN, job, many_customers, str(tmp_path), *limit], check=True, env=env, timeout=300)
    log = next(path for path in tmp_path.iterdir() if path.is_file() and not path.name.startswith(".")).read_text()
    assert "BroadcastHashJoin" in log
    assert ("SortMergeJoin" in log) == shuffled
