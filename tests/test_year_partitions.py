"""Tables stored by year are written without sorting their lines."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

import pytest

# A session of its own, as only its event log tells how a table was written.
RUN = """
import sys
from pyspark.sql import SparkSession
from ledgerlens.plans import sales_jobs
job, tables, scratch = sys.argv[1:]
conf = {"spark.ui.enabled": "false", "spark.checkpoint.dir": scratch + "/shared", "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": "file://" + scratch, "spark.eventLog.compress": "false", "spark.eventLog.rolling.enabled": "false"}
spark = SparkSession.builder.master("local[2]").config(map=conf).getOrCreate()
getattr(sales_jobs, job)(spark, tables)
spark.stop()
"""


@pytest.mark.parametrize("job", ["analysis_table", "fact_build"])
def test_lines_are_stored_by_year_without_a_sort(small_dir, tmp_path, job):
    env = os.environ | {"PYTHONPATH": os.pathsep.join([str(Path(__file__).parents[1]), os.environ.get("PYTHONPATH", "")])}
    subprocess.run([sys.executable, "-c", RUN, job, small_dir, str(tmp_path)], check=True, env=env, timeout=300)
    log = next(path for path in tmp_path.iterdir() if path.is_file() and not path.name.startswith(".")).read_text()
    assert "order_year" in log and "Sort [order_year" not in log
