"""The command-line runner writes a job's result."""

from __future__ import annotations

import os
import tempfile

from ledgerlens import __main__ as cli
from ledgerlens.plans import sales_jobs


def test_run_writes_parquet_and_csv(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "regions")
    n = cli.run(spark, "sales.region_revenue", small_dir, out)
    want = sales_jobs.region_revenue(spark, small_dir)
    assert n == want.count()
    assert sorted(tuple(r) for r in spark.read.parquet(out).collect()) == sorted(tuple(r) for r in want.collect())
    csv_out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "kpis")
    assert cli.run(spark, "games.kpis", small_dir, csv_out, "csv") == 1
    assert any(f.endswith(".csv") for f in os.listdir(csv_out))


def test_list_names_every_job(capsys):
    assert cli.main(["--list"]) == 0
    listed = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert listed == sorted(cli.JOBS)
