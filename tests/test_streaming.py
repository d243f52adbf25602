"""Streaming jobs equal their batch versions after stops and restarts."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from compare import assert_same_rows, duck_for
from ledgerlens.plans import sales, sales_reports
from ledgerlens.sources.tables import load_sales_tables
from ledgerlens.streaming import order_lines as line_stream


def land_in_parts(lines, landing: str, parts: int, which: range) -> None:
    """Write loaded_at ranges of the order lines as separate files, in order."""
    t = F.unix_micros(F.col("loaded_at").cast("timestamp"))
    lo, hi = lines.agg(F.min(t), F.max(t)).first()
    step = (hi - lo) / parts
    for i in which:
        a = lo + i * step
        cond = t >= F.lit(int(a)) if i else F.lit(True)
        if i < parts - 1:
            cond = cond & (t < F.lit(int(lo + (i + 1) * step)))
        lines.filter(cond).coalesce(1).write.parquet(f"{landing}/part-{i:02d}")


def test_incremental_merge_survives_restart(spark, data_dir):
    tables = load_sales_tables(spark, data_dir)
    base = tempfile.mkdtemp(prefix="merge-")
    landing, table, ck = f"{base}/landing", f"{base}/table", f"{base}/ck"
    land_in_parts(tables.order_lines, landing, 4, range(0, 2))
    line_stream.merge_sales_fact(tables, landing, table, ck)
    first = line_stream.read_sales_fact(spark, table).count()
    land_in_parts(tables.order_lines, landing, 4, range(2, 4))
    line_stream.merge_sales_fact(tables, landing, table, ck)
    line_stream.merge_sales_fact(tables, landing, table, ck)
    stored = line_stream.read_sales_fact(spark, table)
    assert 0 < first < stored.count()
    assert_same_rows(stored, duck_for(data_dir), sales.SALES_FACT_SQL)


def test_streaming_monthly_revenue_counts_late_lines_once(spark, data_dir):
    tables = load_sales_tables(spark, data_dir)
    base = tempfile.mkdtemp(prefix="monthly-")
    landing, out, ck = f"{base}/landing", f"{base}/out", f"{base}/ck"
    land_in_parts(tables.order_lines, landing, 3, range(0, 1))
    line_stream.stream_monthly_revenue(tables, landing, out, ck)
    land_in_parts(tables.order_lines, landing, 3, range(1, 3))
    line_stream.stream_monthly_revenue(tables, landing, out, ck)
    line_stream.stream_monthly_revenue(tables, landing, out, ck)
    result = line_stream.read_monthly_revenue(spark, out)
    assert_same_rows(result, duck_for(data_dir), sales_reports.MONTHLY_REVENUE_SQL)


def _land(rows, landing: str) -> None:
    os.makedirs(landing, exist_ok=True)
    for r in rows:
        target = os.path.join(landing, r["path"])
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8", newline="") as f:
            f.write(r["content"])
