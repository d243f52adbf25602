"""Physical plans: broadcast lookups, pushed-down filters, pruned columns, no Python in reports."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from ledgerlens.plans import games, sales, sales_reports
from ledgerlens.sources.tables import load_game_catalog, load_sales_tables


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_small_lookups_broadcast_and_dates_reach_the_scan(spark, small_dir):
    lines = sales.analysis_lines(sales.sales_fact(load_sales_tables(spark, small_dir)))
    plan = plan_of(sales_reports.monthly_revenue(lines))
    tree = plan.split("\n\n")[0]
    assert tree.count("BroadcastHashJoin") == 5
    assert "SortMergeJoin" not in tree
    scan = plan[plan.index("order_lines.parquet") - 400: plan.index("order_lines.parquet") + 600]
    assert "PushedFilters" in scan and "order_date" in scan.split("PushedFilters")[1].split("\n")[0]


def test_scan_reads_only_needed_columns(spark, small_dir):
    lines = sales.analysis_lines(sales.sales_fact(load_sales_tables(spark, small_dir)))
    plan = plan_of(sales_reports.monthly_revenue(lines))
    read = [ln for ln in plan.splitlines() if ln.startswith("ReadSchema") and "order_date" in ln][0]
    assert "warehouse_code" not in read and "loaded_at" not in read and "unit_price" not in read


def test_large_dimensions_are_not_broadcast(spark, small_dir):
    # No lookup carries a hint: with no size allowed, all five shuffle.
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = sales.analysis_lines(sales.sales_fact(load_sales_tables(spark, small_dir)))
        tree = plan_of(sales_reports.monthly_revenue(lines)).split("\n\n")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert tree.count("SortMergeJoin") + tree.count("ShuffledHashJoin") == 5
    assert "BroadcastHashJoin" not in tree


def test_reports_run_no_python(spark, small_dir):
    lines = sales.analysis_lines(sales.sales_fact(load_sales_tables(spark, small_dir)))
    catalog = load_game_catalog(spark, small_dir)
    for df in [sales_reports.top_products(lines), sales_reports.concentration(lines),
               sales_reports.correlations(lines), games.top_genres(catalog), games.kpi_card(catalog)]:
        plan = plan_of(df)
        assert "Python" not in plan and "ArrowEval" not in plan


def test_stored_sales_table_prunes_years(spark, small_dir):
    from ledgerlens.plans import sales_jobs

    stored = sales_jobs.analysis_table(spark, small_dir)
    assert [c for c, _ in sales.ANALYSIS_COLUMNS] == stored.columns
    path = stored.inputFiles()[0].split("/order_year=")[0]
    only_2016 = sales_jobs.read_stored(spark, path, [2016])
    plan = plan_of(only_2016)
    assert "PartitionFilters: [isnotnull(order_year" in plan and "2016" in plan
    years = {r[0] for r in only_2016.select(F.year("order_date")).distinct().collect()}
    assert years == {2016}
    assert only_2016.count() == stored.filter(F.year("order_date") == 2016).count()


def test_unbroadcast_lookups_keep_results(spark, odd_dir):
    from compare import assert_same_rows, duck_for

    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fact = sales.sales_fact(load_sales_tables(spark, odd_dir))
        tree = plan_of(fact).split("\n\n")[0]
        assert "BroadcastHashJoin" not in tree
        assert_same_rows(fact, duck_for(odd_dir), sales.SALES_FACT_SQL)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_lifecycle_and_growth_scan_the_lines_once(spark, small_dir):
    lines = sales.analysis_lines(sales.sales_fact(load_sales_tables(spark, small_dir)))
    for report in (sales_reports.product_lifecycle, sales_reports.yearly_revenue_growth):
        tree = plan_of(report(lines))
        assert tree.count("order_lines.parquet") == 1
