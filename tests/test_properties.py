"""Properties that hold for any input: checked on generated made-up data."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlens.functions.scalar import steady_mean
from ledgerlens.operators import relational, stats
from ledgerlens.operators.numeric import correlations
from ledgerlens.plans import sales, sales_reports
from ledgerlens.sources.tables import load_sales_tables

values = st.lists(st.one_of(st.none(), st.floats(-1e6, 1e6, allow_nan=False)), min_size=1, max_size=200)


@settings(max_examples=10, deadline=None)
@given(values, st.integers(1, 60))
def test_histogram_bins_add_up_to_the_count(spark, vals, bins):
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    h = stats.histogram(df, "v", bins).collect()
    assert len(h) == bins
    assert sum(r["n"] for r in h) == sum(v is not None for v in vals)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.floats(0.01, 1e6, allow_nan=False), min_size=1, max_size=50))
def test_shares_add_up_to_hundred(spark, vals):
    df = spark.createDataFrame([(f"k{i}", v) for i, v in enumerate(vals)], "k string, v double")
    total = sum(r["share_pct"] for r in relational.with_share(df, "v").collect())
    assert math.isclose(total, 100.0, rel_tol=1e-9)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.floats(-1e20, 1e20, allow_nan=False), min_size=1, max_size=60), st.integers(2, 9))
def test_steady_means_do_not_depend_on_the_order(spark, vals, parts):
    rows = [(v,) for v in vals]
    got = {spark.createDataFrame(some, "v double").repartition(n).select(steady_mean("v")).first()[0] for some, n in ((rows, 1), (rows[::-1], parts))}
    assert len(got) == 1
    assert math.isclose(got.pop(), math.fsum(vals) / len(vals), rel_tol=1e-12, abs_tol=max(1e-22, 1e-12 * max(map(abs, vals))))


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(*[st.one_of(st.none(), st.floats(-1e3, 1e3, allow_nan=False))] * 3), min_size=2, max_size=60))
def test_correlation_matrix_is_symmetric_and_bounded(spark, rows):
    df = spark.createDataFrame(rows, "a double, b double, c double")
    r = {(x["col_a"], x["col_b"]): x["r"] for x in correlations(df, ["a", "b", "c"]).collect()}
    assert len(r) == 9
    for (a, b), v in r.items():
        assert r[(b, a)] == v
        assert v is None or -1.0 <= v <= 1.0
        if a == b:
            assert v in (None, 1.0)


@settings(max_examples=3, deadline=None)
@given(st.integers(1, 13))
def test_reports_do_not_depend_on_partitioning(spark, small_dir, parts):
    tables = load_sales_tables(spark, small_dir)
    lines = sales.analysis_lines(sales.sales_fact(tables))
    moved = tables.as_dict()
    moved["order_lines"] = tables.order_lines.repartition(parts)
    moved_lines = sales.analysis_lines(sales.sales_fact(type(tables)(**moved)))
    reports = (sales_reports.monthly_revenue, sales_reports.channel_margin, sales_reports.concentration,
               sales_reports.top_products_profit, sales_reports.geo_customers, sales_reports.customer_revenue_margin)
    for report in reports:
        assert sorted(map(tuple, report(lines).collect())) == sorted(map(tuple, report(moved_lines).collect()))
