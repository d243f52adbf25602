"""Generic operators on small made-up tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.scalar import format_percent, month_name, month_period, to_datetime
from ledgerlens.operators import profiling, relational


def test_with_share_adds_to_hundred(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", 3.0), ("c", 0.0)], "k string, v double")
    rows = {r["k"]: r for r in relational.with_share(df, "v", total_col="t").collect()}
    assert rows["a"]["share_pct"] == 25.0 and rows["b"]["share_pct"] == 75.0 and rows["c"]["t"] == 4.0
    zero = spark.createDataFrame([("a", 0.0)], "k string, v double")
    assert relational.with_share(zero, "v").first()["share_pct"] is None


def test_sort_head_and_reindex(spark):
    df = spark.createDataFrame([("a", 2.0), ("b", None), ("c", 2.0), ("d", 5.0)], "k string, v double")
    assert [r["k"] for r in relational.sort_by(df, "v", True, "k").collect()] == ["d", "a", "c", "b"]
    assert [r["k"] for r in relational.head(df, 2, [("v", False), ("k", False)]).collect()] == ["a", "c"]
    re = relational.reindex(df, "k", ["d", "x", "a"]).collect()
    assert [(r["position"], r["k"], r["v"]) for r in re] == [(1, "d", 5.0), (2, "x", None), (3, "a", 2.0)]


def test_full_ranking_beyond_single_task_limit(spark, monkeypatch):
    monkeypatch.setattr(relational, "SINGLE_TASK_MAX_ROWS", 5)
    df = spark.createDataFrame([(f"k{i:03d}", float(i % 7)) for i in range(40)], "k string, v double").repartition(4)
    got = relational.ranked(df, [("v", True), ("k", False)]).collect()
    want = sorted(((r["v"], r["k"]) for r in df.collect()), key=lambda t: (-t[0], t[1]))
    assert [r["rank"] for r in got] == list(range(1, 41))
    assert [(r["v"], r["k"]) for r in got] == want


def test_distinct_values_and_summarize(spark):
    df = spark.createDataFrame([(2016, "a", 1.0), (2015, "b", None), (None, "a", 3.0), (2016, None, 4.0)],
                               "y int, k string, v double")
    assert [r["y"] for r in relational.distinct_values(df, F.col("y"), "y").collect()] == [2015, 2016]
    s = {r["k"]: r for r in relational.summarize(df, ["k"], {"n": F.count("v"), "m": F.max("v")}).collect()}
    assert s == {"a": s["a"], "b": s["b"]} and s["a"]["n"] == 2 and s["b"]["m"] is None


def test_profiles(spark):
    df = spark.createDataFrame([(1, None, "x"), (2, "", None), (3, None, None)], "a int, b string, c string")
    info = {r["column_name"]: r for r in profiling.info(df).collect()}
    assert (info["b"]["data_type"], info["b"]["non_null"], info["b"]["position"]) == ("string", 1, 2)
    rep = [(r["rank"], r["column_name"], r["missing_count"]) for r in profiling.missing_report(df).collect()]
    assert rep == [(1, "b", 2), (2, "c", 2)]
    summary = profiling.missing_summary(df).first()
    assert (summary["total_rows"], summary["columns_with_missing"]) == (3, 2)
    shapes = {r["table_name"]: (r["n_rows"], r["n_cols"]) for r in profiling.shape({"t": df, "u": df.limit(1)}).collect()}
    assert shapes == {"t": (3, 3), "u": (1, 3)}


def test_date_helpers(spark):
    df = spark.createDataFrame([("2017-03-15 10:00:00",), (None,)], "t string")
    out = df.select(to_datetime("t").alias("t")).select(
        "t", month_period("t").alias("m"), month_name("t").alias("n")
    ).collect()
    assert out[0]["t"] == dt.datetime(2017, 3, 15, 10) and out[0]["m"] == dt.date(2017, 3, 1)
    assert out[0]["n"] == "March" and out[1]["m"] is None


def test_percent_label(spark):
    df = spark.createDataFrame([(54.25,), (None,), (100.0,)], "x double")
    assert [r[0] for r in df.select(format_percent("x", 1)).collect()] == ["54.2%", None, "100.0%"]


def test_sum_and_mean_by_skip_null_keys(spark):
    df = spark.createDataFrame([("a", 1.5), ("a", None), ("b", None), (None, 9.0), ("a", 2.25)], "k string, v double")
    sums = {r["k"]: r["v"] for r in relational.sum_by(df, "k", "v").collect()}
    assert sums == {"a": 3.75, "b": 0.0}
    means = {r["k"]: r["m"] for r in relational.mean_by(df, "k", "v", "m").collect()}
    assert means == {"a": 1.875, "b": None}
    by_expr = {r[0]: r[1] for r in relational.sum_by(df, F.upper("k").alias("K"), "v").collect()}
    assert by_expr == {"A": 3.75, "B": 0.0}
