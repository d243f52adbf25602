"""Wholesale checks, game versions, repair report and customer activity against plain Python versions.

Small tables here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerlens.operators.levels import all_levels, distinct_by_level
from ledgerlens.plans import game_history, sales_dashboard, sales_repair
from ledgerlens.sources.tables import load_sales_tables, read_table


def whole(text: str | None) -> int | None:
    return None if text is None else int(text)


def test_versions_count_changes_only(spark, small_dir):
    columns = "app_id bigint, name string, price double, tags string"
    catalog = spark.createDataFrame([(1, "A", 1.0, None), (1, "A", 1.0, None), (2, "B", None, "x")], columns)
    records = spark.createDataFrame(
        [("f1", 1, 1, "A", 1.0, "None"), ("f1", 2, 1, "A", 2.0, None), ("f1", 10, 1, "A", 1.0, None), ("f2", 1, 3, None, None, None), ("f2", 2, None, "C", 1.0, "x")],
        "source_path string, record_no bigint, " + columns,
    )
    got = sorted((r["app_id"], r["version"], r["source_path"], r["is_current"], r["price"]) for r in game_history.history(catalog, records).collect())
    assert got == [(1, 1, None, False, 1.0), (1, 2, "f1", False, 2.0), (1, 3, "f1", True, 1.0), (2, 1, None, True, None), (3, 1, "f2", True, None)]


def test_repairs_are_reported(spark):
    day, later = dt.datetime(2017, 1, 1), dt.datetime(2017, 1, 2)
    columns = ("order_number string, order_date timestamp_ntz, customer_name_index bigint, channel string, warehouse_code string, delivery_region_index bigint, "
               "product_description_index bigint, order_quantity bigint, unit_price double, line_total double, total_unit_cost double, loaded_at timestamp_ntz")
    rows = [
        ("SO-1", day, 1, "Export", "W", 1, 1, 2, 5.0, 10.0, 1.0, later), (" so-1\n", day, 1, "EXPORT ", "W", 1, 1, 2, 5.0, 10.0, 1.0, later),
        ("SO-1", None, None, None, "W", 2, 2, None, 0.0, 10.0, 1.0, later), ("SO-1", day, 2, "Export", "W", None, 3, None, 5.0, 10.0, 1.0, later),
        ("SO-2", None, 1, None, "W", 1, 1, None, None, 3.0, 1.0, later),
    ]
    repaired = sales_repair.repaired_lines(spark.createDataFrame(rows, columns))
    got = sorted((r["order_number"], r["product_description_index"], r["order_date"], r["customer_name_index"], r["channel"], r["delivery_region_index"], r["order_quantity"], r["n_copies"]) for r in repaired.collect())
    assert got == [
        ("SO-1", 1, day, 1, "Export", 1, 2, 2), ("SO-1", 2, day, None, "Export", 2, None, 1),
        ("SO-1", 3, day, 2, "Export", None, 2, 1), ("SO-2", 1, None, 1, None, 1, None, 1),
    ]
    report = {r["repair"]: r["n_lines"] for r in sales_repair.repair_report(repaired).collect()}
    assert report == {"spelling": 1, "copies": 1, "missing order_date": 1, "missing channel": 1, "missing order_quantity": 1}


def test_distinct_values_count_once_per_group(spark):
    rows = [("a", 1, "x"), ("a", 1, "x"), ("a", None, "x"), ("b", None, "x"), (None, 2, "y"), ("b", 2, None)]
    df = spark.createDataFrame(rows, "v string, k int, g string")
    got = {tuple(r)[:3]: r["n"] for r in distinct_by_level(df, "v", ["k", "g"], all_levels(["k", "g"]), "n").collect()}
    want = {}
    for level in all_levels(["k", "g"]):
        for v, k, g in rows:
            if v is not None:
                want.setdefault((",".join(level), k if "k" in level else None, g if "g" in level else None), set()).add(v)
    assert got == {key: len(values) for key, values in want.items()}


def test_customer_activity_beats_the_usual_share(spark, root_dir):
    fact = sales_dashboard.fact_from_folder(spark, f"{root_dir}/sf0.01")
    got = {r["customer_name"]: r["probability"] for r in sales_dashboard.customer_activity(fact).collect()}
    ordered = {r[0] for r in fact.where("order_date >= '2018-01-01' and order_date < '2018-02-01'").select("customer_name").distinct().collect()}
    known = {r[0] for r in fact.where("order_date < '2018-01-01' and customer_name is not null").select("customer_name").distinct().collect()}
    assert set(got) == known and all(0 <= p <= 1 for p in got.values())
    usual = sum(name in ordered for name in got) / len(got)
    error = sum((p - (name in ordered)) ** 2 for name, p in got.items()) / len(got)
    assert error <= 0.85 * usual * (1 - usual)


def test_later_orders_change_no_prediction(spark, small_dir):
    tables = load_sales_tables(spark, small_dir)
    fact = sales_dashboard.fact_from_folder(spark, small_dir)
    assert tables.order_lines.where("order_date >= '2018-01-01'").count() > 0
    rows = sales_dashboard.customer_activity(fact).collect()
    assert sorted(rows) == sorted(sales_dashboard.customer_activity(fact.where("order_date < '2018-01-01'")).collect())
    assert sales_dashboard.customer_activity(fact.limit(0)).collect() == []
