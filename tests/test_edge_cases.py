"""Edge cases where the obvious Spark call gives a different answer.

All inputs are small tables made up inside each test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerlens.functions.scalar import format_compact, format_currency, money_sum, release_year, owners_midpoint
from ledgerlens.operators import relational
from ledgerlens.plans import games, sales, sales_reports
from ledgerlens.sources.tables import SalesTables

LINE_DDL = (
    "order_number string, order_date timestamp_ntz, customer_name_index bigint, channel string, "
    "warehouse_code string, delivery_region_index bigint, product_description_index bigint, "
    "order_quantity bigint, unit_price double, line_total double, total_unit_cost double, loaded_at timestamp_ntz"
)


def ts(y, m=1, d=1):
    return dt.datetime(y, m, d)


def make_tables(spark, lines, customers=None, products=None, places=None, states=None, budgets=None):
    customers = customers if customers is not None else [(1, "Acme"), (2, "Bolt")]
    products = products if products is not None else [(10, "Widget"), (11, "Gadget")]
    places = places if places is not None else [(100, "Town", "County", "AA", "Alpha", "City", 1.0, 2.0, 5)]
    states = states if states is not None else [(1, "State Code", "State", "Region"), (2, "AA", "Alpha", "East")]
    budgets = budgets if budgets is not None else [("Widget", 1000.0)]
    return SalesTables(
        order_lines=spark.createDataFrame(lines, LINE_DDL),
        customers=spark.createDataFrame(customers, "customer_index bigint, customer_names string"),
        products=spark.createDataFrame(products, "product_index bigint, product_name string"),
        delivery_regions=spark.createDataFrame(
            places, "id bigint, name string, county string, state_code string, state string, type string, "
                    "latitude double, longitude double, water_area bigint"),
        state_sheet=spark.createDataFrame(states, "row_no bigint, column_1 string, column_2 string, column_3 string"),
        product_budgets=spark.createDataFrame(budgets, "product_name string, budget_2017 double"),
    )


def line(no, date, cust=1, prod=10, place=100, qty=1, price=10.0, total=10.0, cost=4.0, channel="Wholesale"):
    return (no, date, cust, channel, "WH1", place, prod, qty, price, total, cost, ts(2020))


def test_lookup_keeps_unmatched_and_repeats_on_duplicate_keys(spark):
    lines = [line("SO-1", ts(2016)), line("SO-2", ts(2016), cust=None), line("SO-3", ts(2016), cust=9)]
    t = make_tables(spark, lines, states=[(1, "State Code", "State", "Region"), (2, "AA", "Alpha", "East"),
                                          (3, "AA", "Alpha", "East")])
    joined = sales.joined_lines(t).collect()
    # Each line finds two state rows, so each appears twice; unmatched keys keep nulls.
    assert len(joined) == 6
    names = sorted((r["order_number"], r["customer_names"]) for r in joined)
    assert names[0] == ("SO-1", "Acme") and names[2][1] is None and names[4][1] is None


def test_null_key_never_matches(spark):
    lines = [line("SO-1", ts(2016), place=100)]
    places = [(100, "Town", "County", None, "Alpha", "City", 1.0, 2.0, 5)]
    states = [(1, "State Code", "State", "Region"), (2, None, None, None)]
    t = make_tables(spark, lines, places=places, states=states)
    rows = sales.joined_lines(t).collect()
    assert len(rows) == 1 and rows[0]["region"] is None


def test_budget_kept_only_in_budget_year_and_null_dates_stay(spark):
    lines = [line("SO-1", ts(2017, 5)), line("SO-2", ts(2016)), line("SO-3", None), line("SO-4", ts(2018, 1))]
    fact = sales.sales_fact(make_tables(spark, lines))
    budgets = {r["order_number"]: r["budget"] for r in fact.collect()}
    assert budgets == {"SO-1": 1000.0, "SO-2": None, "SO-3": None, "SO-4": None}
    kept = {r["order_number"] for r in sales.analysis_lines(fact).collect()}
    assert kept == {"SO-1", "SO-2", "SO-3"}


def test_all_null_revenue_sums_to_zero_and_zero_revenue_margin_is_null(spark):
    lines = [line("SO-1", ts(2016), total=None), line("SO-2", ts(2016), total=0.0, cost=0.0, prod=11)]
    lines_df = sales.analysis_lines(sales.sales_fact(make_tables(spark, lines)))
    by_product = {r["product_name"]: r["revenue"] for r in sales_reports.top_products(lines_df).collect()}
    assert by_product == {"Widget": 0.0, "Gadget": 0.0}
    margins = [r["profit_margin"] for r in lines_df.collect()]
    assert margins == [None, None]


def test_order_with_zero_quantity_is_left_out_of_aov(spark):
    lines = [line("SO-1", ts(2016), qty=0), line("SO-2", ts(2016), qty=2, total=30.0)]
    aov = sales_reports.order_aov(sales.analysis_lines(sales.sales_fact(make_tables(spark, lines)))).collect()
    assert [(r["order_number"], r["aov"]) for r in aov] == [("SO-2", 15.0)]


def test_top_k_ties_break_by_key_and_nulls_sort_last(spark):
    rows = [(f"p{i:02d}", 5.0) for i in range(12)] + [("zz", None)]
    df = spark.createDataFrame(rows, "name string, v double")
    top = relational.top_k(df, "v", 10, "name").collect()
    assert [r["name"] for r in top] == [f"p{i:02d}" for i in range(10)]
    bottom = relational.bottom_k(df, "v", 13, "name").collect()
    assert bottom[-1]["name"] == "zz" and bottom[-1]["rank"] == 13


def test_compact_labels(spark):
    df = spark.createDataFrame([(2500.0,), (999999.0,), (999999.6,), (1000000.0,), (-5000.0,), (None,),
                                (2.5e9,), (12.5,)], "x double")
    labels = [r[0] for r in df.select(format_compact("x")).collect()]
    assert labels == ["$2K", "$1000K", "$1000K", "$1.00M", "$-5000", None, "$2.50B", "$12"]


def test_currency_label(spark):
    df = spark.createDataFrame([(2284.375,), (-1234.5,), (1234567.891,)], "x double")
    assert [r[0] for r in df.select(format_currency("x")).collect()] == ["$2,284.38", "$-1,234.50", "$1,234,567.89"]


def test_money_sum_is_exact_and_zero_when_all_null(spark):
    df = spark.createDataFrame([(0.1,), (0.2,), (None,)], "x double")
    assert df.agg(money_sum("x")).first()[0] == 0.3
    empty = spark.createDataFrame([(None,)], "x double")
    assert empty.agg(money_sum("x")).first()[0] == 0.0
    # Made-up values without a decimal form: skipped like missing ones.
    odd = spark.createDataFrame([(float("nan"),), (1.25,), (float("inf"),)], "x double")
    assert odd.agg(money_sum("x")).first()[0] == 1.25


def test_seasonality_reports_month_without_lines_as_null(spark):
    lines = [line(f"SO-{m}", ts(2015, m)) for m in range(1, 13) if m != 3]
    report = sales_reports.seasonality(sales.analysis_lines(sales.sales_fact(make_tables(spark, lines))))
    by_month = {r["month_no"]: (r["month_name"], r["revenue"]) for r in report.collect()}
    assert len(by_month) == 12 and by_month[3] == ("March", None) and by_month[1] == ("January", 10.0)


def test_release_year_and_owner_midpoint(spark):
    df = spark.createDataFrame(
        [("Aug 5, 2016", "0 - 20000"), ("Mar 2011", "20000 - 50000"), ("Coming soon", "n/a"),
         ("TBA", None), (None, "1 - 2"), ("aug 5, 2016", "5 -6")],
        "d string, o string")
    rows = df.select(release_year("d").alias("y"), owners_midpoint("o").alias("m")).collect()
    assert [r["y"] for r in rows] == [2016, 2011, None, None, None, None]
    assert [r["m"] for r in rows] == [10000.0, 35000.0, None, None, 1.5, None]


def test_game_measures_count_each_app_once(spark):
    cols = ("app_id bigint, name string, price double, genres string, categories string, estimated_owners string, "
            "release_date string, windows boolean, mac boolean, linux boolean, peak_ccu bigint, "
            "positive bigint, negative bigint, average_playtime_forever bigint")
    row = (1, "A", 0.0, "Action, RPG,Action", "None", "0 - 10", "May 2010", True, None, False, 5, 90, 10, 0)
    copy = row
    other = (2, "B", 9.99, None, ",Single-player", "10 - 20", "Jun 1, 2010", True, True, None, 7, 1, 1, 30)
    df = spark.createDataFrame([row, copy, other], cols)
    kpi = games.kpi_card(df).first()
    assert (kpi["total_games"], kpi["total_owners"], kpi["free_pct"]) == (2, 20.0, 50.0)
    assert abs(kpi["avg_price"] - 4.995) < 1e-12
    genres = {r["genre"]: r["n_games"] for r in games.top_genres(df).collect()}
    assert genres == {"Action": 1, "RPG": 1}
    cats = {r["category"]: r["n_games"] for r in games.top_categories(df).collect()}
    assert cats == {"Single-player": 1}
    split = {r["platform"]: r["n_games"] for r in games.platform_split(df).collect()}
    assert split == {"windows": 2, "mac": 1, "linux": 0}
    bands = {r["band"]: r["n_games"] for r in games.price_bands(df).collect()}
    assert bands == {"free": 1, "under 5": 0, "5-10": 1, "10-20": 0, "20-40": 0, "40+": 0}


def test_header_shift_moves_names_right(spark):
    df = spark.createDataFrame([(7, "x", 1.5)], "app_id bigint, name string, price double")
    out = games.literal_header_shift(df)
    assert out.columns == ["app_id", "name", "price"]
    assert tuple(out.first()) == (7, 7, "x")


def test_profit_cost_basis(spark):
    df = spark.createDataFrame([(100.0, 10.0, 3), (0.0, 1.0, 1)], "revenue double, cost double, order_quantity bigint")
    given = [(r["profit"], r["profit_margin"]) for r in sales.with_profit(df).collect()]
    per_unit = [(r["profit"], r["profit_margin"]) for r in sales.with_profit(df, "per_unit").collect()]
    assert given == [(90.0, 90.0), (-1.0, None)]
    assert per_unit == [(70.0, 70.0), (-1.0, None)]
    with pytest.raises(ValueError):
        sales.with_profit(df, "per_line")


def test_a_missing_source_column_is_an_error(spark, tmp_path):
    from ledgerlens.sources.tables import read_table

    spark.range(3).withColumnRenamed("id", "customer_no").write.parquet(str(tmp_path / "customers.parquet"))
    with pytest.raises(ValueError, match="customer_index, customer_names"):
        read_table(spark, str(tmp_path), "customers")


def test_a_bad_workbook_cell_is_an_error(spark):
    from ledgerlens.sources.workbook import typed_sheet

    sheet = spark.createDataFrame([("12",), (None,), ("12x",)], "Amount string")
    with pytest.raises(Exception, match="not a bigint: 12x"):
        typed_sheet(sheet, [("Amount", "amount", "bigint")]).collect()


def test_concentration_of_very_large_revenue(spark):
    from ledgerlens.plans.sales_reports import concentration

    lines = spark.createDataFrame([("a", 3e17), ("b", 1e17)], "channel string, revenue double")
    row = concentration(lines, ["channel"]).first()
    assert row["hhi"] == pytest.approx(0.625)


def test_small_order_counts_are_estimated_exactly(spark):
    from pyspark.sql import functions as F

    from ledgerlens.plans.sales_reports import state_orders_approx

    orders = spark.range(5000).select(
        F.col("id").cast("string").alias("state_code"), F.lit(1.0).alias("revenue"),
        F.explode(F.transform(F.sequence(F.lit(0), F.col("id") % 10), lambda i: F.concat_ws("-", "id", i))).alias("order_number"),
    )
    exact = F.col("state_code").cast("int") % 10 + 1
    assert state_orders_approx(orders).where(F.abs(F.col("approx_order_count") - exact) > 0.05 * exact).count() == 0
