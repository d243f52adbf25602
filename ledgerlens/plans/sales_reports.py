"""Sales reports over the analysis lines.

Each report is a function of the analysis-lines DataFrame (see
``plans.sales.analysis_lines``) and returns a small result DataFrame. Groups
are taken exactly as stored: a lower-cased or space-padded value is a group of
its own, and null keys are left out. Money is summed exactly (decimal) and
returned as double. Rankings break ties by the key, ascending, and put nulls
last.

The ``*_SQL`` constants state each report in DuckDB SQL over the six source
tables; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.scalar import (
    format_percent,
    MONTH_NAMES, count_sum, format_compact, format_currency, in_years, money_mean, money_sum,
    money_total, month_name, month_period, percent, round_even, steady_mean,
)
from ledgerlens.operators import stats
from ledgerlens.operators.numeric import correlations as correlation_matrix
from ledgerlens.operators.relational import ranked, with_share
from ledgerlens.plans.sales import ANALYSIS_COLUMNS, ANALYSIS_LINES_CTE
from ledgerlens.session import materialize

STATE_K = 10


def monthly_revenue(lines: DataFrame) -> DataFrame:
    """Revenue per calendar month (first day), null dates left out."""
    return (
        lines.filter(F.col("order_date").isNotNull())
        .groupBy(month_period("order_date").alias("month"))
        .agg(money_sum("revenue").alias("revenue"))
    )


MONTHLY_REVENUE_SQL = ANALYSIS_LINES_CTE + """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
       CAST(coalesce(sum(CAST(revenue AS DECIMAL(38,10))), 0) AS DOUBLE) AS revenue
FROM analysis_lines WHERE order_date IS NOT NULL GROUP BY 1
"""


def seasonality(lines: DataFrame, lo: int = 2014, hi: int = 2017) -> DataFrame:
    """Revenue per month of the year pooled over years lo..hi; always 12 rows.

    A month with lines but no revenue values gives 0; a month with no lines
    at all gives null.
    """
    spark = lines.sparkSession
    sums = (
        lines.filter(in_years("order_date", lo, hi))
        .groupBy(F.month("order_date").alias("month_no"))
        .agg(money_sum("revenue").alias("revenue"))
    )
    months = spark.createDataFrame(
        [(i + 1, name) for i, name in enumerate(MONTH_NAMES)], "month_no int, month_name string"
    )
    return months.join(sums, "month_no", "left").select("month_no", "month_name", "revenue")


SEASONALITY_SQL = ANALYSIS_LINES_CTE + """,
months AS (
  SELECT m AS month_no, monthname(make_date(2000, m, 1)) AS month_name FROM range(1, 13) t(m)
),
sums AS (
  SELECT month(order_date) AS month_no,
         CAST(coalesce(sum(CAST(revenue AS DECIMAL(38,10))), 0) AS DOUBLE) AS revenue
  FROM analysis_lines
  WHERE order_date >= TIMESTAMP '2014-01-01' AND order_date < TIMESTAMP '2018-01-01'
  GROUP BY 1
)
SELECT CAST(m.month_no AS INTEGER) AS month_no, m.month_name, s.revenue
FROM months m LEFT JOIN sums s ON m.month_no = s.month_no
"""


def _revenue_by(lines: DataFrame, key: str) -> DataFrame:
    return (
        lines.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(money_sum("revenue").alias("revenue"))
    )


def top_products(lines: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the highest revenue, with a compact money label."""
    top = ranked(_revenue_by(lines, "product_name"), [("revenue", True), ("product_name", False)], k)
    return top.select("rank", "product_name", "revenue", format_compact("revenue").alias("label"))


def _revenue_sql(key: str) -> str:
    return f"""SELECT {key}, CAST(coalesce(sum(CAST(revenue AS DECIMAL(38,10))), 0) AS DOUBLE) AS revenue
FROM analysis_lines WHERE {key} IS NOT NULL GROUP BY {key}"""


def _compact_label_sql(x: str) -> str:
    return f"""CASE WHEN {x} IS NULL THEN NULL
  WHEN {x} >= 1e9 THEN '$' || printf('%.2f', {x} / 1e9) || 'B'
  WHEN {x} >= 1e6 THEN '$' || printf('%.2f', {x} / 1e6) || 'M'
  WHEN {x} >= 1e3 THEN '$' || printf('%.0f', {x} / 1e3) || 'K'
  ELSE '$' || printf('%.0f', {x}) END"""


TOP_PRODUCTS_SQL = ANALYSIS_LINES_CTE + f""",
g AS ({_revenue_sql('product_name')})
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, product_name) AS INTEGER) AS rank,
       product_name, revenue, {_compact_label_sql('revenue')} AS label
FROM g ORDER BY revenue DESC NULLS LAST, product_name LIMIT 10
"""


def channel_mix(lines: DataFrame) -> DataFrame:
    """Revenue and share of total per channel, largest first."""
    grouped = materialize(
        lines.filter(F.col("channel").isNotNull())
        .groupBy("channel")
        .agg(money_total("revenue").alias("revenue_exact"))
    )
    withtotal = with_share(grouped, "revenue_exact", "share_pct", "total_exact")
    out = withtotal.select(
        "channel",
        format_compact(F.col("revenue_exact").cast("double")).alias("label"),
        F.col("revenue_exact").cast("double").alias("revenue"),
        percent(F.col("revenue_exact").cast("double"), F.col("total_exact").cast("double")).alias("share_pct"),
        F.col("total_exact").cast("double").alias("total_revenue"),
    )
    return ranked(materialize(out), [("revenue", True), ("channel", False)], stored=True)


CHANNEL_MIX_SQL = ANALYSIS_LINES_CTE + f""",
g AS ({_revenue_sql('channel')}),
t AS (SELECT CAST(sum(CAST(revenue AS DECIMAL(38,10))) AS DOUBLE) AS total_revenue
      FROM analysis_lines WHERE channel IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, channel) AS INTEGER) AS rank,
       channel, {_compact_label_sql('revenue')} AS label, revenue,
       revenue / nullif(total_revenue, 0) * 100 AS share_pct, total_revenue
FROM g, t
"""


def order_aov(lines: DataFrame) -> DataFrame:
    """Per order: revenue, quantity and average order value (revenue / quantity).

    Orders with total quantity 0 or less are removed.
    """
    orders = lines.groupBy("order_number").agg(
        money_sum("revenue").alias("revenue"), count_sum("order_quantity").alias("order_quantity")
    )
    return (
        orders.filter(F.col("order_quantity") > 0)
        .withColumn("aov", F.col("revenue") / F.col("order_quantity").cast("double"))
        .filter(F.col("aov").isNotNull())
    )


ORDER_AOV_CTE = ANALYSIS_LINES_CTE + """,
orders AS (
  SELECT order_number,
         CAST(coalesce(sum(CAST(revenue AS DECIMAL(38,10))), 0) AS DOUBLE) AS revenue,
         CAST(coalesce(sum(order_quantity), 0) AS BIGINT) AS order_quantity
  FROM analysis_lines GROUP BY order_number
),
order_aov AS (
  SELECT order_number, revenue, order_quantity, revenue / CAST(order_quantity AS DOUBLE) AS aov
  FROM orders WHERE order_quantity > 0
)"""

ORDER_AOV_SQL = ORDER_AOV_CTE + "\nSELECT * FROM order_aov"

HISTOGRAM_BINS = 50


def aov_histogram(lines: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Average order value in equal-width bins, with the mean AOV on every row."""
    aov = materialize(order_aov(lines).select("aov"))
    m = stats.moments(aov, "aov")
    h = stats.histogram(aov, "aov", bins, m["min"], m["max"])
    return h.select(
        "bin", "lo", "hi", F.col("n").alias("n_orders"), F.lit(m["mean"]).cast("double").alias("mean_aov")
    )


AOV_HISTOGRAM_SQL = ORDER_AOV_CTE + """,
b AS (
  SELECT CASE WHEN min(aov) = max(aov) THEN min(aov) - 0.5 ELSE min(aov) END AS lo0,
         CASE WHEN min(aov) = max(aov) THEN max(aov) + 0.5 ELSE max(aov) END AS hi0,
         avg(aov) AS mean_aov
  FROM order_aov
),
w AS (SELECT lo0, (hi0 - lo0) / 50 AS width, mean_aov FROM b),
counted AS (
  SELECT CAST(least(floor((aov - lo0) / width), 49) AS INTEGER) AS bin, count(*) AS n
  FROM order_aov, w GROUP BY 1
)
SELECT CAST(r.bin AS INTEGER) AS bin, lo0 + r.bin * width AS lo, lo0 + (r.bin + 1) * width AS hi,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n_orders, mean_aov
FROM (SELECT CAST(range AS INTEGER) AS bin FROM range(50)) r CROSS JOIN w
LEFT JOIN counted c ON c.bin = r.bin
"""


def aov_density(lines: DataFrame, points: int = 200, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Kernel density of AOV on a 200-point grid, scaled to overlay the histogram.

    scaled_density = density x order count x histogram bin width.
    """
    aov = materialize(order_aov(lines).select("aov"))
    m = stats.moments(aov, "aov")
    density = stats.kde(aov, "aov", points, m)
    if not m["n"]:
        return density.select("i", "x", F.col("density").alias("scaled_density"))
    _, _, width = stats.histogram_edges(m["min"], m["max"], bins)
    return density.select(
        "i", "x", (F.col("density") * F.lit(float(m["n"])) * F.lit(width)).alias("scaled_density")
    )


def aov_stats(lines: DataFrame) -> DataFrame:
    """count, mean, std, min, quartiles and max of AOV, rounded half to even."""
    spark = lines.sparkSession
    aov = materialize(order_aov(lines).select("aov"))
    d = stats.describe(aov, "aov")
    row = [(d["n"], d["mean"], d["std"], d["min"], d["p25"], d["p50"], d["p75"], d["max"])]
    df = spark.createDataFrame(
        row, "n_orders bigint, mean double, std double, min double, p25 double, p50 double, p75 double, max double"
    )
    return df.select("n_orders", *[round_even(c, 2).alias(c) for c in ["mean", "std", "min", "p25", "p50", "p75", "max"]])


def mean_aov(lines: DataFrame) -> DataFrame:
    """Order count, mean AOV and its currency label such as ``$2,284.38``."""
    aov = order_aov(lines)
    return aov.agg(F.count(F.lit(1)).alias("n_orders"), steady_mean("aov").alias("mean_aov")).select(
        "n_orders", "mean_aov", format_currency("mean_aov").alias("label")
    )


MEAN_AOV_SQL = ORDER_AOV_CTE + """
SELECT count(*) AS n_orders, avg(aov) AS mean_aov,
       CASE WHEN avg(aov) IS NULL THEN NULL ELSE '$' || format('{:,.2f}', avg(aov)) END AS label
FROM order_aov
"""


def _states(lines: DataFrame) -> DataFrame:
    return (
        lines.filter(F.col("state_code").isNotNull())
        .groupBy("state_code")
        .agg(
            money_sum("revenue").alias("total_revenue"),
            F.count_distinct("order_number").alias("order_count"),
        )
    )


def top_states_revenue(lines: DataFrame, k: int = STATE_K) -> DataFrame:
    """The k state codes with the highest revenue, with their distinct orders."""
    return ranked(_states(lines), [("total_revenue", True), ("state_code", False)], k)


def top_states_orders(lines: DataFrame, k: int = STATE_K) -> DataFrame:
    """The k state codes with the most distinct orders, with their revenue."""
    return ranked(_states(lines), [("order_count", True), ("state_code", False)], k)


def bottom_states_revenue(lines: DataFrame, k: int = STATE_K) -> DataFrame:
    """The k state codes with the lowest revenue among those with sales."""
    return ranked(_states(lines), [("total_revenue", False), ("state_code", False)], k)


def bottom_states_orders(lines: DataFrame, k: int = STATE_K) -> DataFrame:
    """The k state codes with the fewest distinct orders."""
    return ranked(_states(lines), [("order_count", False), ("state_code", False)], k)


STATES_CTE = ANALYSIS_LINES_CTE + """,
states AS (
  SELECT state_code,
         CAST(coalesce(sum(CAST(revenue AS DECIMAL(38,10))), 0) AS DOUBLE) AS total_revenue,
         count(DISTINCT order_number) AS order_count
  FROM analysis_lines WHERE state_code IS NOT NULL GROUP BY state_code
)"""


def _states_ranked_sql(order: str) -> str:
    return STATES_CTE + f"""
SELECT CAST(row_number() OVER (ORDER BY {order}, state_code) AS INTEGER) AS rank,
       state_code, total_revenue, order_count
FROM states ORDER BY {order}, state_code LIMIT 10
"""


TOP_STATES_REVENUE_SQL = _states_ranked_sql("total_revenue DESC NULLS LAST")
TOP_STATES_ORDERS_SQL = _states_ranked_sql("order_count DESC NULLS LAST")
BOTTOM_STATES_REVENUE_SQL = _states_ranked_sql("total_revenue ASC NULLS LAST")
BOTTOM_STATES_ORDERS_SQL = _states_ranked_sql("order_count ASC NULLS LAST")


def state_orders_approx(lines: DataFrame, log_buckets: int = 12) -> DataFrame:
    """Exact revenue and a HyperLogLog distinct-order estimate per state code.

    The estimate keeps a fixed-size sketch per group instead of every order
    number, so it costs the same memory at any scale. Small counts are kept exactly;
    large ones are estimated with a standard error of about 1.3%.
    """
    return (
        lines.filter(F.col("state_code").isNotNull())
        .groupBy("state_code")
        .agg(
            money_sum("revenue").alias("total_revenue"),
            # The sketch leaves out empty texts, which are order numbers too.
            F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("#"), "order_number"), log_buckets)).alias("approx_order_count"),
        )
    )


def channel_margin(lines: DataFrame) -> DataFrame:
    """Revenue, cost, profit and margin (ratio of sums) per channel, rounded."""
    g = (
        lines.filter(F.col("channel").isNotNull())
        .groupBy("channel")
        .agg(money_total("revenue").alias("rev"), money_total("cost").alias("cst"))
        .select(
            "channel",
            F.col("rev").cast("double").alias("revenue"),
            F.col("cst").cast("double").alias("cost"),
            (F.col("rev") - F.col("cst")).cast("double").alias("total_profit"),
        )
        .withColumn("profit_margin", percent("total_profit", "revenue"))
    )
    r = ranked(g, [("profit_margin", True), ("channel", False)])
    return r.select(
        "rank", "channel",
        *[round_even(c, 2).alias(c) for c in ["revenue", "cost", "total_profit", "profit_margin"]],
    )


CHANNEL_MARGIN_SQL = ANALYSIS_LINES_CTE + """,
g AS (
  SELECT channel,
         coalesce(sum(CAST(revenue AS DECIMAL(38,10))), 0) AS rev,
         coalesce(sum(CAST(cost AS DECIMAL(38,10))), 0) AS cst
  FROM analysis_lines WHERE channel IS NOT NULL GROUP BY channel
),
m AS (
  SELECT channel, CAST(rev AS DOUBLE) AS revenue, CAST(cst AS DOUBLE) AS cost,
         CAST(rev - cst AS DOUBLE) AS total_profit,
         CAST(rev - cst AS DOUBLE) / nullif(CAST(rev AS DOUBLE), 0) * 100 AS profit_margin
  FROM g
)
SELECT CAST(row_number() OVER (ORDER BY profit_margin DESC NULLS LAST, channel) AS INTEGER) AS rank,
       channel, round_even(revenue, 2) AS revenue, round_even(cost, 2) AS cost,
       round_even(total_profit, 2) AS total_profit, round_even(profit_margin, 2) AS profit_margin
FROM m
"""


def region_revenue(lines: DataFrame) -> DataFrame:
    """Revenue per sales region, all regions, largest first, with a label."""
    r = ranked(_revenue_by(lines, "region"), [("revenue", True), ("region", False)])
    return r.select("rank", "region", format_compact("revenue").alias("label"), "revenue")


REGION_REVENUE_SQL = ANALYSIS_LINES_CTE + f""",
g AS ({_revenue_sql('region')})
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, region) AS INTEGER) AS rank,
       region, {_compact_label_sql('revenue')} AS label, revenue
FROM g
"""


def top_products_profit(lines: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the highest mean profit per line."""
    g = (
        lines.filter(F.col("product_name").isNotNull())
        .groupBy("product_name")
        .agg(money_mean("profit").alias("avg_profit"))
    )
    return ranked(g, [("avg_profit", True), ("product_name", False)], k)


TOP_PRODUCTS_PROFIT_SQL = ANALYSIS_LINES_CTE + """,
g AS (SELECT product_name, CAST(avg(CAST(profit AS DECIMAL(38,10))) AS DOUBLE) AS avg_profit FROM analysis_lines
      WHERE product_name IS NOT NULL GROUP BY product_name)
SELECT CAST(row_number() OVER (ORDER BY avg_profit DESC NULLS LAST, product_name) AS INTEGER) AS rank,
       product_name, avg_profit
FROM g ORDER BY avg_profit DESC NULLS LAST, product_name LIMIT 10
"""


def customer_revenue_margin(lines: DataFrame) -> DataFrame:
    """Per customer name: total revenue and the unweighted mean line margin."""
    return (
        lines.filter(F.col("customer_name").isNotNull())
        .groupBy("customer_name")
        .agg(money_sum("revenue").alias("revenue"), steady_mean("profit_margin").alias("profit_margin"))
    )


CUSTOMER_REVENUE_MARGIN_SQL = ANALYSIS_LINES_CTE + """
SELECT customer_name, CAST(coalesce(sum(CAST(revenue AS DECIMAL(38,10))), 0) AS DOUBLE) AS revenue,
       avg(profit_margin) AS profit_margin
FROM analysis_lines WHERE customer_name IS NOT NULL GROUP BY customer_name
"""

CORRELATION_COLUMNS = ["order_quantity", "unit_price", "revenue", "cost", "profit"]


def correlations(lines: DataFrame) -> DataFrame:
    """Pearson correlation matrix (25 ordered pairs) of quantity, price, revenue, cost, profit."""
    return correlation_matrix(lines, CORRELATION_COLUMNS)


def _corr_sql() -> str:
    parts = []
    for a in CORRELATION_COLUMNS:
        for b in CORRELATION_COLUMNS:
            both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
            r = (f"covar_samp({a}, {b}) FILTER (WHERE {both}) / nullif(stddev_samp({a}) FILTER (WHERE {both})"
                 f" * stddev_samp({b}) FILTER (WHERE {both}), 0)")
            if a == b:
                r = f"CASE WHEN ({r}) IS NULL THEN NULL ELSE 1.0 END"
            parts.append(f"SELECT '{a}' AS col_a, '{b}' AS col_b, CAST({r} AS DOUBLE) AS r FROM analysis_lines")
    return ANALYSIS_LINES_CTE + "\n" + "\nUNION ALL\n".join(parts)


CORRELATIONS_SQL = _corr_sql()


def budget_vs_actual(lines: DataFrame, year: int = 2017) -> DataFrame:
    """Each product's revenue in the budget year against its budget.

    The budget is carried on every line of the year, so it is taken once per
    product (the largest non-null value), never summed over lines.
    """
    g = (
        lines.filter(in_years("order_date", year, year) & F.col("product_name").isNotNull())
        .groupBy("product_name")
        .agg(money_sum("revenue").alias("actual"), F.max("budget").alias("budget"))
    )
    return g.select(
        "product_name", "actual", "budget",
        (F.col("actual") - F.col("budget")).alias("variance"),
        percent("actual", "budget").alias("attainment_pct"),
    )


BUDGET_VS_ACTUAL_SQL = ANALYSIS_LINES_CTE + """,
g AS (
  SELECT product_name, CAST(coalesce(sum(CAST(revenue AS DECIMAL(38,10))), 0) AS DOUBLE) AS actual,
         max(budget) AS budget
  FROM analysis_lines
  WHERE order_date >= TIMESTAMP '2017-01-01' AND order_date < TIMESTAMP '2018-01-01'
    AND product_name IS NOT NULL
  GROUP BY product_name
)
SELECT product_name, actual, budget, actual - budget AS variance,
       actual / nullif(budget, 0) * 100 AS attainment_pct
FROM g
"""


def order_outliers(lines: DataFrame, k: float = 1.5) -> DataFrame:
    """Orders whose revenue lies more than k interquartile ranges outside the quartiles.

    Quartiles are exact (linear interpolation) and computed without
    gathering the orders into one task; the fences are then applied as
    literals in a plain filter.
    """
    orders = materialize(lines.groupBy("order_number").agg(money_sum("revenue").alias("revenue")))
    flagged, fences = stats.iqr_outliers(orders, "revenue", k)
    if not fences:
        return lines.sparkSession.createDataFrame(
            [], "order_number string, revenue double, side string, q1 double, q3 double, "
                "lower_fence double, upper_fence double"
        )
    return flagged.select(
        "order_number", "revenue", "side",
        *[F.lit(fences[c]).cast("double").alias(c) for c in ["q1", "q3", "lower_fence", "upper_fence"]],
    )


ORDER_OUTLIERS_SQL = ANALYSIS_LINES_CTE + """,
orders AS (
  SELECT order_number, CAST(coalesce(sum(CAST(revenue AS DECIMAL(38,10))), 0) AS DOUBLE) AS revenue
  FROM analysis_lines GROUP BY order_number
),
q AS (SELECT quantile_cont(revenue, 0.25) AS q1, quantile_cont(revenue, 0.75) AS q3 FROM orders),
f AS (SELECT q1, q3, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT o.order_number, o.revenue,
       CASE WHEN o.revenue < f.lower_fence THEN 'low' ELSE 'high' END AS side,
       f.q1, f.q3, f.lower_fence, f.upper_fence
FROM orders o, f
WHERE o.revenue < f.lower_fence OR o.revenue > f.upper_fence
"""

CONCENTRATION_DIMENSIONS = ["customer_name", "product_name", "state_code", "channel"]

# Exact type for sums of squared revenues (up to 10^16 per group).
SQUARE_SHARE_TYPE = "decimal(38,20)"


def concentration(lines: DataFrame, dims: list[str] | None = None, k: int = 10) -> DataFrame:
    """Group count, top-k revenue share and Herfindahl index per dimension.

    One scan feeds every dimension: each line is expanded into one
    (dimension, value) row per dimension and grouped once; the grouped table
    is stored, and the totals and per-dimension top-k plans read it. The
    index is the sum of the groups' squared shares.
    """
    dims = dims or CONCENTRATION_DIMENSIONS
    pairs = F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dims
    ])
    # Stored once: the totals and the per-dimension top-k both read it, so the
    # lines are scanned a single time.
    grouped = materialize(
        lines.select(F.explode(pairs).alias("p"), "revenue")
        .filter(F.col("p.value").isNotNull())
        .groupBy(F.col("p.dimension").alias("dimension"), F.col("p.value").alias("value"))
        .agg(money_total("revenue").alias("rev"))
    )
    totals = grouped.groupBy("dimension").agg(
        F.count(F.lit(1)).alias("n_groups"),
        F.sum("rev").alias("total"),
    )
    share = F.try_divide(F.col("rev").cast("double"), F.col("total").cast("double"))
    # One row per dimension is broadcast. Squares are summed as exact decimals,
    # so the index does not depend on the order the groups are added in.
    squares = grouped.join(F.broadcast(totals.select("dimension", "total")), "dimension").groupBy("dimension").agg(
        F.sum((share * share).cast(SQUARE_SHARE_TYPE)).cast("double").alias("hhi")
    )
    tops = None
    for d in dims:
        t = (
            grouped.filter(F.col("dimension") == d)
            .orderBy(F.desc("rev"), F.asc("value"))
            .limit(k)
            .groupBy("dimension")
            .agg(F.sum("rev").alias("top"))
        )
        tops = t if tops is None else tops.unionByName(t)
    joined = totals.join(tops, "dimension", "left").join(squares, "dimension")
    total = F.col("total").cast("double")
    return joined.select(
        "dimension",
        F.col("n_groups").cast("bigint").alias("n_groups"),
        F.when(total != 0, F.col("top").cast("double") / total * 100).alias("top_ten_share_pct"),
        F.when(total != 0, F.col("hhi")).alias("hhi"),
    )


def _concentration_sql() -> str:
    parts = []
    for d in CONCENTRATION_DIMENSIONS:
        parts.append(f"""SELECT '{d}' AS dimension, count(*) AS n_groups,
  CAST((SELECT sum(r) FROM (SELECT r FROM g_{d} ORDER BY r DESC, v LIMIT 10)) AS DOUBLE)
    / nullif(CAST(sum(r) AS DOUBLE), 0) * 100 AS top_ten_share_pct,
  CASE WHEN sum(r) = 0 THEN NULL ELSE sum(CAST(r AS DOUBLE) * CAST(r AS DOUBLE))
    / (CAST(sum(r) AS DOUBLE) * CAST(sum(r) AS DOUBLE)) END AS hhi
FROM g_{d}""")
    ctes = ",\n".join(
        f"g_{d} AS (SELECT {d} AS v, coalesce(sum(CAST(revenue AS DECIMAL(38,10))), 0) AS r "
        f"FROM analysis_lines WHERE {d} IS NOT NULL GROUP BY {d})"
        for d in CONCENTRATION_DIMENSIONS
    )
    return ANALYSIS_LINES_CTE + ",\n" + ctes + "\n" + "\nUNION ALL\n".join(parts)


CONCENTRATION_SQL = _concentration_sql()


def product_warehouse(lines: DataFrame) -> DataFrame:
    """Revenue, profit and quantity per (warehouse, product)."""
    return (
        lines.filter(F.col("warehouse_code").isNotNull() & F.col("product_name").isNotNull())
        .groupBy("warehouse_code", "product_name")
        .agg(
            money_sum("revenue").alias("revenue"),
            money_sum("profit").alias("profit"),
            count_sum("order_quantity").alias("quantity"),
        )
    )


PRODUCT_WAREHOUSE_SQL = ANALYSIS_LINES_CTE + """
SELECT warehouse_code, product_name,
       CAST(coalesce(sum(CAST(revenue AS DECIMAL(38,10))), 0) AS DOUBLE) AS revenue,
       CAST(coalesce(sum(CAST(profit AS DECIMAL(38,10))), 0) AS DOUBLE) AS profit,
       CAST(coalesce(sum(order_quantity), 0) AS BIGINT) AS quantity
FROM analysis_lines WHERE warehouse_code IS NOT NULL AND product_name IS NOT NULL
GROUP BY warehouse_code, product_name
"""


def geo_customers(lines: DataFrame) -> DataFrame:
    """Revenue, distinct customers and distinct orders per (region, state)."""
    return (
        lines.filter(F.col("region").isNotNull() & F.col("state").isNotNull())
        .groupBy("region", "state")
        .agg(
            money_sum("revenue").alias("revenue"),
            F.count_distinct("customer_name").alias("n_customers"),
            F.count_distinct("order_number").alias("n_orders"),
        )
    )


GEO_CUSTOMERS_SQL = ANALYSIS_LINES_CTE + """
SELECT region, state,
       CAST(coalesce(sum(CAST(revenue AS DECIMAL(38,10))), 0) AS DOUBLE) AS revenue,
       count(DISTINCT customer_name) AS n_customers, count(DISTINCT order_number) AS n_orders
FROM analysis_lines WHERE region IS NOT NULL AND state IS NOT NULL
GROUP BY region, state
"""

APPROX_QUANTILES = [0.25, 0.5, 0.75, 0.9, 0.99]


def aov_quantiles_approx(lines: DataFrame, probs: list[float] | None = None,
                         accuracy: int = 10_000) -> DataFrame:
    """Approximate AOV quantiles (rank error at most n / accuracy) and the exact order count.

    One pass with a mergeable quantile sketch; memory depends on the
    accuracy, not on the number of orders.
    """
    probs = probs or APPROX_QUANTILES
    aov = order_aov(lines)
    s = aov.agg(
        F.percentile_approx("aov", probs, accuracy).alias("v"), F.count(F.lit(1)).alias("n")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in probs]).alias("q"), F.col("v").alias("value"))
    return s.select(F.explode(pairs).alias("p"), "n").select(
        F.col("p.q").alias("q"), F.col("p.value").alias("value"), F.col("n").cast("bigint").alias("n_orders")
    )


def yearly_revenue_growth(lines: DataFrame) -> DataFrame:
    """Revenue per calendar year with the change against the previous year."""
    yearly = (
        lines.filter(F.col("order_date").isNotNull())
        .groupBy(F.year("order_date").alias("year"))
        .agg(money_sum("revenue").alias("revenue"))
    )
    by_year = Window.orderBy("year")  # one row per calendar year
    adjacent = F.lag("year").over(by_year) == F.col("year") - 1
    return yearly.withColumn("prev_revenue", F.when(adjacent, F.lag("revenue").over(by_year))).select(
        "year", "revenue", "prev_revenue",
        F.try_divide(F.col("revenue") - F.col("prev_revenue"), F.col("prev_revenue")) * 100,
    ).toDF("year", "revenue", "prev_revenue", "growth_pct")


YEARLY_REVENUE_GROWTH_SQL = ANALYSIS_LINES_CTE + """,
y AS (SELECT CAST(year(order_date) AS INTEGER) AS year,
             CAST(coalesce(sum(CAST(revenue AS DECIMAL(38,10))), 0) AS DOUBLE) AS revenue
      FROM analysis_lines WHERE order_date IS NOT NULL GROUP BY 1)
SELECT y.year, y.revenue, p.revenue AS prev_revenue,
       (y.revenue - p.revenue) / nullif(p.revenue, 0) * 100 AS growth_pct
FROM y LEFT JOIN y p ON p.year = y.year - 1
"""


def years_present(lines: DataFrame) -> DataFrame:
    """Order years left in the lines with their line counts and the overall line count."""
    by_year = lines.groupBy(F.year("order_date").alias("year")).agg(F.count(F.lit(1)).alias("n_lines"))
    # One row per calendar year (plus one for null dates): a bounded list.
    with_total = by_year.withColumn("total_lines", F.sum("n_lines").over(Window.partitionBy()))
    return with_total.filter(F.col("year").isNotNull()).select(
        "year", F.col("n_lines").cast("bigint"), F.col("total_lines").cast("bigint")
    )


YEARS_PRESENT_SQL = ANALYSIS_LINES_CTE + """
SELECT CAST(year(order_date) AS INTEGER) AS year, count(*) AS n_lines,
       (SELECT count(*) FROM analysis_lines) AS total_lines
FROM analysis_lines WHERE order_date IS NOT NULL GROUP BY 1
"""


def fact_preview(lines: DataFrame, n: int = 5) -> DataFrame:
    """The first n lines ordered by order number, then every column in table order."""
    cols = [c for c, _ in ANALYSIS_COLUMNS]
    return ranked(lines.select(*cols), [(c, False) for c in cols], n, "position")


FACT_PREVIEW_SQL = ANALYSIS_LINES_CTE + f"""
SELECT CAST(row_number() OVER (ORDER BY {', '.join(c + ' ASC NULLS LAST' for c, _ in ANALYSIS_COLUMNS)}) AS INTEGER)
         AS position, *
FROM analysis_lines
ORDER BY {', '.join(c + ' ASC NULLS LAST' for c, _ in ANALYSIS_COLUMNS)}
LIMIT 5
"""


def revenue_driver_regression(lines: DataFrame) -> DataFrame:
    """Least-squares fit of line revenue on quantity and unit price."""
    return stats.ols_fit(lines, "revenue", "order_quantity", "unit_price")


def customer_segments(lines: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Customer segments by revenue and mean profit margin (k-means on scaled features).

    Customers are the groups of :func:`customer_revenue_margin`; those with no
    margin cannot be placed and are left out. Features are standardized so
    revenue does not swamp the margin; k-means runs distributed in Spark ML.
    Each customer gets its segment number, ordered by mean segment revenue
    (segment 0 earns most), plus its segment's size and mean measures.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    # k-means passes over its input once per iteration: store the customer
    # table once instead of re-running the joins and grouping each time.
    customers = materialize(customer_revenue_margin(lines).filter(F.col("profit_margin").isNotNull()))
    if customers.isEmpty():
        measures = [F.lit(0).alias("segment"), F.lit(0).cast("bigint").alias("segment_size"),
                    F.lit(0.0).alias("segment_mean_revenue"), F.lit(0.0).alias("segment_mean_margin")]
        return customers.select("customer_name", "revenue", "profit_margin", *measures)
    features = VectorAssembler(inputCols=["revenue", "profit_margin"], outputCol="raw").transform(customers)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(features).transform(features)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(scaled)
    assigned = model.transform(scaled).select("customer_name", "revenue", "profit_margin", "cluster")
    summary = assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("segment_size"),
        F.avg("revenue").alias("segment_mean_revenue"),
        F.avg("profit_margin").alias("segment_mean_margin"),
    )
    # At most k rows: numbering them in one task is bounded.
    order = Window.orderBy(F.desc("segment_mean_revenue"), F.asc("cluster"))
    summary = summary.withColumn("segment", (F.row_number().over(order) - 1).cast("int"))
    return assigned.join(F.broadcast(summary), "cluster").select(
        "customer_name", "revenue", "profit_margin", "segment", "segment_size",
        "segment_mean_revenue", "segment_mean_margin",
    )


def monthly_channel_revenue(lines: DataFrame) -> DataFrame:
    """Revenue per calendar month and channel (exact channel text), null dates
    and channels left out: the trend page's channel breakdown."""
    return (
        lines.filter(F.col("order_date").isNotNull() & F.col("channel").isNotNull())
        .groupBy(month_period("order_date").alias("month"), "channel")
        .agg(money_sum("revenue").alias("revenue"))
    )


MONTHLY_CHANNEL_REVENUE_SQL = ANALYSIS_LINES_CTE + """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, channel,
       CAST(coalesce(sum(CAST(revenue AS DECIMAL(38,10))), 0) AS DOUBLE) AS revenue
FROM analysis_lines WHERE order_date IS NOT NULL AND channel IS NOT NULL GROUP BY 1, 2
"""


def customer_order_frequency(lines: DataFrame) -> DataFrame:
    """Per customer name: distinct orders, first and last order day, and the
    mean number of days between its distinct order days (null with fewer
    than two), to tell repeat buyers from one-off ones."""
    day = F.to_date("order_date")
    g = (
        lines.filter(F.col("customer_name").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("customer_name")
        .agg(
            F.count_distinct("order_number").alias("n_orders"),
            F.min(day).alias("first_order"),
            F.max(day).alias("last_order"),
            F.count_distinct(day).alias("n_days"),
        )
    )
    gap = F.when(
        F.col("n_days") > 1,
        F.datediff("last_order", "first_order").cast("double") / (F.col("n_days") - 1).cast("double"),
    )
    return g.select("customer_name", "n_orders", "first_order", "last_order", gap.alias("mean_days_between"))


CUSTOMER_ORDER_FREQUENCY_SQL = ANALYSIS_LINES_CTE + """,
g AS (
  SELECT customer_name, count(DISTINCT order_number) AS n_orders,
         min(CAST(order_date AS DATE)) AS first_order, max(CAST(order_date AS DATE)) AS last_order,
         count(DISTINCT CAST(order_date AS DATE)) AS n_days
  FROM analysis_lines WHERE customer_name IS NOT NULL AND order_date IS NOT NULL GROUP BY 1
)
SELECT customer_name, n_orders, first_order, last_order,
       CASE WHEN n_days > 1 THEN CAST(date_diff('day', first_order, last_order) AS DOUBLE) / (n_days - 1) END
         AS mean_days_between
FROM g
"""


def channel_seasonality(lines: DataFrame, lo: int = 2014, hi: int = 2017) -> DataFrame:
    """Revenue per channel and month of the year, pooled over years lo..hi.

    One row per (channel, month) with at least one line; shows whether the
    channels peak in different months.
    """
    return (
        lines.filter(in_years("order_date", lo, hi) & F.col("channel").isNotNull())
        .groupBy("channel", F.month("order_date").alias("month_no"))
        .agg(money_sum("revenue").alias("revenue"))
        .select("channel", "month_no", month_name(F.make_date(F.lit(2000), "month_no", F.lit(1))).alias("month_name"),
                "revenue")
    )


CHANNEL_SEASONALITY_SQL = ANALYSIS_LINES_CTE + """
SELECT channel, CAST(month(order_date) AS INTEGER) AS month_no, monthname(order_date) AS month_name,
       CAST(coalesce(sum(CAST(revenue AS DECIMAL(38,10))), 0) AS DOUBLE) AS revenue
FROM analysis_lines
WHERE order_date >= TIMESTAMP '2014-01-01' AND order_date < TIMESTAMP '2018-01-01' AND channel IS NOT NULL
GROUP BY 1, 2, 3
"""


def product_lifecycle(lines: DataFrame) -> DataFrame:
    """Per product: first and last month sold, active months, and revenue in
    its first twelve months against its last twelve, to spot products in
    decline.

    The lines are summed per product and month first; everything else comes
    from that table, which has a few rows per product. ``trend_pct`` is last-year
    revenue against first-year revenue, null when the first year is 0.
    """
    dated = lines.filter(F.col("product_name").isNotNull() & F.col("order_date").isNotNull()).select(
        "product_name", month_period("order_date").alias("month"), "revenue"
    )
    monthly = dated.groupBy("product_name", "month").agg(money_total("revenue").alias("revenue"))
    product = Window.partitionBy("product_name")
    spanned = monthly.select(
        "product_name", "month", "revenue", F.min("month").over(product).alias("first_month"),
        F.max("month").over(product).alias("last_month"), F.count("month").over(product).alias("active_months"),
    )
    first_year = F.col("month") < F.add_months("first_month", 12)
    last_year = F.col("month") > F.add_months("last_month", -12)
    sums = spanned.groupBy("product_name", "first_month", "last_month", "active_months").agg(
        money_sum(F.when(first_year, F.col("revenue"))).alias("revenue_first_year"),
        money_sum(F.when(last_year, F.col("revenue"))).alias("revenue_last_year"),
    )
    trend = F.try_divide(F.col("revenue_last_year") - F.col("revenue_first_year"), F.col("revenue_first_year")) * 100
    return sums.select(
        "product_name", "first_month", "last_month", F.col("active_months").cast("bigint"),
        "revenue_first_year", "revenue_last_year", trend.alias("trend_pct"),
    )


PRODUCT_LIFECYCLE_SQL = ANALYSIS_LINES_CTE + """,
dated AS (SELECT product_name, CAST(date_trunc('month', order_date) AS DATE) AS month, revenue
          FROM analysis_lines WHERE product_name IS NOT NULL AND order_date IS NOT NULL),
span AS (SELECT product_name, min(month) AS first_month, max(month) AS last_month,
                count(DISTINCT month) AS active_months FROM dated GROUP BY 1),
s AS (
  SELECT d.product_name, s.first_month, s.last_month, s.active_months,
         CAST(coalesce(sum(CAST(CASE WHEN d.month < s.first_month + INTERVAL 12 MONTH THEN d.revenue END
                                AS DECIMAL(38,10))), 0) AS DOUBLE) AS revenue_first_year,
         CAST(coalesce(sum(CAST(CASE WHEN d.month > s.last_month - INTERVAL 12 MONTH THEN d.revenue END
                                AS DECIMAL(38,10))), 0) AS DOUBLE) AS revenue_last_year
  FROM dated d JOIN span s ON d.product_name = s.product_name
  GROUP BY 1, 2, 3, 4
)
SELECT product_name, first_month, last_month, active_months, revenue_first_year, revenue_last_year,
       (revenue_last_year - revenue_first_year) / nullif(revenue_first_year, 0) * 100 AS trend_pct
FROM s
"""


def warehouse_channel_mix(lines: DataFrame) -> DataFrame:
    """Revenue per warehouse and channel, with the channel's share of its warehouse's revenue."""
    grouped = (
        lines.filter(F.col("warehouse_code").isNotNull() & F.col("channel").isNotNull())
        .groupBy("warehouse_code", "channel")
        .agg(money_total("revenue").alias("exact"))
    )
    total = F.sum("exact").over(Window.partitionBy("warehouse_code"))
    shares = grouped.select(
        "warehouse_code", "channel", F.col("exact").cast("double").alias("revenue"),
        percent(F.col("exact").cast("double"), total.cast("double")).alias("share_pct"),
    )
    return shares.withColumn("share_label", format_percent(F.bround("share_pct", 1)))


WAREHOUSE_CHANNEL_MIX_SQL = ANALYSIS_LINES_CTE + """,
g AS (SELECT warehouse_code, channel, coalesce(sum(CAST(revenue AS DECIMAL(38,10))), 0) AS exact
      FROM analysis_lines WHERE warehouse_code IS NOT NULL AND channel IS NOT NULL GROUP BY 1, 2),
s AS (SELECT warehouse_code, channel, CAST(exact AS DOUBLE) AS revenue,
             CAST(exact AS DOUBLE) / nullif(CAST(sum(exact) OVER (PARTITION BY warehouse_code) AS DOUBLE), 0) * 100
               AS share_pct
      FROM g)
SELECT *, printf('%.1f%%', round_even(share_pct, 1)) AS share_label FROM s
"""
