"""Analyses for checking, explaining and planning sales.

``audit`` shows what is wrong with the order lines before anyone reports on
them. The others work on the analysis lines: why revenue changed, what each
product will sell next year, what is bought together, and how demand responds
to price. Lines are summed per product and month or year first, so what is
modelled afterwards has a few rows per product whatever the number of lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.scalar import count_sum, in_years, money_sum, money_total, month_period, percent
from ledgerlens.plans.sales import ANALYSIS_LINES_CTE, STATE_TABLE_SQL, analysis_from_folder, state_lookup
from ledgerlens.session import materialize, new_run_dir
from ledgerlens.sources.tables import SalesTables, load_sales_tables

CHECKS = ["repeated", "no_date", "no_customer", "no_product", "no_place", "no_region", "wrong_total"]

# Largest difference between a line's total and quantity times price that counts as rounding.
TOTAL_TOLERANCE = 0.005

# The years a forecast is fitted on, and the year it is for.
FIRST_YEAR, LAST_YEAR, FORECAST_YEAR = 2014, 2017, 2018


def failing_lines(tables: SalesTables) -> DataFrame:
    """Order lines that fail a check, with the list of ``checks`` they fail.

    Equal lines are one row with their number of ``copies``: all of them fail
    the checks listed, but for ``repeated``, which the first copy passes.
    """
    lines = tables.order_lines.groupBy(*tables.order_lines.columns).agg(F.count(F.lit(1)).alias("copies"))
    customers = tables.customers.select("customer_index").distinct()
    products = tables.products.select("product_index").distinct()
    codes = state_lookup(tables.state_sheet).select("sheet_state_code").distinct()
    places = (
        tables.delivery_regions.join(codes, F.col("state_code") == F.col("sheet_state_code"), "left")
        .groupBy("id").agg(F.max(F.col("sheet_state_code").isNotNull()).alias("in_region"))
    )
    found = (
        lines.join(customers, F.col("customer_name_index") == F.col("customer_index"), "left")
        .join(products, F.col("product_description_index") == F.col("product_index"), "left")
        .join(places, F.col("delivery_region_index") == F.col("id"), "left")
    )
    difference = F.abs(F.col("line_total") - F.col("order_quantity") * F.col("unit_price"))
    failed = {
        "repeated": F.col("copies") > 1,
        "no_date": F.col("order_date").isNull(),
        "no_customer": F.col("customer_index").isNull(),
        "no_product": F.col("product_index").isNull(),
        "no_place": F.col("id").isNull(),
        "no_region": ~F.coalesce("in_region", F.lit(False)),
        "wrong_total": difference > TOTAL_TOLERANCE,
    }
    checks = F.array_compact(F.array(*[F.when(failed[name], name) for name in CHECKS]))
    return found.select(*lines.columns, checks.alias("checks")).where(F.size("checks") > 0)


def audit(order_lines: DataFrame, failing: DataFrame) -> DataFrame:
    """Failing lines, their revenue and its share of all revenue, one row per check."""
    each = failing.select("line_total", "copies", F.explode("checks").alias("check_name")).withColumn(
        "n", F.when(F.col("check_name") == "repeated", F.col("copies") - 1).otherwise(F.col("copies"))
    )
    exact = F.col("line_total").try_cast("decimal(26,8)") * F.col("n").cast("decimal(11,0)")
    sums = each.groupBy("check_name").agg(count_sum("n").alias("n_lines"), F.sum(exact).cast("double").alias("revenue"))
    names = order_lines.sparkSession.createDataFrame([(name,) for name in CHECKS], "check_name string")
    total = order_lines.select(money_sum("line_total")).scalar()
    return names.join(sums, "check_name", "left").select(
        "check_name", F.coalesce("n_lines", F.lit(0)).alias("n_lines"), F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
    ).withColumn("revenue_pct", percent(F.col("revenue"), total))


LINE_AUDIT_SQL = f"""
WITH state_table AS ({STATE_TABLE_SQL}),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY order_number, order_date, customer_name_index, channel, warehouse_code,
    delivery_region_index, product_description_index, order_quantity, unit_price, line_total, total_unit_cost,
    loaded_at) > 1 AS repeated
  FROM order_lines),
checked AS (
  SELECT line_total, repeated, order_date IS NULL AS no_date,
         NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_index = customer_name_index) AS no_customer,
         NOT EXISTS (SELECT 1 FROM products p WHERE p.product_index = product_description_index) AS no_product,
         NOT EXISTS (SELECT 1 FROM delivery_regions d WHERE d.id = delivery_region_index) AS no_place,
         NOT EXISTS (SELECT 1 FROM delivery_regions d JOIN state_table s ON d.state_code = s.state_code
                     WHERE d.id = delivery_region_index) AS no_region,
         coalesce(abs(line_total - order_quantity * unit_price) > {TOTAL_TOLERANCE}, false) AS wrong_total
  FROM numbered),
long AS (UNPIVOT checked ON {', '.join(CHECKS)} INTO NAME check_name VALUE failed)
SELECT check_name, count(*) FILTER (WHERE failed) AS n_lines,
       coalesce(sum(line_total) FILTER (WHERE failed), 0) AS revenue,
       coalesce(sum(line_total) FILTER (WHERE failed), 0) / nullif((SELECT sum(line_total) FROM order_lines), 0) * 100
         AS revenue_pct
FROM long GROUP BY 1
"""


def product_forecast(lines: DataFrame) -> DataFrame:
    """Monthly revenue per product for the coming year, from its trend and season.

    Least squares fit a value for each month of the year and one slope to four
    full years of monthly revenue (0 where nothing was sold). With the same
    months in every year, the fit has a closed form: a month's forecast is its
    mean over the years plus 30 months of slope, and the slope weighs the years
    -3, -1, 1 and 3. Forecasts below a cent are 0.
    """
    known = lines.where(F.col("product_name").isNotNull() & in_years("order_date", FIRST_YEAR, LAST_YEAR))
    monthly = known.groupBy("product_name", month_period("order_date").alias("month")).agg(money_total("revenue").alias("revenue"))
    year_weight = 2 * F.year("month") - (FIRST_YEAR + LAST_YEAR)
    fitted = monthly.groupBy("product_name").agg(
        (F.sum(F.col("revenue").cast("double") * year_weight) / 48).alias("growth"),
        *[F.sum(F.when(F.month("month") == m, F.col("revenue").cast("double"))).alias(f"month_{m}") for m in range(1, 13)],
    )
    months = F.array(*[F.coalesce(f"month_{m}", F.lit(0.0)) for m in range(1, 13)])
    each = fitted.select("product_name", "growth", F.posexplode(months).alias("at", "sold"))
    value = F.col("sold") / 4 + F.col("growth")
    return each.select(
        "product_name", F.make_date(F.lit(FORECAST_YEAR), F.col("at") + 1, F.lit(1)).alias("month"),
        F.when(value < 0.01, 0.0).otherwise(value).alias("forecast"),
    )


PRODUCT_FORECAST_SQL = ANALYSIS_LINES_CTE + """,
sold AS (SELECT product_name, year(order_date) AS y, month(order_date) AS m, coalesce(sum(revenue), 0) AS revenue
         FROM analysis_lines
         WHERE product_name IS NOT NULL AND order_date >= TIMESTAMP '2014-01-01' AND order_date < TIMESTAMP '2018-01-01'
         GROUP BY 1, 2, 3),
series AS (
  SELECT p.product_name, m.m, (y.y - 2014) * 12 + m.m AS t, coalesce(s.revenue, 0) AS r
  FROM (SELECT DISTINCT product_name FROM sold) p
  CROSS JOIN range(2014, 2018) y(y) CROSS JOIN range(1, 13) m(m)
  LEFT JOIN sold s ON s.product_name = p.product_name AND s.y = y.y AND s.m = m.m),
centred AS (SELECT *, t - avg(t) OVER w AS dt, r - avg(r) OVER w AS dr, avg(t) OVER w AS mean_t, avg(r) OVER w AS mean_r
            FROM series WINDOW w AS (PARTITION BY product_name, m)),
slope AS (SELECT product_name, sum(dt * dr) / sum(dt * dt) AS b FROM centred GROUP BY 1),
fitted AS (SELECT DISTINCT c.product_name, c.m, c.mean_r + b * (48 + c.m - c.mean_t) AS value
           FROM centred c JOIN slope USING (product_name))
SELECT product_name, make_date(2018, m, 1) AS month, CASE WHEN max(value) < 0.01 THEN 0 ELSE max(value) END AS forecast
FROM fitted GROUP BY 1, 2, m
"""


def _complete(lines: DataFrame) -> DataFrame:
    """Lines that have a date, a product, a revenue and a quantity."""
    return lines.dropna(subset=["order_date", "product_name", "revenue", "order_quantity"])


def revenue_bridge(lines: DataFrame) -> DataFrame:
    """Each year's revenue change split into price, volume, new and dropped products.

    The previous year's revenue plus the four effects gives the year's revenue.
    A product with no positive quantity in a year counts as not sold then.
    Years without sales in the previous year have no row.
    """
    yearly = (
        _complete(lines).groupBy("product_name", F.year("order_date").alias("year"))
        .agg(money_sum("revenue").alias("revenue"), count_sum("order_quantity").alias("quantity"))
        .where("quantity > 0")
    )
    # Every year of a product is also the previous year of the next one.
    now = F.struct("year", "revenue", "quantity", F.lit(None).cast("double").alias("before"), F.lit(None).cast("bigint").alias("quantity_before"))
    later = F.struct((F.col("year") + 1).alias("year"), F.lit(None).cast("double").alias("revenue"), F.lit(None).cast("bigint").alias("quantity"),
                     F.col("revenue").alias("before"), F.col("quantity").alias("quantity_before"))
    paired = yearly.select("product_name", F.inline(F.array(now, later))).groupBy("product_name", "year").agg(
        *[F.max(c).alias(c) for c in ("revenue", "quantity", "before", "quantity_before")]
    )
    price, price_before = F.col("revenue") / F.col("quantity"), F.col("before") / F.col("quantity_before")
    bridge = paired.groupBy("year").agg(
        money_sum("before").alias("prev_revenue"),
        money_sum((price - price_before) * F.col("quantity")).alias("price_effect"),
        money_sum((F.col("quantity") - F.col("quantity_before")) * price_before).alias("volume_effect"),
        money_sum(F.when(F.col("before").isNull(), F.col("revenue"))).alias("new_products"),
        money_sum(F.when(F.col("revenue").isNull(), -F.col("before"))).alias("dropped_products"),
        money_sum("revenue").alias("revenue"),
        F.count("quantity").alias("sold"), F.count("quantity_before").alias("sold_before"),
    )
    return bridge.where("sold > 0 and sold_before > 0").drop("sold", "sold_before")


REVENUE_BRIDGE_SQL = ANALYSIS_LINES_CTE + """,
s AS (SELECT product_name, CAST(year(order_date) AS INTEGER) AS y, sum(revenue) AS r, sum(order_quantity) AS q
      FROM analysis_lines
      WHERE order_date IS NOT NULL AND product_name IS NOT NULL AND revenue IS NOT NULL AND order_quantity IS NOT NULL
      GROUP BY 1, 2 HAVING sum(order_quantity) > 0),
j AS (SELECT coalesce(a.y, b.y + 1) AS y, a.r, a.q, b.r AS pr, b.q AS pq
      FROM s a FULL JOIN s b ON a.product_name = b.product_name AND a.y = b.y + 1)
SELECT y AS year, sum(pr) AS prev_revenue, coalesce(sum((r / q - pr / pq) * q), 0) AS price_effect,
       coalesce(sum((q - pq) * (pr / pq)), 0) AS volume_effect,
       coalesce(sum(r) FILTER (WHERE pr IS NULL), 0) AS new_products,
       coalesce(-sum(pr) FILTER (WHERE r IS NULL), 0) AS dropped_products, sum(r) AS revenue
FROM j GROUP BY 1 HAVING count(r) > 0 AND count(pr) > 0
"""


def product_companions(lines: DataFrame, k: int = 5) -> DataFrame:
    """For each product, the ``k`` products that share the most orders with it.

    ``share_pct`` is the share of the product's orders that hold the companion;
    ``lift`` compares it with the companion's share of all orders. Lines are
    shuffled once, into one basket of different products per order, so a basket
    is never larger than the product list. Pairs are formed within it, in name
    order, and counted before they are turned around.
    """
    named = lines.where("product_name is not null")
    baskets = materialize(named.groupBy("order_number").agg(F.collect_set("product_name").alias("products")))
    each = baskets.select("order_number", "products", F.explode("products").alias("product_name"))
    sizes = materialize(each.groupBy("product_name").agg(F.count(F.lit(1)).alias("orders")))
    n = baskets.select(F.count("order_number")).scalar()
    # Lines without an order number weren't bought together.
    together = each.where("order_number is not null").select("product_name", F.explode("products").alias("companion"))
    pairs = together.where("product_name < companion").groupBy("product_name", "companion").agg(F.count(F.lit(1)).alias("n_orders"))
    turned = F.array(F.struct("product_name", "companion"), F.struct(F.col("companion").alias("product_name"), F.col("product_name").alias("companion")))
    both = pairs.select("n_orders", F.inline(turned))
    best = Window.partitionBy("product_name").orderBy(F.desc("n_orders"), "companion")
    top = both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    companion_sizes = sizes.select(F.col("product_name").alias("companion"), F.col("orders").alias("companion_orders"))
    return top.join(sizes, "product_name").join(companion_sizes, "companion").select(
        "product_name", "rank", "companion", "n_orders", (F.col("n_orders") / F.col("orders") * 100).alias("share_pct"),
        (F.col("n_orders") / F.col("orders") * n / F.col("companion_orders")).alias("lift"),
    )


PRODUCT_COMPANIONS_SQL = ANALYSIS_LINES_CTE + """,
b AS (SELECT DISTINCT order_number, product_name FROM analysis_lines WHERE product_name IS NOT NULL),
s AS (SELECT product_name, count(*) AS orders FROM b GROUP BY 1),
p AS (SELECT x.product_name, y.product_name AS companion, count(*) AS n_orders
      FROM b x JOIN b y ON x.order_number = y.order_number AND x.product_name <> y.product_name GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY product_name ORDER BY n_orders DESC, companion) AS INTEGER) AS rank FROM p)
SELECT r.product_name, rank, companion, n_orders, n_orders / s.orders * 100 AS share_pct,
       n_orders * (SELECT count(DISTINCT order_number) FROM b) / (s.orders * c.orders) AS lift
FROM r JOIN s ON s.product_name = r.product_name JOIN s c ON c.product_name = companion WHERE rank <= 5
"""


def price_response(lines: DataFrame) -> DataFrame:
    """Per product, the price elasticity of the quantity sold: -2 means 2% fewer units at a 1% higher price.

    It is the slope of log quantity on log price over the product's months,
    null with fewer than three months or if the price hardly moved (under
    0.1%). Months without positive revenue and quantity are left out.
    """
    monthly = (
        _complete(lines).groupBy("product_name", month_period("order_date").alias("month"))
        .agg(money_sum("revenue").alias("revenue"), count_sum("order_quantity").alias("quantity"))
        .where("revenue > 0 and quantity > 0")
        .select("product_name", "quantity", (F.col("revenue") / F.col("quantity")).alias("price"))
    )
    fitted = monthly.groupBy("product_name").agg(
        F.count(F.lit(1)).alias("n_months"), (F.max("price") / F.min("price")).alias("spread"),
        F.regr_slope(F.log("quantity"), F.log("price")).alias("slope"),
    )
    known = (F.col("n_months") >= 3) & (F.col("spread") >= 1.001)
    return fitted.select("product_name", "n_months", F.when(known, F.round("slope", 6)).alias("elasticity"))


PRICE_RESPONSE_SQL = ANALYSIS_LINES_CTE + """,
m AS (SELECT product_name, date_trunc('month', order_date) AS month, sum(order_quantity) AS q, sum(revenue) / sum(order_quantity) AS price
      FROM analysis_lines
      WHERE order_date IS NOT NULL AND product_name IS NOT NULL AND revenue IS NOT NULL AND order_quantity IS NOT NULL
      GROUP BY 1, 2 HAVING sum(order_quantity) > 0 AND sum(revenue) > 0)
SELECT product_name, count(*) AS n_months,
       CASE WHEN count(*) >= 3 AND max(price) / min(price) >= 1.001 THEN round(regr_slope(ln(q), ln(price)), 6) END AS elasticity
FROM m GROUP BY 1
"""


def line_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store the failing order lines with the checks they fail; return the summary per check."""
    tables = load_sales_tables(spark, folder)
    out = new_run_dir(spark, "line_audit")
    failing_lines(tables).write.parquet(out)
    return audit(tables.order_lines, spark.read.parquet(out))


def product_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue forecast per product for the coming year."""
    return product_forecast(analysis_from_folder(spark, folder))


def revenue_bridge_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each year's revenue change by price, volume, new and dropped products."""
    return revenue_bridge(analysis_from_folder(spark, folder))


def product_companions_job(spark: SparkSession, folder: str) -> DataFrame:
    """The five products most often bought with each product."""
    return product_companions(analysis_from_folder(spark, folder))


def price_response_job(spark: SparkSession, folder: str) -> DataFrame:
    """Price elasticity of the quantity sold, per product."""
    return price_response(analysis_from_folder(spark, folder))
