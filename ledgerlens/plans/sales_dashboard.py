"""Figures behind the sales dashboard's pages: the cube, budget tracking, market gaps, cohorts and customer activity.

All start from the analysis lines (customer activity from the sales table) and
sum them per group first, so what follows has few rows whatever the number of
lines.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.scalar import in_years, money_total, month_period, year_start
from ledgerlens.operators.levels import all_levels, distinct_by_level
from ledgerlens.plans.sales import ANALYSIS_LINES_CTE, BUDGET_YEAR, analysis_from_folder, fact_from_folder
from ledgerlens.session import materialize, new_run_dir
from ledgerlens.sources.tables import load_sales_tables

CUBE_KEYS = ["year", "channel", "warehouse_code", "region"]

# Years before the budget year whose season spreads the budget over its months.
SEASON_YEARS = 3

# Months before the predicted one that serve as examples of who orders.
EXAMPLE_MONTHS = 12


def dashboard_cube(lines: DataFrame) -> DataFrame:
    """Revenue, profit, distinct orders and customers for every combination of the cube's keys, totals included.

    A null key is a value like any other; ``grouped_by`` tells it from a key that
    the row isn't grouped by. No lines give no rows.
    """
    dated = lines.withColumn("year", F.year("order_date"))
    base = materialize(
        dated.groupBy(*CUBE_KEYS, "order_number", "customer_name").agg(money_total("revenue").alias("revenue"), money_total("profit").alias("profit"))
    )
    grouped_by = F.concat_ws(",", *[F.when(F.grouping(key) == 0, F.lit(key)) for key in CUBE_KEYS])
    leaves = base.groupBy(*CUBE_KEYS).agg(F.sum("revenue").alias("revenue"), F.sum("profit").alias("profit"))
    sums = leaves.cube(*CUBE_KEYS).agg(grouped_by.alias("grouped_by"), F.sum("revenue").cast("double").alias("revenue"), F.sum("profit").cast("double").alias("profit"))
    levels = all_levels(CUBE_KEYS)
    orders = distinct_by_level(base, "order_number", CUBE_KEYS, levels, "n_orders")
    customers = distinct_by_level(base, "customer_name", CUBE_KEYS, levels, "n_customers")
    # Each group has one row in every part; grouping matches null keys, which a join would not.
    parts = sums.unionByName(orders, allowMissingColumns=True).unionByName(customers, allowMissingColumns=True)
    return parts.groupBy("grouped_by", *CUBE_KEYS).agg(
        F.max("revenue").alias("revenue"), F.max("profit").alias("profit"),
        F.coalesce(F.max("n_orders"), F.lit(0)).alias("n_orders"), F.coalesce(F.max("n_customers"), F.lit(0)).alias("n_customers"),
    )


DASHBOARD_CUBE_SQL = ANALYSIS_LINES_CTE + """
SELECT concat_ws(',', CASE WHEN grouping(y) = 0 THEN 'year' END, CASE WHEN grouping(channel) = 0 THEN 'channel' END,
                 CASE WHEN grouping(warehouse_code) = 0 THEN 'warehouse_code' END, CASE WHEN grouping(region) = 0 THEN 'region' END) AS grouped_by,
       y AS year, channel, warehouse_code, region,
       coalesce(sum(revenue), 0) AS revenue, coalesce(sum(profit), 0) AS profit,
       count(DISTINCT order_number) AS n_orders, count(DISTINCT customer_name) AS n_customers
FROM (SELECT *, year(order_date) AS y FROM analysis_lines) GROUP BY CUBE (y, channel, warehouse_code, region)
"""


def budget_tracking(lines: DataFrame, budgets: DataFrame) -> DataFrame:
    """Each product's revenue in the budget year against its budget, from January to each month.

    The budget is spread over the months like the product's revenue of the three
    years before, or evenly if that wasn't positive. The largest of several
    budgets of a product counts; products without a budget have no rows.
    """
    name, value = budgets.columns[:2]
    months = F.explode(F.sequence(F.lit(1), F.lit(12)))
    planned = budgets.groupBy(F.col(name).alias("product_name")).agg(F.max(value).alias("budget")).where("budget is not null")
    now = in_years("order_date", BUDGET_YEAR, BUDGET_YEAR)
    sold = (
        lines.where(in_years("order_date", BUDGET_YEAR - SEASON_YEARS, BUDGET_YEAR))
        .groupBy("product_name", F.month("order_date").alias("m"))
        .agg(money_total(F.when(~now, F.col("revenue"))).alias("before"), money_total(F.when(now, F.col("revenue"))).alias("actual"))
    )
    each = planned.select("product_name", "budget", months.alias("m")).join(sold, ["product_name", "m"], "left")
    so_far = Window.partitionBy("product_name").orderBy("m").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("product_name")

    def added(column: str, window) -> F.Column:
        return F.coalesce(F.sum(column).over(window), F.lit(0)).cast("double")

    summed = each.select("product_name", "budget", "m", added("before", so_far).alias("season"), added("before", whole).alias("seasons"), added("actual", so_far).alias("actual_to_date"))
    share = F.when(F.col("seasons") > 0, F.try_divide("season", "seasons")).otherwise(F.col("m") / 12)
    return summed.withColumn("budget_to_date", F.col("budget") * share).select(
        "product_name", F.make_date(F.lit(BUDGET_YEAR), "m", F.lit(1)).alias("month"), "budget_to_date", "actual_to_date",
        (F.col("actual_to_date") - F.col("budget_to_date")).alias("variance_to_date"),
    )


BUDGET_TRACKING_SQL = ANALYSIS_LINES_CTE + """,
planned AS (SELECT product_name, max(budget_2017) AS budget FROM product_budgets WHERE budget_2017 IS NOT NULL AND product_name IS NOT NULL GROUP BY 1),
sold AS (SELECT product_name, year(order_date) AS y, month(order_date) AS m, sum(revenue) AS revenue FROM analysis_lines GROUP BY 1, 2, 3),
each AS (
  SELECT p.product_name, budget, m.m,
         (SELECT coalesce(sum(revenue), 0) FROM sold s WHERE s.product_name = p.product_name AND y BETWEEN 2014 AND 2016 AND s.m <= m.m) AS season,
         (SELECT coalesce(sum(revenue), 0) FROM sold s WHERE s.product_name = p.product_name AND y BETWEEN 2014 AND 2016) AS seasons,
         (SELECT coalesce(sum(revenue), 0) FROM sold s WHERE s.product_name = p.product_name AND y = 2017 AND s.m <= m.m) AS actual
  FROM planned p CROSS JOIN range(1, 13) m(m)),
tracked AS (SELECT *, budget * CASE WHEN seasons > 0 THEN season / seasons ELSE m / 12 END AS so_far FROM each)
SELECT product_name, make_date(2017, m, 1) AS month, so_far AS budget_to_date, actual AS actual_to_date, actual - so_far AS variance_to_date
FROM tracked
"""


def market_gaps(lines: DataFrame) -> DataFrame:
    """Per state and product, the revenue expected from the sizes of both, and how far the actual one falls short.

    Every product has a row for every state, sold there or not. The states are a
    short list, so each product carries its revenue per state and no tables are
    joined.
    """
    known = lines.where("state is not null and product_name is not null")
    sold = materialize(known.groupBy("product_name", "state").agg(money_total("revenue").alias("revenue")))
    states = sold.groupBy("state").agg(F.sum("revenue").cast("double").alias("size"))
    listed = states.select(F.collect_list(F.struct("state", "size"))).scalar()
    total = sold.select(F.sum("revenue").cast("double")).scalar()
    products = sold.groupBy("product_name").agg(
        F.map_from_entries(F.collect_list(F.struct("state", F.col("revenue").cast("double")))).alias("sold"), F.sum("revenue").cast("double").alias("success"),
    )
    each = products.select("product_name", "sold", "success", F.inline(listed))
    expected = F.try_divide(F.col("size") * F.col("success"), total)
    return each.select(
        "state", "product_name", F.coalesce(F.try_element_at("sold", F.col("state")), F.lit(0.0)).alias("revenue"), expected.alias("expected"),
    ).withColumn("gap", F.round(F.col("expected") - F.col("revenue"), 2))


MARKET_GAPS_SQL = ANALYSIS_LINES_CTE + """,
known AS (SELECT state, product_name, CAST(revenue AS DECIMAL(38,10)) AS revenue FROM analysis_lines WHERE state IS NOT NULL AND product_name IS NOT NULL),
s AS (SELECT state, CAST(coalesce(sum(revenue), 0) AS DOUBLE) AS size FROM known GROUP BY 1),
p AS (SELECT product_name, CAST(coalesce(sum(revenue), 0) AS DOUBLE) AS success FROM known GROUP BY 1),
sold AS (SELECT state, product_name, CAST(coalesce(sum(revenue), 0) AS DOUBLE) AS revenue FROM known GROUP BY 1, 2),
each AS (SELECT s.state, p.product_name, coalesce(sold.revenue, 0) AS revenue,
                size * success / nullif((SELECT CAST(sum(revenue) AS DOUBLE) FROM known), 0) AS expected
         FROM s CROSS JOIN p LEFT JOIN sold ON sold.state = s.state AND sold.product_name = p.product_name)
SELECT *, round(expected - revenue, 2) AS gap FROM each
"""


def customer_cohorts(lines: DataFrame) -> DataFrame:
    """Customers by the month of their first order: how many order in each later month, and for how much."""
    known = lines.where("customer_name is not null and order_date is not null")
    monthly = known.groupBy("customer_name", month_period("order_date").alias("month")).agg(money_total("revenue").alias("revenue"))
    first = monthly.withColumn("cohort", F.min("month").over(Window.partitionBy("customer_name")))
    since = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    grouped = first.groupBy("cohort", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("n_customers"), F.sum("revenue").cast("double").alias("revenue")
    )
    # All customers of a cohort order in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("n_customers"))).over(Window.partitionBy("cohort"))
    return grouped.select("cohort", "months_since", "n_customers", (F.col("n_customers") / size * 100).alias("retention_pct"), "revenue")


CUSTOMER_COHORTS_SQL = ANALYSIS_LINES_CTE + """,
known AS (SELECT customer_name, CAST(date_trunc('month', order_date) AS DATE) AS month, revenue,
                 CAST(date_trunc('month', min(order_date) OVER (PARTITION BY customer_name)) AS DATE) AS cohort
          FROM analysis_lines WHERE customer_name IS NOT NULL AND order_date IS NOT NULL)
SELECT cohort, date_diff('month', cohort, month) AS months_since, count(DISTINCT customer_name) AS n_customers,
       count(DISTINCT customer_name) * 100.0 / (SELECT count(DISTINCT customer_name) FROM known k WHERE k.cohort = known.cohort) AS retention_pct,
       coalesce(sum(revenue), 0) AS revenue
FROM known GROUP BY 1, 2
"""


def customer_activity(fact: DataFrame, year: int = BUDGET_YEAR + 1) -> DataFrame:
    """Each earlier customer's chance of ordering in January of ``year``.

    A logistic regression learns from the twelve months before: who ordered in
    each of them, told from the months in which the customer had ordered until
    then. Lines from ``year`` on are never looked at. If the examples hold one
    outcome only, everybody gets the share of those who ordered.
    """
    target = year * 12
    known = fact.where(F.col("customer_name").isNotNull() & (F.col("order_date") < year_start(year)))
    month = F.year("order_date") * 12 + F.month("order_date") - 1
    active = known.groupBy("customer_name").agg(F.collect_set(month).alias("months"))
    cases = active.select("customer_name", "months", F.explode(F.sequence(F.lit(target - EXAMPLE_MONTHS), F.lit(target))).alias("at"))
    earlier = F.filter("months", lambda m: m < F.col("at"))
    cases = cases.withColumn("earlier", earlier).where(F.size("earlier") > 0)
    age = F.col("at") - F.array_min("earlier")

    def share(length: int) -> F.Column:
        """Share of the last months with an order, drawn to a half where the customer is new."""
        recent = F.size(F.filter("earlier", lambda m: m >= F.col("at") - length))
        return (recent + 0.5) / (F.least(age, F.lit(length)) + 1)

    features = {
        "last_3": share(3), "last_12": share(12), "ever": share(1200), "log_ever": F.log(share(1200)),
        "pause": F.log1p(F.col("at") - F.array_max("earlier")), "age": F.log1p(age),
    }
    described = cases.select("customer_name", "at", F.array_contains("months", F.col("at")).cast("double").alias("label"), *[c.alias(n) for n, c in features.items()])
    vectors = materialize(VectorAssembler(inputCols=list(features), outputCol="features").transform(described).select("customer_name", "at", "label", "features"))
    examples, asked = vectors.where(F.col("at") < target), vectors.where(F.col("at") == target)
    usual = examples.agg(F.avg("label")).first()[0]
    if usual is None or usual in (0, 1):
        return asked.select("customer_name", F.lit(0.5 if usual is None else usual).cast("double").alias("probability"))
    model = LogisticRegression(regParam=0.001).fit(examples)
    return model.transform(asked).select("customer_name", vector_to_array("probability")[1].alias("probability"))


def dashboard_cube_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store the dashboard's cube as a table and return it."""
    out = new_run_dir(spark, "dashboard_cube")
    dashboard_cube(analysis_from_folder(spark, folder)).write.parquet(out)
    return spark.read.parquet(out)


def budget_tracking_job(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue to date against the budget to date, per product and month."""
    return budget_tracking(analysis_from_folder(spark, folder), load_sales_tables(spark, folder).product_budgets)


def market_gaps_job(spark: SparkSession, folder: str) -> DataFrame:
    """Expected and actual revenue of every product in every state."""
    return market_gaps(analysis_from_folder(spark, folder))


def customer_cohorts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Customers and revenue by month of first order and months since."""
    return customer_cohorts(analysis_from_folder(spark, folder))


def customer_activity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's chance of ordering in the first month after the full years."""
    return customer_activity(fact_from_folder(spark, folder))
