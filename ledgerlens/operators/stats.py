"""Distribution statistics that stay distributed at any row count.

- :func:`exact_quantiles` finds exact order statistics without gathering the
  column into one task: a few passes count the values by their leading bits.
- :func:`describe`, :func:`histogram`, :func:`kde` and :func:`ols_fit` are single aggregation passes (plus a pass for the bounds
  they need), all partially aggregated before any shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.numeric import correlations, kernel_sums, order_statistics
from ledgerlens.session import spread


def exact_quantiles(df: DataFrame, col: str, probs: list[float], n: int | None = None) -> dict[float, float | None]:
    """Exact quantiles with linear interpolation at position q * (n - 1).

    The same definition as pandas' default and SQL ``quantile_cont``:
    values 1, 2, 3, 10 give 1.75 at q = 0.25 and 2.5 at q = 0.5.
    """
    if n is None:
        n = df.filter(F.col(col).isNotNull()).count()
    if n == 0:
        return {q: None for q in probs}
    ranks = []
    for q in probs:
        pos = q * (n - 1)
        ranks += [math.floor(pos), math.ceil(pos)]
    stats = order_statistics(df, col, ranks)
    out = {}
    for q in probs:
        pos = q * (n - 1)
        lo, hi = stats[math.floor(pos)], stats[math.ceil(pos)]
        frac = pos - math.floor(pos)
        out[q] = lo + (hi - lo) * frac if frac else lo
    return out


def moments(df: DataFrame, col: str) -> dict:
    """Count, mean, sample standard deviation, min and max of a column."""
    x = F.col(col)
    r = df.agg(
        F.count(x).alias("n"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"),
        F.min(x).alias("min"), F.max(x).alias("max"),
    ).first()
    return r.asDict()


def describe(df: DataFrame, col: str) -> dict:
    """count, mean, std (n - 1), min, p25, p50, p75, max of a column."""
    m = moments(df, col)
    q = exact_quantiles(df, col, [0.25, 0.5, 0.75], m["n"])
    return {
        "n": m["n"], "mean": m["mean"], "std": m["std"], "min": m["min"],
        "p25": q[0.25], "p50": q[0.5], "p75": q[0.75], "max": m["max"],
    }


def histogram_edges(lo: float, hi: float, bins: int) -> tuple[float, float, float]:
    """Range and bin width; a zero range is widened by 0.5 each way."""
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    return lo, hi, (hi - lo) / bins


def bin_index(x: Column, lo: float, width: float, bins: int) -> Column:
    """Bin of a value: half-open bins, the last one also holding the maximum."""
    return F.least(F.floor((x - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)).cast("int")


def histogram(df: DataFrame, col: str, bins: int = 50, lo: float | None = None,
              hi: float | None = None) -> DataFrame:
    """Equal-width histogram over [min, max]: (bin, lo, hi, n), every bin present.

    Nulls are not counted. The bounds come from one aggregation pass unless
    given; counting is a partial aggregation on the bin number, and the bins
    are completed by a join with ``range(bins)``.
    """
    spark = df.sparkSession
    values = df.select(F.col(col).alias("v")).filter(F.col("v").isNotNull())
    if lo is None or hi is None:
        r = values.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).first()
        lo, hi = r["lo"], r["hi"]
    if lo is None:
        counts = spark.createDataFrame([], "bin int, n bigint")
        lo0, width = 0.0, 0.0
    else:
        lo0, _, width = histogram_edges(lo, hi, bins)
        counts = values.groupBy(bin_index(F.col("v"), lo0, width, bins).alias("bin")).agg(
            F.count(F.lit(1)).alias("n")
        )
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    out = grid.join(counts, "bin", "left").select(
        "bin",
        (F.lit(lo0) + F.col("bin") * F.lit(width)).alias("lo"),
        (F.lit(lo0) + (F.col("bin") + 1) * F.lit(width)).alias("hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )
    if lo is None:
        out = out.withColumn("lo", F.lit(None).cast("double")).withColumn("hi", F.lit(None).cast("double"))
    return out


def kde(df: DataFrame, col: str, points: int = 200, m: dict | None = None) -> DataFrame:
    """Gaussian kernel density on an even grid from min to max: (i, x, density).

    Bandwidth is Scott's rule, sample std * n^(-1/5). The kernels are summed by
    series (:func:`kernel_sums`), so a row costs the same however fine the grid.
    The density is null when the bandwidth is 0 or undefined.
    """
    spark = df.sparkSession
    m = m or moments(df, col)
    n, std, lo, hi = m["n"], m["std"], m["min"], m["max"]
    if not n:
        return spark.createDataFrame([], "i int, x double, density double")
    step = (hi - lo) / (points - 1) if points > 1 else 0.0
    grid = [lo + i * step for i in range(points)]
    if points > 1:
        grid[-1] = hi
    h = std * n ** (-0.2) if std is not None else None
    if not h:
        rows = [(i, float(x), None) for i, x in enumerate(grid)]
        return spark.createDataFrame(rows, "i int, x double, density double")
    values = spread(df.select(F.col(col).cast("double").alias(col)).filter(F.col(col).isNotNull()))
    sums = kernel_sums(values, col, grid, h)
    xs = spark.createDataFrame([(i, float(x)) for i, x in enumerate(grid)], "i int, x double")
    norm = h * math.sqrt(2 * math.pi)
    return F.broadcast(xs).join(sums, "i").select(
        "i", "x", (F.col("s") / F.lit(float(n)) / F.lit(norm)).alias("density")
    )


def ols_fit(df: DataFrame, y: str, x1: str, x2: str) -> DataFrame:
    """Least squares y = b0 + b1*x1 + b2*x2 over rows where all three are present.

    One aggregation pass collects means, variances and covariances; the
    normal equations are then solved as column expressions on that one row,
    so the whole fit is a single lazy plan. Returns (term, coefficient,
    r_squared, n_lines); coefficients are null when the design is singular.
    """
    rows = df.select(F.col(y).cast("double").alias("y"), F.col(x1).cast("double").alias("a"),
                     F.col(x2).cast("double").alias("b")).dropna()
    s = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("y").alias("my"), F.avg("a").alias("ma"), F.avg("b").alias("mb"),
        F.var_samp("a").alias("vaa"), F.var_samp("b").alias("vbb"), F.var_samp("y").alias("vyy"),
        F.covar_samp("a", "b").alias("vab"), F.covar_samp("a", "y").alias("vay"),
        F.covar_samp("b", "y").alias("vby"),
    )
    det = F.col("vaa") * F.col("vbb") - F.col("vab") * F.col("vab")
    ok = (F.col("n") >= 3) & (det > F.lit(1e-12) * F.col("vaa") * F.col("vbb"))
    b1 = F.when(ok, (F.col("vbb") * F.col("vay") - F.col("vab") * F.col("vby")) / det)
    b2 = F.when(ok, (F.col("vaa") * F.col("vby") - F.col("vab") * F.col("vay")) / det)
    solved = s.select(
        "n", "vyy", "vay", "vby", "my", "ma", "mb", b1.alias("b1"), b2.alias("b2"),
    ).withColumn("b0", F.col("my") - F.col("b1") * F.col("ma") - F.col("b2") * F.col("mb"))
    r2 = F.when(
        F.col("b1").isNotNull() & (F.col("vyy") > 0),
        (F.col("b1") * F.col("vay") + F.col("b2") * F.col("vby")) / F.col("vyy"),
    )
    solved = solved.withColumn("r2", r2)
    terms = F.array(
        F.struct(F.lit("intercept").alias("term"), F.col("b0").alias("coefficient")),
        F.struct(F.lit(x1).alias("term"), F.col("b1").alias("coefficient")),
        F.struct(F.lit(x2).alias("term"), F.col("b2").alias("coefficient")),
    )
    return solved.select(F.explode(terms).alias("t"), "r2", "n").select(
        F.col("t.term").alias("term"),
        F.col("t.coefficient").alias("coefficient"),
        F.col("r2").alias("r_squared"),
        F.col("n").cast("bigint").alias("n_lines"),
    )


def iqr_outliers(df: DataFrame, col: str, k: float = 1.5) -> tuple[DataFrame, dict]:
    """Rows whose value lies more than k interquartile ranges outside the quartiles.

    Quartiles are exact (linear interpolation). Returns the outlying rows
    with a ``side`` column ('low' or 'high') and the fences; values on a
    fence are not outliers. The fences are applied as literals in a filter.
    """
    q = exact_quantiles(df, col, [0.25, 0.75])
    q1, q3 = q[0.25], q[0.75]
    if q1 is None:
        return df.limit(0).withColumn("side", F.lit(None).cast("string")), {}
    iqr = q3 - q1
    fences = {"q1": q1, "q3": q3, "lower_fence": q1 - k * iqr, "upper_fence": q3 + k * iqr}
    x = F.col(col)
    side = F.when(x < F.lit(fences["lower_fence"]), "low").when(x > F.lit(fences["upper_fence"]), "high")
    return df.withColumn("side", side).filter(F.col("side").isNotNull()), fences
