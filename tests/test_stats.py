"""Distributed statistics against brute-force NumPy versions on made-up data."""

from __future__ import annotations

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlens.operators import stats
from ledgerlens.operators.numeric import correlations, kernel_sums, order_statistics


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "v double")
    q = stats.exact_quantiles(df, "v", [0.25, 0.5, 0.75])
    assert q == {0.25: 1.75, 0.5: 2.5, 0.75: 4.75}


@settings(max_examples=15, deadline=None)
@given(st.lists(st.floats(-1e6, 1e6, allow_nan=False), min_size=1, max_size=300),
       st.sampled_from([0.0, 0.01, 0.25, 0.5, 0.75, 0.9, 0.99, 1.0]))
def test_exact_quantiles_match_numpy(spark, values, q):
    df = spark.createDataFrame([(float(v),) for v in values], "v double").repartition(3)
    got = stats.exact_quantiles(df, "v", [q])[q]
    want = float(np.quantile(np.array(values), q, method="linear"))
    assert math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9)


def test_exact_quantiles_with_a_hot_value(spark):
    values = [5.0] * 3000 + [float(i) for i in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(4)
    probs = [0.1, 0.4, 0.5, 0.6, 0.95]
    got = stats.exact_quantiles(df, "v", probs)
    for p in probs:
        assert math.isclose(got[p], float(np.quantile(values, p)), rel_tol=1e-12)


def test_histogram_counts_every_value_once(spark):
    values = [0.0, 1.0, 2.5, 9.99, 10.0, 10.0, None]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    h = {r["bin"]: r for r in stats.histogram(df, "v", 5).collect()}
    assert len(h) == 5 and sum(r["n"] for r in h.values()) == 6
    assert h[4]["n"] == 3 and h[0]["n"] == 2 and h[1]["n"] == 1
    assert h[0]["lo"] == 0.0 and h[4]["hi"] == 10.0


def test_histogram_of_constant_column_widens_range(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    h = stats.histogram(df, "v", 50).orderBy("bin").collect()
    assert h[0]["lo"] == 2.5 and h[-1]["hi"] == pytest.approx(3.5)
    assert sum(r["n"] for r in h) == 2 and h[25]["n"] == 2


def test_kde_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    values = rng.gamma(2.0, 50.0, 400)
    df = spark.createDataFrame([(float(v),) for v in values], "v double").repartition(3)
    out = stats.kde(df, "v", 20).orderBy("i").collect()
    h = values.std(ddof=1) * len(values) ** (-0.2)
    grid = np.linspace(values.min(), values.max(), 20)
    want = [np.mean(np.exp(-((x - values) / h) ** 2 / 2)) / (h * math.sqrt(2 * math.pi)) for x in grid]
    for r, w, x in zip(out, want, grid):
        assert math.isclose(r["x"], x, rel_tol=1e-9)
        assert math.isclose(r["density"], w, rel_tol=1e-9)


def test_kde_of_constant_column_is_null(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    assert all(r["density"] is None for r in stats.kde(df, "v", 5).collect())


def test_corr_pairwise_complete_and_constant(spark):
    rows = [(1.0, 2.0, 7.0), (2.0, 4.0, 7.0), (3.0, None, 7.0), (4.0, 8.0, 7.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    r = {(x["col_a"], x["col_b"]): x["r"] for x in correlations(df, ["a", "b", "c"]).collect()}
    assert len(r) == 9
    assert r[("a", "b")] == pytest.approx(1.0) and r[("b", "a")] == r[("a", "b")]
    assert r[("a", "a")] == 1.0 and r[("c", "c")] is None and r[("a", "c")] is None


def test_corr_matches_numpy(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=300)
    y = 0.3 * x + rng.normal(size=300)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, y double")
    r = {(t["col_a"], t["col_b"]): t["r"] for t in correlations(df, ["x", "y"]).collect()}
    assert r[("x", "y")] == pytest.approx(np.corrcoef(x, y)[0, 1], rel=1e-9)


def test_ols_matches_least_squares(spark):
    rng = np.random.default_rng(11)
    q = rng.integers(1, 20, 500).astype(float)
    p = rng.uniform(5, 50, 500)
    y = 3.0 + 2.0 * q + 0.5 * p + rng.normal(size=500)
    df = spark.createDataFrame([(float(a), float(b), float(c)) for a, b, c in zip(y, q, p)] + [(None, 1.0, 1.0)],
                               "y double, q double, p double")
    fit = {r["term"]: r for r in stats.ols_fit(df, "y", "q", "p").collect()}
    design = np.column_stack([np.ones(500), q, p])
    coef, *_ = np.linalg.lstsq(design, y, rcond=None)
    resid = y - design @ coef
    r2 = 1 - (resid @ resid) / ((y - y.mean()) @ (y - y.mean()))
    assert fit["intercept"]["coefficient"] == pytest.approx(coef[0], rel=1e-8)
    assert fit["q"]["coefficient"] == pytest.approx(coef[1], rel=1e-8)
    assert fit["p"]["coefficient"] == pytest.approx(coef[2], rel=1e-8)
    assert fit["q"]["r_squared"] == pytest.approx(r2, rel=1e-8) and fit["q"]["n_lines"] == 500


def test_ols_singular_design_gives_null(spark):
    df = spark.createDataFrame([(float(i), float(i), 2.0 * i) for i in range(10)], "y double, q double, p double")
    assert all(r["coefficient"] is None for r in stats.ols_fit(df, "y", "q", "p").collect())


def test_iqr_outliers(spark):
    values = [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0, 100.0, -50.0, None]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    out, fences = stats.iqr_outliers(df, "v")
    q1, q3 = np.quantile([v for v in values if v is not None], [0.25, 0.75])
    assert fences["q1"] == pytest.approx(q1) and fences["upper_fence"] == pytest.approx(q3 + 1.5 * (q3 - q1))
    assert sorted((r["v"], r["side"]) for r in out.collect()) == [(-50.0, "low"), (100.0, "high")]


def test_order_statistics_need_no_more_than_their_digits(spark, monkeypatch):
    from ledgerlens.operators import numeric

    monkeypatch.setattr(numeric, "FEW", 4)  # all passes run
    rng = np.random.default_rng(8)
    values = [*rng.normal(size=3000), *rng.integers(-5, 5, 3000).astype(float), 1e300, -1e-300, 0.0, -0.0, math.inf, -math.inf, 1e-310]
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,)] * 9, "v double").repartition(3)
    ranks = [0, 1, 700, 3000, 3001, 5999, len(values) - 1, len(values), -1]
    assert order_statistics(df, "v", ranks) == {k: sorted(values)[k] for k in ranks[:-2]}


def test_kernel_sums_match_brute_force_for_any_grid(spark):
    rng = np.random.default_rng(9)
    values = np.concatenate([rng.normal(0, 1, 3000), rng.normal(40, 5, 500), [900.0]])
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "v double").repartition(4)
    for h in (0.05, 3.0, 500.0):
        grid = np.linspace(-5, 900, 300)
        found = {r["i"]: r["s"] for r in kernel_sums(df, "v", grid.tolist(), h).collect()}
        want = np.exp(-(((grid[:, None] - values) / h) ** 2) / 2).sum(axis=1)
        assert np.abs(np.array([found[i] for i in range(300)]) - want).max() < 1e-9


def test_correlations_of_far_away_values_and_partial_rows(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(2000, 3)) @ [[1, 0.5, 0], [0, 1, 0.2], [0, 0, 1]] + 1e6
    x[rng.random(x.shape) < 0.2] = np.nan
    rows = [tuple(None if np.isnan(v) else float(v) for v in row) for row in x]
    found = {(r["col_a"], r["col_b"]): r["r"] for r in correlations(spark.createDataFrame(rows, "a double, b double, c double").repartition(5), ["a", "b", "c"]).collect()}
    for i, j in ((0, 1), (0, 2), (1, 2)):
        both = ~np.isnan(x[:, i] + x[:, j])
        assert found["abc"[i], "abc"[j]] == pytest.approx(np.corrcoef(x[both, i], x[both, j])[0, 1], rel=1e-8)
