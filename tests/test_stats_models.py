"""Statistical tests, least squares and k-means against NumPy brute force and invariants."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from assay.functions.pvalues import f_upper_p, t_quantile, t_two_sided_p
from assay.operators import cluster as km
from assay.operators import regress as rg
from assay.operators import stats as st


def _one(spark, expr):
    return spark.range(1).select(expr.alias("v")).first().v


def test_tail_and_quantile_values(spark):
    assert _one(spark, t_two_sided_p(F.lit(2.228139), F.lit(10.0))) == pytest.approx(0.05, abs=1e-6)
    assert _one(spark, f_upper_p(F.lit(3.708265), F.lit(3.0), F.lit(10.0))) == pytest.approx(0.05, abs=1e-6)
    assert _one(spark, t_quantile(0.975, F.lit(10.0))) == pytest.approx(2.228139, abs=1e-6)
    assert _one(spark, t_quantile(0.975, F.lit(1.0))) == pytest.approx(12.7062047, abs=1e-5)
    assert _one(spark, t_quantile(0.975, F.lit(50000.0))) == pytest.approx(1.960010, abs=1e-5)
    assert _one(spark, t_two_sided_p(F.lit(None).cast("double"), F.lit(3.0))) is None


def _pairs():
    rng = np.random.default_rng(11)
    x = rng.normal(size=200)
    y = 0.3 * x + rng.normal(size=200)
    x[:5] = np.round(x[:5], 1)
    rows = [(float(a), float(b)) for a, b in zip(x, y)] + [(None, 1.0), (2.0, None), (float("nan"), 3.0)]
    return x, y, rows


def test_pearson_and_spearman_equal_brute_force(spark):
    x, y, rows = _pairs()
    df = spark.createDataFrame(rows, "x double, y double")
    r = st.pearson_test(df, "x", "y").first()
    want = np.corrcoef(x, y)[0, 1]
    assert r.m == 200 and r.r == pytest.approx(want, abs=1e-12)
    t = want * math.sqrt(198 / (1 - want**2))
    p = _one(spark, t_two_sided_p(F.lit(t), F.lit(198.0)))
    assert r.p_value == pytest.approx(p, rel=1e-9)

    def avg_rank(v):
        order = np.argsort(v, kind="mergesort")
        ranks = np.empty(len(v))
        ranks[order] = np.arange(1, len(v) + 1)
        for val in np.unique(v):
            ranks[v == val] = ranks[v == val].mean()
        return ranks

    s = st.spearman_test(df, "x", "y").first()
    assert s.rho == pytest.approx(np.corrcoef(avg_rank(x), avg_rank(y))[0, 1], abs=1e-12)


def test_constant_column_gives_nulls(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, 5.0)], "x double, y double")
    r = st.pearson_test(df, "x", "y").first()
    assert r.r is None and r.p_value is None


def test_anova_and_ttests(spark):
    rng = np.random.default_rng(5)
    groups = {"a": rng.normal(0, 1, 30), "b": rng.normal(0.5, 1, 20), "c": rng.normal(0, 2, 25), "d": np.array([1.0])}
    rows = [(g, float(v)) for g, vs in groups.items() for v in vs]
    df = spark.createDataFrame(rows, "g string, v double")
    out = st.anova_oneway(df, "g", "v").first()
    allv = np.concatenate(list(groups.values()))
    ssb = sum(len(v) * (v.mean() - allv.mean()) ** 2 for v in groups.values())
    ssw = sum(((v - v.mean()) ** 2).sum() for v in groups.values())
    f = (ssb / 3) / (ssw / (len(allv) - 4))
    assert (out.k, out.n, out.df_between, out.df_within) == (4, 76, 3, 72)
    assert out.f_stat == pytest.approx(f, rel=1e-10)
    tt = {r.g: r for r in st.group_ttest(df, "g", "v").collect()}
    va = groups["a"]
    t = (va.mean() - allv.mean()) / (va.std(ddof=1) / math.sqrt(len(va)))
    assert tt["a"].t_stat == pytest.approx(t, rel=1e-10)
    assert tt["d"].t_stat is None and tt["d"].significant is False


def test_trend_line_equals_polyfit(spark):
    x, y, rows = _pairs()
    df = spark.createDataFrame(rows, "x double, y double")
    r = st.trend_line(df, "y", ["x"]).first()
    slope, intercept = np.polyfit(x, y, 1)
    resid = y - (slope * x + intercept)
    se = math.sqrt((resid**2).sum() / 198) / math.sqrt(((x - x.mean()) ** 2).sum())
    assert r.slope == pytest.approx(slope, rel=1e-10) and r.intercept == pytest.approx(intercept, rel=1e-9)
    assert r.slope_se == pytest.approx(se, rel=1e-9)
    assert r.slope_high - r.slope == pytest.approx(se * 1.9720174778, rel=1e-6)


def test_screen_ranks_by_one_minus_p(spark):
    x, y, rows = _pairs()
    df = spark.createDataFrame([(a, b, 1.0) for a, b in rows], "x double, y double, k double")
    out = st.pearson_screen(df, "y", ["k", "x"]).collect()
    assert [r.Potential_Target for r in out] == ["x", "k"]
    assert out[1].Coefficient is None and out[1].Keep == "No" and out[1].rank == 2


def test_ols_equals_lstsq_per_segment(spark):
    rng = np.random.default_rng(7)
    rows = []
    for seg, n in ((1, 60), (2, 40), (3, 4)):
        a = rng.normal(size=n)
        b = rng.normal(size=n) * 1e6
        y = 3 + 2 * a + 1e-6 * b + rng.normal(size=n)
        # segment 3 repeats one feature, so its fit is not unique
        c = a.copy() if seg == 3 else rng.normal(size=n)
        rows += [(seg, float(p), float(q), float(r), float(t)) for p, q, r, t in zip(a, b, c, y)]
    df = spark.createDataFrame(rows, "seg long, a double, b double, c double, y double")
    fit = rg.fit_ols(df, "y", ["a", "b", "c"], by="seg")
    arr = np.array([r[1:] for r in rows])
    segs = np.array([r[0] for r in rows])
    models = {r.seg: (r.n, r.intercept, r.coefficients) for r in fit.segments.collect()}
    for seg in (1, 2, 3):
        X, y = arr[segs == seg, :3], arr[segs == seg, 3]
        Xc, yc = X - X.mean(0), y - y.mean()
        beta = np.linalg.lstsq(Xc, yc, rcond=None)[0]
        n, b0, got = models[seg]
        assert np.allclose(got, beta, rtol=1e-6, atol=1e-9)
        assert b0 == pytest.approx(y.mean() - X.mean(0) @ beta, rel=1e-6, abs=1e-9)
    scored = rg.predict_ols(df, fit, "yhat")
    sums = {r.seg: r.s for r in scored.groupBy("seg").agg(F.sum(F.col("y") - F.col("yhat")).alias("s")).collect()}
    assert all(abs(v) < 1e-6 for v in sums.values())


def test_metrics_hand_values(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 4.0)], "y double, yhat double")
    m = rg.regression_metrics(df, "y", "yhat", 0, "m").first()
    assert (m.ESS, m.SSE, m.TSS, m.R2) == pytest.approx((4.0, 2.0, 6.0, 0.0), abs=1e-12)
    assert m.MSE == pytest.approx(2 / 3) and m.AdjR2 == pytest.approx(0.0)
    cmp = {r.Model: r for r in rg.compare_models(df.withColumn("target", F.col("y")), "y", {"target": 0, "yhat": 1}).collect()}
    assert cmp["target"].SSE == 0.0 and cmp["target"].R2 == 1.0
    assert rg.beats_baseline(df, "y", "yhat").first().better is False


def test_kmeans_takes_few_passes(spark, monkeypatch):
    monkeypatch.setattr(km, "BORDER_ROWS", 400)
    points = np.random.default_rng(5).exponential(size=(4000, 2))
    fit = km.kmeans_fit(spark.createDataFrame([tuple(map(float, p)) for p in points], "x double, y double"), ["x", "y"], 5)
    centers = np.array(fit.centers)
    near = ((points[:, None] - centers) ** 2).sum(axis=2).argmin(axis=1)
    assert np.allclose([points[near == j].mean(axis=0) for j in range(5)], centers) and fit.sizes == np.bincount(near).tolist()
    assert fit.iterations <= 12


def test_kmeans_recovers_blobs_at_a_fixed_point(spark):
    rng = np.random.default_rng(2)
    centers = np.array([[0.0, 0.0], [10.0, 10.0], [0.0, 10.0]])
    pts = np.concatenate([c + rng.normal(scale=0.5, size=(100, 2)) for c in centers])
    df = spark.createDataFrame([(float(a), float(b)) for a, b in pts] + [(None, 1.0)], "x double, y double")
    fit = km.kmeans_fit(df, ["x", "y"], 3, seed=42)
    got = np.array(fit.centers)
    assert got[:, 0].tolist() == sorted(got[:, 0].tolist())
    for c in centers:
        assert np.min(np.linalg.norm(got - c, axis=1)) < 0.3
    d = ((pts[:, None, :] - got[None, :, :]) ** 2).sum(-1)
    lab = d.argmin(1)
    for j in range(3):
        assert np.allclose(pts[lab == j].mean(0), got[j], atol=1e-9)
        assert fit.sizes[j] == (lab == j).sum()
    assert fit.total_wcss == pytest.approx(d.min(1).sum(), rel=1e-9)
    one = km.kmeans_fit(spark.createDataFrame([(1.0,), (2.0,), (3.0,)], "x double"), ["x"], 1)
    assert one.total_wcss == pytest.approx(2.0)
    assigned = km.assign_clusters(df, ["x", "y"], fit.centers, "c", "dist").collect()
    assert assigned[-1].c is None
