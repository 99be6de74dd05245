"""Jobs without reference SQL, checked against NumPy brute force on the stored tables."""

import math

import numpy as np
import pandas as pd
import pytest

from assay.operators.profile import grouped_density
from assay.plans import housing, housing_analysis, sales, tax_model


def test_grouped_density_equals_numpy(spark):
    rng = np.random.default_rng(9)
    rows = [("a", float(v)) for v in rng.normal(size=300)] + [("b", float(v)) for v in rng.normal(2, 0.5, 40)]
    rows += [("c", 1.0), ("d", 2.0), ("d", 2.0), (None, 0.5), ("a", None)]  # one-row, constant and null groups
    df = spark.createDataFrame(rows, "g string, x double").repartition(3)
    got = grouped_density(df, "x", "g", 200).toPandas()
    assert set(got["g"]) == {"a", "b"}
    for g in ("a", "b"):
        xs = np.array([v for k, v in rows if k == g and v is not None])
        h = xs.std(ddof=1) * len(xs) ** (-0.2)
        grid = np.linspace(xs.min() - 3 * h, xs.max() + 3 * h, 200)
        want = np.exp(-0.5 * ((grid[:, None] - xs[None, :]) / h) ** 2).sum(1) / (len(xs) * h * math.sqrt(2 * math.pi))
        sub = got[got["g"] == g].sort_values("point")
        assert np.allclose(sub["x"].to_numpy(), grid) and np.allclose(sub["density"].to_numpy(), want, rtol=1e-10)


def test_approx_quantiles_rank_bound(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    vals = np.sort(pd.read_parquet(f"{folder}/valuations.parquet")["logerror"].dropna().to_numpy())
    n = len(vals)
    for r in sales.approx_quantiles(spark, folder).collect():
        target = math.ceil(r.q * n)
        lo = np.searchsorted(vals, r.value, "left") + 1
        hi = np.searchsorted(vals, r.value, "right")
        assert r.value in vals
        assert lo - 0.001 * n <= target <= hi + 0.001 * n


def _modelling(folder):
    a = pd.read_parquet(f"{folder}/assessments.parquet")
    cols = tax_model.MODEL_COLUMNS
    a = a[a["fips"].isin([6037, 6059, 6111])]
    a = a[np.isfinite(a[cols]).all(axis=1)]
    import hashlib

    u = a["parcelid"].map(lambda k: int(hashlib.md5(f"42:{k}".encode()).hexdigest()[:8], 16) / 2**32)
    a = a.assign(split=np.where(u < 0.2, "test", np.where(u < 0.44, "validate", "train")))
    return a


def _lstsq(df, feats):
    X, y = df[feats].to_numpy(float), df["tax_value"].to_numpy(float)
    Xc = X - X.mean(0)
    beta = np.linalg.lstsq(Xc, y - y.mean(), rcond=None)[0]
    return y.mean() - X.mean(0) @ beta, beta


def test_county_models_and_holdout_equal_numpy(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = _modelling(folder)
    train, test = rows[rows.split == "train"], rows[rows.split == "test"]
    got = {(r.fips, r.term): r.coefficient for r in tax_model.ols_by_segment(spark, folder).collect()}
    holdout = {r.Model: r for r in tax_model.model_holdout(spark, folder).collect()}
    for fips, name in ((6037, "la"), (6059, "or"), (6111, "vent")):
        b0, beta = _lstsq(train[train.fips == fips], tax_model.COMPLEX)
        assert got[(fips, "intercept")] == pytest.approx(b0, rel=1e-6, abs=1e-3)
        for f, b in zip(tax_model.COMPLEX, beta):
            assert got[(fips, f)] == pytest.approx(b, rel=1e-6, abs=1e-9)
        t = test[test.fips == fips]
        yhat = b0 + t[tax_model.COMPLEX].to_numpy(float) @ beta
        y = t["tax_value"].to_numpy(float)
        sse = ((y - yhat) ** 2).sum()
        row = holdout[f"{name}_complex_model"]
        assert row.n == len(t) and row.SSE == pytest.approx(sse, rel=1e-8)
        assert row.R2 == pytest.approx(1 - sse / ((y - y.mean()) ** 2).sum(), rel=1e-8)


def test_assign_clusters_picks_the_nearest(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    out = housing_analysis.assign_clusters(spark, folder).toPandas()
    centers = housing_analysis.kmeans_location(spark, folder).orderBy("cluster").toPandas()[["latitude", "longitude"]].to_numpy()
    ss = housing.housing_split_scaled(spark, folder).select("parcelid", "logerror", "latitude", "longitude").toPandas()
    merged = out.merge(ss, on=["parcelid", "logerror"])
    pts = merged[["latitude", "longitude"]].to_numpy(float)
    d = np.sqrt(((pts[:, None, :] - centers[None]) ** 2).sum(-1))
    assert (merged["location_cluster"].to_numpy() == d.argmin(1)).all()
    assert np.allclose(merged["distance"].to_numpy(), d.min(1))
    assert set(out["split"]) <= {"train", "validate", "test"}


def test_elbow_table(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    out = housing_analysis.kmeans_elbow(spark, folder).orderBy("k").toPandas()
    assert out["k"].tolist() == list(range(1, 10))
    tr = housing.self_scaled_train(housing.load_clean(spark, folder)).select(*housing.SELF_SCALED).toPandas().dropna()
    wcss1 = float(len(tr) * tr.var(ddof=0).sum())
    assert out["wcss"].iloc[0] == pytest.approx(wcss1, rel=1e-9)
    w = out["wcss"].to_numpy()
    assert np.allclose(out["delta"].to_numpy()[:-1], np.round(w[:-1] - w[1:]), atol=1.0)


def test_cluster_ttests_equal_numpy(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    labelled = housing_analysis.labelled_splits(spark, folder).where("split = 'train'").toPandas()
    got = {(r.clustering, r.cluster): r for r in housing_analysis.cluster_error_ttests(spark, folder).collect()}
    mu = labelled["logerror"].mean()
    for clustering in ("location", "size"):
        for c, grp in labelled.groupby(f"{clustering}_cluster"):
            v = grp["logerror"].to_numpy()
            row = got[(clustering, c)]
            assert row.n == len(v)
            if len(v) < 2 or v.std(ddof=1) == 0:
                assert row.t_stat is None and row.significant is False
                continue
            t = (v.mean() - mu) / (v.std(ddof=1) / math.sqrt(len(v)))
            assert row.t_stat == pytest.approx(t, rel=1e-9)
            assert row.overall_mean == pytest.approx(mu, rel=1e-12)


def test_trend_lines_equal_polyfit(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    tr = housing.train_rows(housing.load_clean(spark, folder)).toPandas()
    got = {r.x: r for r in housing_analysis.trend_line(spark, folder).collect()}
    y = tr["logerror"].abs().to_numpy()
    for x in ("sqft", "garage_sqft"):
        xs = tr[x].to_numpy(float)
        slope, intercept = np.polyfit(xs, y, 1)
        assert got[x].m == len(xs)
        assert got[x].slope == pytest.approx(slope, rel=1e-8) and got[x].intercept == pytest.approx(intercept, rel=1e-8)
        assert got[x].r == pytest.approx(np.corrcoef(xs, y)[0, 1], rel=1e-8)
