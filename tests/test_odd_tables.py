"""Every job runs over the small tables with nulls, repeated rows and repeated keys,
and the laws the results promise hold there."""

import pytest
from pyspark.sql import functions as F

from assay.plans import housing, housing_analysis, sales, tax_model
from assay.streaming import latest_sale

from .compare import assert_same_rows, duck_result
from .test_reference_sql import JOBS, SQL

OTHER_JOBS = {
    "trend_line": housing_analysis.trend_line,
    "kmeans_location": housing_analysis.kmeans_location,
    "kmeans_numeric": housing_analysis.kmeans_numeric,
    "assign_clusters": housing_analysis.assign_clusters,
    "cluster_error_ttests": housing_analysis.cluster_error_ttests,
    "cluster_error_means": housing_analysis.cluster_error_means,
    "cluster_analysis": housing_analysis.cluster_analysis,
    "approx_quantiles": sales.approx_quantiles,
}


@pytest.fixture(scope="module")
def odd(data_dir):
    return f"{data_dir}/odd"


@pytest.mark.parametrize("name", sorted(SQL))
def test_reference_on_odd_tables(spark, odd, name):
    assert_same_rows(JOBS[name](spark, odd), duck_result(odd, SQL[name]))


@pytest.mark.parametrize("name", sorted(OTHER_JOBS))
def test_runs_on_odd_tables(spark, odd, name):
    assert not OTHER_JOBS[name](spark, odd).isEmpty()


def test_stream_equals_batch_on_odd_tables(spark, odd):
    got = latest_sale.latest_sale_stream(spark, odd)
    want = housing.latest_per_key(spark, odd)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_split_laws(spark, odd):
    s = housing.housing_split_scaled(spark, odd)
    per_key = s.groupBy("parcelid").agg(F.countDistinct("split").alias("k"))
    assert per_key.where("k > 1").count() == 0
    assert s.count() == housing.load_clean(spark, odd).count()
    train = s.where("split = 'train'")
    means = train.agg(*[F.avg(c).alias(c) for c in housing.SCALED_FEATURES]).first()
    assert all(abs(means[c]) < 1e-9 for c in housing.SCALED_FEATURES)


def test_model_laws(spark, odd):
    res = tax_model.residuals(spark, odd)
    for r in res.groupBy("fips").agg(F.sum("residual").alias("s"), F.avg("y").alias("m")).collect():
        assert abs(r.s) <= 1e-6 * abs(r.m) * 1000
    ladder = {r.Model: r for r in tax_model.model_ladder_complex(spark, odd).collect()}
    assert len(ladder) == 10 and ladder["target"].SSE == 0.0 and ladder["target"].R2 == 1.0


def test_cluster_laws(spark, odd):
    import numpy as np

    ss = housing.split_scaled(housing.load_clean(spark, odd))
    fit = housing_analysis.location_fit(ss)
    pts = np.array([(r.latitude, r.longitude) for r in ss.where("split = 'train'").select("latitude", "longitude").collect()], float)
    c = np.array(fit.centers)
    lab = ((pts[:, None, :] - c[None]) ** 2).sum(-1).argmin(1)
    for j in range(len(c)):
        assert (lab == j).sum() == fit.sizes[j] > 0
        assert np.allclose(pts[lab == j].mean(0), c[j], rtol=1e-9)


def test_ladders_agree(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    simple = {r.Model: r for r in tax_model.model_ladder_simple(spark, folder).collect()}
    complex_ = {r.Model: r for r in tax_model.model_ladder_complex(spark, folder).collect()}
    pooled = tax_model.regression_metrics(spark, folder).first()
    assert simple["simple_model"].SSE == pytest.approx(pooled.SSE, rel=1e-12)
    for name, row in simple.items():
        assert complex_[name].SSE == pytest.approx(row.SSE, rel=1e-12) and complex_[name].n == row.n
    holdout = {r.Model: r for r in tax_model.model_holdout(spark, folder).collect()}
    assert holdout["simple_model"].SSE == pytest.approx(pooled.SSE, rel=1e-12)
    assert len(holdout) == 7
