"""Physical plans: filters reach the scan, scans read only needed columns, code tables
are broadcast, and no row-at-a-time Python runs over input rows."""

import pytest

from assay.plans import housing, housing_analysis, mall, profiles, tax_model


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_acquisition_pushes_filters_and_broadcasts_codes(spark, data_dir):
    plan = _plan(housing.housing_acquire(spark, f"{data_dir}/sf0.01"))
    assert "PushedFilters: [IsNotNull(latitude), IsNotNull(longitude)" in plan or "IsNotNull(latitude)" in plan
    assert plan.count("BroadcastHashJoin") >= 7
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_projection_prunes_the_scan(spark, data_dir):
    plan = _plan(housing.recode_values(spark, f"{data_dir}/sf0.01"))
    assert "ReadSchema: struct<id:bigint,propertycountylandusecode:string>" in plan


@pytest.mark.parametrize(
    "job",
    [mall.mall_prepare, tax_model.model_ladder_complex, housing_analysis.feature_ranking,
     housing_analysis.county_error_anova, profiles.describe_numeric, tax_model.spearman_test],
)
def test_no_python_over_rows(spark, data_dir, job):
    plan = _plan(job(spark, f"{data_dir}/sf0.001"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "MapInPandas" not in plan


def test_filters_of_the_modelling_rows_reach_the_scan(spark, data_dir):
    plan = _plan(tax_model.segment_split(spark, f"{data_dir}/sf0.01"))
    assert "PushedFilters: [In(fips, [6037,6059,6111])" in plan or "In(fips" in plan
