"""Each job whose result SQL can state, against its reference SQL at sf0.01."""

import pytest

from assay.plans import housing, housing_analysis, mall, profiles, sales, tax_model
from assay.plans.reference_sql import reference_sql
from assay.streaming import latest_sale

from .compare import assert_same_rows, duck_result

JOBS = {
    "acquisition_rejects": housing.acquisition_rejects,
    "exact_split": housing.exact_split_job,
    "mall_exact_split": mall.mall_exact_split,
    "ols_by_segment": tax_model.ols_by_segment,
    "residuals": tax_model.residuals,
    "model_ladder_complex": tax_model.model_ladder_complex,
    "model_holdout": tax_model.model_holdout,
    "explained_share": tax_model.explained_share,
    "grouped_density": housing_analysis.grouped_density,
    "latest_sale_stream": latest_sale.latest_sale_stream,
    "ols_pooled": tax_model.ols_pooled,
    "regression_metrics": tax_model.regression_metrics,
    "beats_baseline": tax_model.beats_baseline,
    "compare_models": tax_model.compare_models,
    "model_ladder_simple": tax_model.model_ladder_simple,
    "pearson_test": housing_analysis.pearson_test,
    "feature_ranking": housing_analysis.feature_ranking,
    "county_error_anova": housing_analysis.county_error_anova,
    "group_ttest": housing_analysis.group_ttest,
    "spearman_test": tax_model.spearman_test,
    "drop_all_null_columns": housing.drop_all_null_columns,
    "drop_sparse_columns": housing.drop_sparse_columns,
    "drop_sparse_rows": housing.drop_sparse_rows,
    "inner_join": housing.inner_join,
    "drop_incomplete_rows": tax_model.drop_incomplete_rows,
    "latest_per_key": housing.latest_per_key,
    "group_max": housing.group_max,
    "distinct_rows": housing.distinct_rows,
    "lookup_join": housing.lookup_join,
    "housing_acquire": housing.housing_acquire,
    "housing_acquire_cached": housing.housing_acquire_cached,
    "handle_missing": housing.handle_missing_job,
    "housing_clean": housing.housing_clean,
    "split_three_way": housing.split_three_way_job,
    "housing_split_scaled": housing.housing_split_scaled,
    "standard_scale_self": housing.standard_scale_self,
    "bin_values": housing.bin_values,
    "indicator_columns": housing.indicator_columns,
    "county_error_summary": housing_analysis.county_error_summary,
    "age_error_means": housing_analysis.age_error_means,
    "county_error_histogram": housing_analysis.county_error_histogram,
    "location_map_grid": housing_analysis.location_map_grid,
    "zip_error_grid": housing_analysis.zip_error_grid,
    "bath_error_boxes": housing_analysis.bath_error_boxes,
    "drop_suffix_columns": housing.drop_suffix_columns,
    "rule_filter": housing.rule_filter,
    "fill_nulls": housing.fill_nulls,
    "recode_values": housing.recode_values,
    "county_label": housing.county_label,
    "null_profile": profiles.null_profile,
    "acquired_null_profile": profiles.acquired_null_profile,
    "schema_profile": profiles.schema_profile,
    "describe_numeric": profiles.describe_numeric,
    "value_counts": profiles.value_counts,
    "head_rows": profiles.head_rows,
    "zero_value_audit": profiles.zero_value_audit,
    "sqft_iqr_outliers": profiles.sqft_iqr_outliers,
    "histogram": sales.histogram,
    "mall_acquire": mall.mall_acquire,
    "mall_split": mall.mall_split,
    "one_hot": mall.one_hot,
    "quantiles": mall.quantiles,
    "quantile_trim": mall.quantile_trim,
    "iqr_outliers": mall.iqr_outliers,
    "minmax_scale": mall.minmax_scale,
    "mall_prepare": mall.mall_prepare,
    "value_counts_all": mall.value_counts_all,
    "mall_spending_histogram": mall.mall_spending_histogram,
    "finite_rows": tax_model.finite_rows,
    "segment_split": tax_model.segment_split,
    "baseline_predictions": tax_model.baseline_predictions,
    "target_correlations": tax_model.target_correlations,
    "box_stats": tax_model.box_stats,
    "grouped_histogram": tax_model.grouped_histogram,
}

SQL = reference_sql()


def test_every_reference_has_a_job():
    assert set(SQL) <= set(JOBS)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference(spark, data_dir, name):
    folder = f"{data_dir}/sf0.01"
    assert_same_rows(JOBS[name](spark, folder), duck_result(folder, SQL[name]))


def test_rename_columns_keeps_values(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    renamed = housing.rename_columns(spark, folder)
    acquired = housing.housing_acquire(spark, folder)
    assert len(renamed.columns) == len(acquired.columns)
    assert {"sqft", "bath", "zip", "tax_amount"} <= set(renamed.columns)
    back = renamed.withColumnsRenamed({v: k for k, v in housing.RENAMES.items()})
    assert back.exceptAll(acquired).count() == 0 and acquired.exceptAll(back).count() == 0
