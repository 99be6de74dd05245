"""Tax-value models: baselines, pooled and per-county least squares, and the model ladder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import clean as cl
from ..operators import profile as pr
from ..operators import regress as rg
from ..operators import stats as st
from ..operators.ranks import quantile_row
from ..operators.split import HOUSING_SPLIT, split_three_way
from ..sources import read_table

SEED = 42
COUNTIES = {6037: "la", 6059: "or", 6111: "vent"}
MODEL_COLUMNS = ["tax_value", "bedrooms", "baths", "bath_adv", "sq_feet", "squared_sq_feet", "lot_size", "year_built"]
SIMPLE = ["bedrooms", "baths", "sq_feet"]
COMPLEX = ["bedrooms", "bath_adv", "squared_sq_feet", "lot_size", "year_built"]
TARGET = "tax_value"


def modelling_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Assessments of the three counties with every model column finite, split by parcel."""
    a = read_table(spark, folder, "assessments")
    a = cl.finite_rows(a.where(F.col("fips").isin(list(COUNTIES))), MODEL_COLUMNS)
    return split_three_way(a, "parcelid", SEED, HOUSING_SPLIT)


def _train(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("split") == "train")


def baselines(train: DataFrame) -> tuple[float, float]:
    """Train mean and median of the target, each truncated toward zero."""
    mean = train.agg(F.avg(TARGET)).first()[0]
    median = quantile_row(train, TARGET, [0.5])[0.5]
    return float(int(mean)) if mean is not None else None, float(int(median)) if median is not None else None


def county_model_name(kind: str):
    expr = None
    for code, short in COUNTIES.items():
        cond = F.col("fips") == code
        label = F.lit(f"{short}_{kind}_model")
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def _ladder_long(train: DataFrame, county_kinds: list[tuple[str, rg.OLSFit, int]]) -> DataFrame:
    mean_b, median_b = baselines(train)
    pooled = rg.fit_ols(train, TARGET, SIMPLE)
    scored = rg.predict_ols(train, pooled, "__pooled")
    entries = [
        F.struct(F.lit("target").alias("Model"), F.col(TARGET).alias("yhat"), F.lit(0).alias("p")),
        F.struct(F.lit("baseline_mean").alias("Model"), F.lit(mean_b).alias("yhat"), F.lit(0).alias("p")),
        F.struct(F.lit("baseline_median").alias("Model"), F.lit(median_b).alias("yhat"), F.lit(0).alias("p")),
        F.struct(F.lit("simple_model").alias("Model"), F.col("__pooled").alias("yhat"), F.lit(len(SIMPLE)).alias("p")),
    ]
    for kind, fit, p in county_kinds:
        scored = rg.predict_ols(scored, fit, f"__county_{kind}")
        entries.append(
            F.struct(county_model_name(kind).alias("Model"), F.col(f"__county_{kind}").alias("yhat"), F.lit(p).alias("p"))
        )
    return scored.select(F.col(TARGET).alias("y"), F.inline(F.array(*entries))).where(F.col("Model").isNotNull())


ORDER = ["target", "baseline_mean", "baseline_median", "simple_model",
         "la_simple_model", "or_simple_model", "vent_simple_model",
         "la_complex_model", "or_complex_model", "vent_complex_model"]


def _ordered(metrics: DataFrame) -> DataFrame:
    pos = F.array_position(F.array(*[F.lit(m) for m in ORDER]), F.col("Model"))
    return metrics.orderBy(pos)


def ladder(rows: DataFrame, complex_models: bool) -> DataFrame:
    """Metrics of every model scored on its own train rows (one grouped pass)."""
    train = _train(rows)
    kinds = [("simple", rg.fit_ols(train, TARGET, SIMPLE, by="fips", few=True), len(SIMPLE))]
    if complex_models:
        kinds.append(("complex", rg.fit_ols(train, TARGET, COMPLEX, by="fips", few=True), len(COMPLEX)))
    return _ordered(rg.metrics_by_model(_ladder_long(train, kinds)))


def model_ladder_simple(spark: SparkSession, folder: str) -> DataFrame:
    """Target, two baselines, the pooled model and three county models, scored on train."""
    return ladder(modelling_rows(spark, folder), complex_models=False)


def model_ladder_complex(spark: SparkSession, folder: str) -> DataFrame:
    """The seven-row ladder plus three five-feature county models."""
    return ladder(modelling_rows(spark, folder), complex_models=True)


def model_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Train-scored target, baselines and pooled model, and the five-feature county
    models fitted on train and scored on test rows."""
    rows = modelling_rows(spark, folder)
    train = _train(rows)
    head = rg.metrics_by_model(_ladder_long(train, []))
    fit = rg.fit_ols(train, TARGET, COMPLEX, by="fips")
    test = rg.predict_ols(rows.where(F.col("split") == "test"), fit, "__complex")
    tail = rg.metrics_by_model(
        test.select(county_model_name("complex").alias("Model"), F.col(TARGET).alias("y"),
                    F.col("__complex").alias("yhat"), F.lit(len(COMPLEX)).alias("p"))
    )
    return _ordered(head.unionByName(tail))


def explained_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of tax-value variance each ladder model explains and leaves unexplained."""
    return rg.explained_share(model_ladder_complex(spark, folder))


def baseline_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Every train row with its target and the truncated mean and median predictions."""
    train = _train(modelling_rows(spark, folder))
    mean_b, median_b = baselines(train)
    return train.select("parcelid", F.col(TARGET).alias("target"),
                        F.lit(mean_b).cast("double").alias("baseline_mean"),
                        F.lit(median_b).cast("double").alias("baseline_median"))


def _pooled(spark: SparkSession, folder: str):
    train = _train(modelling_rows(spark, folder))
    return train, rg.fit_ols(train, TARGET, SIMPLE)


def ols_pooled(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients of the pooled three-feature model fitted on all train rows."""
    _train_rows, fit = _pooled(spark, folder)
    return rg.coefficients_table(spark, fit)


def ols_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients of one five-feature model per county, fitted on its train rows."""
    train = _train(modelling_rows(spark, folder))
    return rg.coefficients_table(spark, rg.fit_ols(train, TARGET, COMPLEX, by="fips"))


def residuals(spark: SparkSession, folder: str) -> DataFrame:
    """Actual, predicted and residual tax value of each county's five-feature model on train."""
    train = _train(modelling_rows(spark, folder))
    scored = rg.predict_ols(train, rg.fit_ols(train, TARGET, COMPLEX, by="fips"), "yhat")
    return scored.select("parcelid", "fips", F.col(TARGET).alias("y"), "yhat", (F.col(TARGET) - F.col("yhat")).alias("residual"))


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Fit metrics of the pooled model on its train rows."""
    train, fit = _pooled(spark, folder)
    return rg.regression_metrics(rg.predict_ols(train, fit, "yhat"), TARGET, "yhat", len(SIMPLE), "simple_model")


def compare_models(spark: SparkSession, folder: str) -> DataFrame:
    """Metrics of the target, both baselines and the pooled model over the train rows."""
    train, fit = _pooled(spark, folder)
    mean_b, median_b = baselines(train)
    table = rg.predict_ols(train, fit, "simple_model").select(
        F.col(TARGET).alias("target"), F.lit(mean_b).alias("baseline_mean"), F.lit(median_b).alias("baseline_median"),
        "simple_model",
    )
    out = rg.compare_models(table, "target", {"target": 0, "baseline_mean": 0, "baseline_median": 0, "simple_model": len(SIMPLE)})
    return _ordered(out)


def beats_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the pooled model's train SSE is below the mean predictor's."""
    train, fit = _pooled(spark, folder)
    return rg.beats_baseline(rg.predict_ols(train, fit, "yhat"), TARGET, "yhat")


def finite_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Assessments whose model values are all finite."""
    return cl.finite_rows(read_table(spark, folder, "assessments"), MODEL_COLUMNS)


def drop_incomplete_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Assessments holding a value (not null, not NaN) in every column."""
    return cl.drop_incomplete_rows(read_table(spark, folder, "assessments"))


def segment_split(spark: SparkSession, folder: str) -> DataFrame:
    """Modelling rows of the three counties with the simple-model columns."""
    rows = modelling_rows(spark, folder)
    return cl.segment_filter(rows, "fips", list(COUNTIES), ["parcelid", "fips", "tax_value", "bedrooms", "baths", "sq_feet"])


def spearman_test(spark: SparkSession, folder: str) -> DataFrame:
    """Spearman rank correlation of tax value and living area over all modelling rows."""
    return st.spearman_test(modelling_rows(spark, folder), "tax_value", "sq_feet")


def target_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson r of each simple and complex model variable with tax value."""
    sets = {"simple": [TARGET, *SIMPLE], "complex": [TARGET, *COMPLEX]}
    return st.target_correlations(modelling_rows(spark, folder), TARGET, sets)


def box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot numbers of every model variable over all modelling rows."""
    return pr.box_stats(modelling_rows(spark, folder), MODEL_COLUMNS)


def grouped_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Per-county histograms of tax value and area (50 bins) and bedrooms and baths (4)."""
    rows = modelling_rows(spark, folder)
    return pr.grouped_histogram(rows, {"tax_value": 50, "sq_feet": 50, "bedrooms": 4, "baths": 4}, "fips")
