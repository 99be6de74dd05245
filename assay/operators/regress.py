"""Least squares per segment, predictions and model metrics.

A fit is one grouped aggregate of means and population covariances (Spark's
numerically stable merge of running moments), so each segment's normal
equations are p x p numbers however many rows it has.  Tasks solve them with
NumPy, a batch of segments at a time; predictions join the resulting table of one
row per segment, which the planner broadcasts when it is small.  Only a pooled
model, and those of a few known segments, are solved on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass
class OLSFit:
    features: list[str]
    by: str | None = None
    #: A pooled model: (n, intercept, coefficients), or None without rows.
    pooled: tuple[int, float, list[float]] | None = None
    #: Models by segment: ``by``, n, intercept, coefficients.
    segments: DataFrame | None = None


def _complete(features: Sequence[str], y: str) -> Column:
    cond = F.lit(True)
    for c in [*features, y]:
        x = F.col(c).cast("double")
        cond = cond & x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    return cond


def solve_normal(xbar: np.ndarray, ybar: float, cxx: np.ndarray, cxy: np.ndarray) -> tuple[float, np.ndarray]:
    """Intercept and coefficients minimising squared residuals from centred moments.

    Solved on correlation scale, so a feature in the tens of millions does not
    swamp one near 1.  When the fit is not unique, the minimum-norm solution
    (in the original units) is returned.
    """
    p = len(xbar)
    if p == 0:
        return float(ybar), np.zeros(0)
    sd = np.sqrt(np.clip(np.diag(cxx), 0, None))
    safe = np.where(sd > 0, sd, 1.0)
    a = cxx / np.outer(safe, safe)
    b = cxy / safe
    sv = np.linalg.svd(a, compute_uv=False)
    tol = max(sv.max(initial=0.0), 1.0) * 1e-10
    rank = int((sv > tol).sum())
    if rank == p and np.all(sd > 0):
        beta = np.linalg.solve(a, b) / safe
    else:
        u, s, vt = np.linalg.svd(cxx)
        keep = s > s.max(initial=0.0) * 1e-13 if rank == 0 else np.arange(len(s)) < rank
        inv = np.where(keep, 1.0 / np.where(s > 0, s, 1.0), 0.0)
        beta = vt.T @ (inv * (u.T @ cxy))
    return float(ybar - xbar @ beta), beta


def fit_ols(df: DataFrame, y: str, features: Sequence[str], by: str | None = None, few: bool = False) -> OLSFit:
    """Least squares with an intercept of ``y`` on ``features``, one model per ``by`` value
    (one pooled model when None), over rows where all are finite.  ``few`` says that ``by`` has
    a handful of values at most: their models are then solved at once and not in the plan of each use."""
    feats = list(features)
    rows = df.where(_complete(feats, y)).select(
        *([F.col(by)] if by else []), *[F.col(c).cast("double").alias(c) for c in [*feats, y]]
    )
    pairs = [(i, j) for i in range(len(feats)) for j in range(len(feats))]
    aggs = [
        F.count(F.lit(1)).alias("n"), F.avg(y).alias("my"), F.array(*map(F.avg, feats)).alias("mx"),
        F.array(*[F.covar_pop(feats[min(p)], feats[max(p)]) for p in pairs]).alias("cxx"), F.array(*[F.covar_pop(f, y) for f in feats]).alias("cxy"),
    ]

    def solve(moments: tuple) -> tuple[float, list[float]]:
        square = np.array(moments.cxx, float).reshape(len(feats), len(feats))
        b0, beta = solve_normal(np.array(moments.mx, float), moments.my, square, np.array(moments.cxy, float))
        return b0, beta.tolist()

    if by is None:
        row = rows.agg(*aggs).first()
        return OLSFit(feats, pooled=(int(row["n"]), *solve(row)) if row["n"] else None)

    def solve_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for some in batches:
            found = [solve(r) for r in some.itertuples(index=False)]
            yield pd.DataFrame({by: some[by], "n": some["n"], "intercept": [b for b, _ in found], "coefficients": [c for _, c in found]})

    kind = rows.schema[by].dataType.simpleString()
    moments = rows.groupBy(by).agg(*aggs)
    schema = f"`{by}` {kind}, n bigint, intercept double, coefficients array<double>"
    if few:
        models = [(m[by], m["n"], *solve(m)) for m in moments.collect()]
        return OLSFit(feats, by, segments=F.broadcast(df.sparkSession.createDataFrame(models, schema)))
    return OLSFit(feats, by, segments=moments.mapInPandas(solve_all, schema))


def coefficients_table(spark: SparkSession, fit: OLSFit) -> DataFrame:
    """One row per (segment, term): term 'intercept' or a feature name, coefficient, n."""
    models = fit.segments
    if models is None:
        models = spark.createDataFrame([fit.pooled] if fit.pooled else [], "n bigint, intercept double, coefficients array<double>")
    terms = [F.struct(F.lit("intercept").alias("term"), F.col("intercept").alias("coefficient"))]
    terms += [F.struct(F.lit(f).alias("term"), F.col("coefficients")[i].alias("coefficient")) for i, f in enumerate(fit.features)]
    return models.select(*([fit.by] if fit.by else []), "n", F.inline(F.array(*terms))).select(
        *([fit.by] if fit.by else []), "term", "coefficient", "n"
    )


def predict_ols(df: DataFrame, fit: OLSFit, alias: str = "yhat") -> DataFrame:
    """Add the fitted value of each row's model (null for an unseen segment, or without a model)."""
    if fit.by is None:
        _, b0, beta = fit.pooled or (0, None, [None] * len(fit.features))
        terms = [F.lit(b).cast("double") * F.col(f).cast("double") for f, b in zip(fit.features, beta)]
        return df.withColumn(alias, sum(terms, F.lit(b0).cast("double")))
    models = fit.segments.select(F.col(fit.by).alias("__seg"), F.col("intercept").alias("__b0"), F.col("coefficients").alias("__b"))
    terms = [F.col("__b")[i] * F.col(f).cast("double") for i, f in enumerate(fit.features)]
    joined = df.join(models, df[fit.by] == models["__seg"], "left")
    return joined.withColumn(alias, sum(terms, F.col("__b0"))).drop("__seg", "__b0", "__b")


METRIC_COLUMNS = ["n", "ESS", "SSE", "TSS", "MSE", "RMSE", "R2", "AdjR2"]


def metrics_by_model(long: DataFrame, model: str = "Model", y: str = "y", yhat: str = "yhat", p: str = "p") -> DataFrame:
    """Per model over its scored rows: n, ESS = sum (yhat - mean y)^2, SSE, TSS = ESS + SSE,
    MSE, RMSE, R2 = 1 - SSE / sum (y - mean y)^2 and AdjR2 = 1 - (1 - R2)(n - 1)/(n - p - 1).

    ESS and the total sum come from population variances, merged stably
    across partitions: ESS = n (var(yhat) + (mean yhat - mean y)^2).
    """
    g = long.groupBy(model).agg(
        F.count(F.lit(1)).alias("n"),
        F.first(p).alias("__p"),
        F.avg(y).alias("__my"),
        F.avg(yhat).alias("__mh"),
        F.var_pop(y).alias("__vy"),
        F.var_pop(yhat).alias("__vh"),
        F.sum((F.col(y) - F.col(yhat)) * (F.col(y) - F.col(yhat))).alias("SSE"),
    )
    n = F.col("n").cast("double")
    ess = n * (F.col("__vh") + (F.col("__mh") - F.col("__my")) * (F.col("__mh") - F.col("__my")))
    sst = n * F.col("__vy")
    r2 = F.when(sst > 0, 1 - F.col("SSE") / sst)
    dof = F.col("n") - F.col("__p") - 1
    adj = F.when(dof > 0, 1 - (1 - r2) * (n - 1) / dof.cast("double"))
    return g.select(
        model,
        F.col("n").cast("bigint").alias("n"),
        ess.alias("ESS"),
        F.col("SSE"),
        (ess + F.col("SSE")).alias("TSS"),
        (F.col("SSE") / n).alias("MSE"),
        F.sqrt(F.col("SSE") / n).alias("RMSE"),
        r2.alias("R2"),
        adj.alias("AdjR2"),
    )


def regression_metrics(df: DataFrame, y: str, yhat: str, p: int, name: str = "model") -> DataFrame:
    """Metrics of one prediction column as one row named ``name``."""
    long = df.select(F.lit(name).alias("Model"), F.col(y).cast("double").alias("y"),
                     F.col(yhat).cast("double").alias("yhat"), F.lit(p).alias("p"))
    return metrics_by_model(long)


def compare_models(df: DataFrame, y: str, models: Mapping[str, int]) -> DataFrame:
    """One metrics row per prediction column (name -> feature count), all scored against
    ``y`` in a single pass: the rows are unpivoted and aggregated by model."""
    entries = [
        F.struct(F.lit(m).alias("Model"), F.col(m).cast("double").alias("yhat"), F.lit(p).alias("p")) for m, p in models.items()
    ]
    long = df.select(F.col(y).cast("double").alias("y"), F.inline(F.array(*entries)))
    return metrics_by_model(long)


def beats_baseline(df: DataFrame, y: str, yhat: str) -> DataFrame:
    """One row: the model's SSE, the mean predictor's SSE (n var(y)) and whether the model's
    is strictly lower."""
    row = df.agg(
        F.sum((F.col(y) - F.col(yhat)) * (F.col(y) - F.col(yhat))).alias("sse_model"),
        (F.count(F.col(y)) * F.var_pop(y)).alias("sse_baseline"),
    )
    return row.withColumn("better", F.col("sse_model") < F.col("sse_baseline"))


def explained_share(metrics: DataFrame, column: str = "AdjR2") -> DataFrame:
    """Per model: the share of variance explained (``column``) and its complement."""
    return metrics.select("Model", F.col(column).alias("explained"), (1 - F.col(column)).alias("unexplained"))
