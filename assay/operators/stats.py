"""Correlation, rank correlation, one-way ANOVA, one-sample t-tests and fitted lines.

Each test is one aggregate over the input (pairwise-complete rows), with
p-values computed on the aggregated rows only.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.pvalues import f_upper_p, t_quantile, t_two_sided_p
from .ranks import with_average_rank
from .relational import sort_rows


def _ok(c: str) -> Column:
    x = F.col(c).cast("double")
    return x.isNotNull() & ~F.isnan(x)


def _pair_moments(x: str, y: str, tag: str) -> list[Column]:
    both = _ok(x) & _ok(y)
    xv = F.when(both, F.col(x).cast("double"))
    yv = F.when(both, F.col(y).cast("double"))
    return [
        F.count(F.when(both, F.lit(1))).alias(f"{tag}_m"),
        F.covar_pop(xv, yv).alias(f"{tag}_cov"),
        F.stddev_pop(xv).alias(f"{tag}_sx"),
        F.stddev_pop(yv).alias(f"{tag}_sy"),
    ]


def _r_from(tag: str) -> Column:
    denom = F.col(f"{tag}_sx") * F.col(f"{tag}_sy")
    r = F.col(f"{tag}_cov") / denom
    # greatest and least skip nulls, so clamp only where r is defined
    return F.when(denom > 0, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def correlation_p(r: Column, m: Column) -> Column:
    """Two-sided p of Pearson r on m pairs: t = r sqrt((m-2)/(1-r^2)), m-2 degrees of freedom.

    0 when |r| = 1; null when r is null or m < 3.
    """
    dof = (m - 2).cast("double")
    t = r * F.sqrt(dof / (1 - r * r))
    return F.when(r.isNull() | (m < 3), F.lit(None)).when(F.abs(r) >= 1, F.lit(0.0)).otherwise(t_two_sided_p(t, dof))


def pearson_test(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row: x, y, m (pairwise-complete rows), r and its two-sided p_value.
    Null r and p when m < 3 or either column is constant."""
    row = df.agg(*_pair_moments(x, y, "p"))
    r = F.when(F.col("p_m") >= 3, _r_from("p"))
    return row.select(
        F.lit(x).alias("x"),
        F.lit(y).alias("y"),
        F.col("p_m").cast("bigint").alias("m"),
        r.alias("r"),
        correlation_p(r, F.col("p_m")).alias("p_value"),
    )


def pearson_screen(df: DataFrame, target: str, features: Sequence[str], alpha: float = 0.05) -> DataFrame:
    """Per feature, all in one aggregate: Potential_Target, Coefficient (Pearson r with
    ``target`` on pairwise-complete rows), P_Value, Minus_P = 1 - p and Keep ('Yes' when
    Minus_P >= 1 - alpha), plus rank (largest Minus_P first, nulls last, ties by name)."""
    tags = [f"f{i}" for i in range(len(features))]
    row = df.agg(*[c for f, t in zip(features, tags) for c in _pair_moments(f, target, t)])
    entries = []
    for f, t in zip(features, tags):
        r = F.when(F.col(f"{t}_m") >= 3, _r_from(t))
        entries.append(
            F.struct(F.lit(f).alias("Potential_Target"), r.alias("Coefficient"), F.col(f"{t}_m").alias("__m"))
        )
    long = row.select(F.inline(F.array(*entries)))
    long = long.withColumn("P_Value", correlation_p(F.col("Coefficient"), F.col("__m")))
    long = long.withColumn("Minus_P", 1 - F.col("P_Value"))
    long = long.withColumn("Keep", F.when(F.col("Minus_P") >= 1 - alpha, F.lit("Yes")).otherwise(F.lit("No")))
    return sort_rows(long.drop("__m"), "Minus_P", "Potential_Target")


def spearman_test(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row: x, y, m, rho (Pearson correlation of average ranks) and its two-sided p.

    Each row takes its two ranks along from two range-partitioned sorts; none is looked up by value.
    """
    pairs = df.select(F.col(x).cast("double").alias("__x"), F.col(y).cast("double").alias("__y")).where(
        _ok("__x") & _ok("__y")
    )
    ranked = with_average_rank(with_average_rank(pairs, "__x", "__rx"), "__y", "__ry")
    row = ranked.agg(*_pair_moments("__rx", "__ry", "s"))
    rho = F.when(F.col("s_m") >= 3, _r_from("s"))
    return row.select(
        F.lit(x).alias("x"),
        F.lit(y).alias("y"),
        F.col("s_m").cast("bigint").alias("m"),
        rho.alias("rho"),
        correlation_p(rho, F.col("s_m")).alias("p_value"),
    )


def target_correlations(df: DataFrame, target: str, sets: Mapping[str, Sequence[str]]) -> DataFrame:
    """Per (set, variable): Pearson r with ``target`` (1 for the target itself, null for a
    constant variable) and its rank within the set, largest first, nulls last, ties by name.
    One aggregate covers every variable of every set."""
    variables = sorted({v for vs in sets.values() for v in vs})
    tags = {v: f"v{i}" for i, v in enumerate(variables)}
    row = df.agg(*[c for v in variables for c in _pair_moments(v, target, tags[v])])
    entries = []
    for name, vs in sets.items():
        for v in vs:
            entries.append(F.struct(F.lit(name).alias("model_set"), F.lit(v).alias("variable"), _r_from(tags[v]).alias("r")))
    long = row.select(F.inline(F.array(*entries)))
    w = Window.partitionBy("model_set").orderBy(F.col("r").desc_nulls_last(), F.col("variable").asc())
    return long.withColumn("rank", F.row_number().over(w)).orderBy("model_set", "rank")


def anova_oneway(df: DataFrame, group: str, value: str) -> DataFrame:
    """One row: k groups with rows, n rows, df_between, df_within, f_stat and the upper-tail
    p_value of F(k-1, n-k).  Null f and p when k < 2, n <= k or the within sum is 0.

    A grouped aggregate gives each group's n, mean and population variance;
    a second aggregate over those k rows combines them with the grand mean.
    """
    ok = _ok(value) & F.col(group).isNotNull()
    g = df.where(ok).groupBy(group).agg(
        F.count(F.lit(1)).alias("ng"), F.avg(value).alias("mg"), F.var_pop(value).alias("vg")
    )
    grand = df.where(ok).agg(F.avg(value)).first()[0]
    dev = F.col("mg") - F.lit(grand)
    out = g.agg(
        F.count(F.lit(1)).cast("bigint").alias("k"),
        F.coalesce(F.sum("ng"), F.lit(0)).cast("bigint").alias("n"),
        F.sum(F.col("ng") * dev * dev).alias("__ssb"),
        F.sum(F.col("ng") * F.col("vg")).alias("__ssw"),
    )
    valid = (F.col("k") >= 2) & (F.col("n") > F.col("k")) & (F.col("__ssw") > 0)
    d1 = (F.col("k") - 1).cast("double")
    d2 = (F.col("n") - F.col("k")).cast("double")
    f = F.when(valid, (F.col("__ssb") / d1) / (F.col("__ssw") / d2))
    return out.select(
        "k",
        "n",
        (F.col("k") - 1).cast("bigint").alias("df_between"),
        (F.col("n") - F.col("k")).cast("bigint").alias("df_within"),
        f.alias("f_stat"),
        F.when(valid, f_upper_p(f, d1, d2)).alias("p_value"),
    )


def group_ttest(df: DataFrame, group: str, value: str, alpha: float = 0.05) -> DataFrame:
    """Per group: one-sample t-test of its mean against the overall mean of all rows.

    The overall mean includes the group itself, and no multiple-test
    correction is applied.  Null t and p, and significant false, when the
    group has fewer than 2 rows or no spread.
    """
    ok = _ok(value) & F.col(group).isNotNull()
    rows = df.where(_ok(value))
    overall = rows.agg(F.avg(value)).first()[0]
    g = df.where(ok).groupBy(group).agg(
        F.count(F.lit(1)).alias("n"), F.avg(value).alias("__mean"), F.stddev_samp(value).alias("__s")
    )
    valid = (F.col("n") >= 2) & (F.col("__s") > 0)
    t = F.when(valid, (F.col("__mean") - F.lit(overall)) / (F.col("__s") / F.sqrt(F.col("n").cast("double"))))
    p = F.when(valid, t_two_sided_p(t, (F.col("n") - 1).cast("double")))
    return g.select(
        group,
        F.col("n").cast("bigint").alias("n"),
        F.col("__mean").alias(f"mean_{value}"),
        F.lit(overall).cast("double").alias("overall_mean"),
        t.alias("t_stat"),
        p.alias("p_value"),
        F.coalesce(p < alpha, F.lit(False)).alias("significant"),
    )


def trend_line(df: DataFrame, y: str, xs: Sequence[str], level: float = 0.95) -> DataFrame:
    """Per x: least-squares line of ``y`` on x with m, slope, intercept, r, residual and
    slope standard errors and a ``level`` interval for the slope.  Null when m < 3 or x is
    constant.  One aggregate over the rows for all x."""
    aggs = []
    for i, x in enumerate(xs):
        both = _ok(x) & _ok(y)
        xv, yv = F.when(both, F.col(x).cast("double")), F.when(both, F.col(y).cast("double"))
        aggs += [
            F.regr_count(yv, xv).alias(f"m{i}"),
            F.regr_slope(yv, xv).alias(f"b{i}"),
            F.regr_intercept(yv, xv).alias(f"a{i}"),
            F.regr_sxx(yv, xv).alias(f"sxx{i}"),
            F.regr_syy(yv, xv).alias(f"syy{i}"),
            F.regr_sxy(yv, xv).alias(f"sxy{i}"),
        ]
    row = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(x).alias("x"),
            F.col(f"m{i}").cast("bigint").alias("m"),
            F.col(f"b{i}").alias("slope"),
            F.col(f"a{i}").alias("intercept"),
            F.col(f"sxx{i}").alias("sxx"),
            F.col(f"syy{i}").alias("syy"),
            F.col(f"sxy{i}").alias("sxy"),
        )
        for i, x in enumerate(xs)
    ]
    long = row.select(F.inline(F.array(*entries)))
    valid = (F.col("m") >= 3) & (F.col("sxx") > 0)
    sse = F.greatest(F.lit(0.0), F.col("syy") - F.col("slope") * F.col("sxy"))
    resid_se = F.sqrt(sse / (F.col("m") - 2).cast("double"))
    slope_se = resid_se / F.sqrt(F.col("sxx"))
    r = F.when(F.col("syy") > 0, F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")))
    tq = t_quantile(0.5 + level / 2, (F.col("m") - 2).cast("double"))
    out = long.select(
        "x",
        "m",
        F.when(valid, F.col("slope")).alias("slope"),
        F.when(valid, F.col("intercept")).alias("intercept"),
        F.when(valid, r).alias("r"),
        F.when(valid, resid_se).alias("resid_se"),
        F.when(valid, slope_se).alias("slope_se"),
        F.when(valid, tq).alias("__t"),
    )
    return out.select(
        "x", "m", "slope", "intercept", "r", "resid_se", "slope_se",
        (F.col("slope") - F.col("__t") * F.col("slope_se")).alias("slope_low"),
        (F.col("slope") + F.col("__t") * F.col("slope_se")).alias("slope_high"),
    )
