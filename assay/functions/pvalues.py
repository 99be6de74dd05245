"""Student t and F distribution tails and quantiles as column expressions.

Both tails reduce to the regularised incomplete beta function I(x; a, b),
evaluated on the JVM through Apache Commons Math, which ships with Spark.
These expressions are meant for aggregated rows (one per test), not for
every input row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _beta_col(x: Column, a: Column, b: Column) -> Column:
    return F.reflect(
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        x.cast("double"),
        a.cast("double"),
        b.cast("double"),
    ).cast("double")


def t_two_sided_p(t: Column, dof: Column) -> Column:
    """Two-sided tail of Student t: P(|T| >= |t|) on ``dof`` degrees of freedom.

    Null when t or dof is null or dof <= 0; 0 when t is infinite.
    """
    t2 = t * t
    x = dof / (dof + t2)
    return (
        F.when(t.isNull() | dof.isNull() | (dof <= 0) | F.isnan(t), F.lit(None))
        .when(F.abs(t) == F.lit(float("inf")), F.lit(0.0))
        .otherwise(_beta_col(x, dof / 2.0, F.lit(0.5)))
    )


def f_upper_p(f: Column, d1: Column, d2: Column) -> Column:
    """Upper tail of the F distribution: P(F >= f) on (d1, d2) degrees of freedom."""
    x = d2 / (d2 + d1 * f)
    return (
        F.when(f.isNull() | d1.isNull() | d2.isNull() | (d1 <= 0) | (d2 <= 0) | F.isnan(f), F.lit(None))
        .when(f == F.lit(float("inf")), F.lit(0.0))
        .when(f <= 0, F.lit(1.0))
        .otherwise(_beta_col(x, d2 / 2.0, d1 / 2.0))
    )


def t_quantile(p: float, dof: Column, steps: int = 12) -> Column:
    """The ``p`` quantile (0.5 < p < 1) of Student t on ``dof`` degrees of freedom.

    Newton's method on the CDF, started from the normal quantile with the
    first Cornish-Fisher corrections, all inside one higher-order expression.
    """
    from statistics import NormalDist

    z = NormalDist().inv_cdf(p)
    z3, z5 = z**3, z**5
    nu = dof.cast("double")
    start = z + (z3 + z) / (4 * nu) + (5 * z5 + 16 * z3 + 3 * z) / (96 * nu * nu)

    def cdf(t: Column) -> Column:
        tail = _beta_col(nu / (nu + t * t), nu / 2.0, F.lit(0.5))
        return F.when(t >= 0, 1 - 0.5 * tail).otherwise(0.5 * tail)

    def log_gamma(v: Column) -> Column:
        return F.reflect(
            F.lit("org.apache.commons.math3.special.Gamma"), F.lit("logGamma"), v.cast("double")
        ).cast("double")

    log_norm = log_gamma((nu + 1) / 2) - log_gamma(nu / 2) - 0.5 * F.log(nu * F.lit(3.141592653589793))

    def pdf(t: Column) -> Column:
        return F.exp(log_norm - (nu + 1) / 2 * F.log1p(t * t / nu))

    step = F.aggregate(
        F.sequence(F.lit(1), F.lit(steps)),
        start,
        lambda t, _i: t - (cdf(t) - F.lit(p)) / pdf(t),
    )
    return F.when(dof.isNull() | (dof <= 0), F.lit(None)).otherwise(step)
