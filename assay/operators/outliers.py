"""Quantile trimming and interquartile-range fences."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ranks import quantile_row


def quantile_trim(df: DataFrame, column: str, lower: float = 0.05, upper: float = 0.95) -> DataFrame:
    """Keep rows with q_lower < x <= q_upper, both quantiles taken over all non-null
    values before filtering; a null value drops."""
    qs = quantile_row(df, column, [lower, upper])
    lo, hi = qs[lower], qs[upper]
    if lo is None:
        return df.where(F.lit(False))
    return df.where((F.col(column) > F.lit(lo)) & (F.col(column) <= F.lit(hi)))


def iqr_fences(df: DataFrame, column: str, k: float = 1.5) -> tuple:
    qs = quantile_row(df, column, [0.25, 0.75])
    q1, q3 = qs[0.25], qs[0.75]
    if q1 is None:
        return None, None
    iqr = q3 - q1
    return q1 - k * iqr, q3 + k * iqr


def iqr_outliers(df: DataFrame, column: str, keep: Sequence[str], k: float = 1.5, side: str = "both") -> DataFrame:
    """Rows strictly beyond the fences q1 - k IQR and q3 + k IQR, with ``side``
    ('lower' or 'upper') and both fences.  ``side`` may restrict to one tail."""
    lo, hi = iqr_fences(df, column, k)
    if lo is None:
        return df.select(*keep, F.lit(None).cast("string").alias("side"),
                         F.lit(None).cast("double").alias("lower_fence"),
                         F.lit(None).cast("double").alias("upper_fence")).where(F.lit(False))
    x = F.col(column)
    label = F.when(x < F.lit(lo), F.lit("lower")).when(x > F.lit(hi), F.lit("upper"))
    out = df.select(*keep, label.alias("side"), F.lit(lo).alias("lower_fence"), F.lit(hi).alias("upper_fence"))
    out = out.where(F.col("side").isNotNull())
    if side != "both":
        out = out.where(F.col("side") == side)
    return out
