"""Scalers as fit and apply pairs: statistics from one set of rows, applied to any rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _valid(name: str) -> Column:
    c = F.col(name).cast("double")
    return F.when(~F.isnan(c), c)


def fit_standard(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple]:
    """Mean and population std of each column over its non-null values: one aggregate,
    a result bounded by the number of columns."""
    row = df.agg(
        *[F.avg(_valid(c)).alias(f"m_{i}") for i, c in enumerate(columns)],
        *[F.stddev_pop(_valid(c)).alias(f"s_{i}") for i, c in enumerate(columns)],
    ).first()
    return {c: (row[f"m_{i}"], row[f"s_{i}"]) for i, c in enumerate(columns)}


def apply_standard(df: DataFrame, params: dict[str, tuple]) -> DataFrame:
    """(x - mean) / std as double; 0 where std is 0; null stays null."""
    exprs = {}
    for c, (mean, std) in params.items():
        x = F.col(c).cast("double")
        if mean is None:
            exprs[c] = F.lit(None).cast("double")
        elif not std:
            exprs[c] = F.when(x.isNotNull(), F.lit(0.0))
        else:
            exprs[c] = (x - F.lit(mean)) / F.lit(std)
    return df.withColumns(exprs)


def standard_scale(df: DataFrame, columns: Sequence[str], fit_on: Column | None = None) -> DataFrame:
    """Standard-scale ``columns`` with statistics of the rows where ``fit_on`` holds
    (all rows when None), applied to every row."""
    fit_rows = df if fit_on is None else df.where(fit_on)
    return apply_standard(df, fit_standard(fit_rows, columns))


def fit_minmax(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple]:
    row = df.agg(
        *[F.min(_valid(c)).alias(f"lo_{i}") for i, c in enumerate(columns)],
        *[F.max(_valid(c)).alias(f"hi_{i}") for i, c in enumerate(columns)],
    ).first()
    return {c: (row[f"lo_{i}"], row[f"hi_{i}"]) for i, c in enumerate(columns)}


def apply_minmax(df: DataFrame, params: dict[str, tuple], only: Column | None = None) -> DataFrame:
    """(x - min) / (max - min) as double, 0 where max = min, no clipping; null stays null.

    With ``only``, rows where it is false keep their raw value (cast to double).
    """
    exprs = {}
    for c, (lo, hi) in params.items():
        x = F.col(c).cast("double")
        if lo is None:
            scaled = F.lit(None).cast("double")
        elif hi == lo:
            scaled = F.when(x.isNotNull(), F.lit(0.0))
        else:
            scaled = (x - F.lit(float(lo))) / F.lit(float(hi - lo))
        exprs[c] = scaled if only is None else F.when(only, scaled).otherwise(x)
    return df.withColumns(exprs)


def minmax_scale(df: DataFrame, columns: Sequence[str], fit_on: Column | None = None, only: Column | None = None) -> DataFrame:
    fit_rows = df if fit_on is None else df.where(fit_on)
    return apply_minmax(df, fit_minmax(fit_rows, columns), only)
