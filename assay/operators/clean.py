"""Cleaning operators: column and row drops by missing values, fills, rule filters."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.nulls import finite, missing


def non_null_report(df: DataFrame) -> DataFrame:
    """One row per column in order: name, non_null (non-null, non-NaN values), dropped (none at all).

    One aggregate pass computes every column's count together.
    """
    counts = df.agg(*[F.count(F.when(~missing(df, c), F.lit(1))).alias(c) for c in df.columns])
    entries = [F.struct(F.lit(c).alias("name"), F.col(c).cast("bigint").alias("non_null")) for c in df.columns]
    return counts.select(F.inline(F.array(*entries))).withColumn("dropped", F.col("non_null") == 0)


def drop_all_null_columns(df: DataFrame) -> DataFrame:
    """Drop the columns that hold no value at all (one small aggregate decides)."""
    empty = [r["name"] for r in non_null_report(df).where("dropped").collect()]
    return df.drop(*empty)


def drop_suffix_columns(df: DataFrame, suffix: str = "id", keep: Iterable[str] = ("parcelid",)) -> DataFrame:
    """Drop columns whose names end in ``suffix`` (case-sensitive), sparing ``keep``."""
    keep = set(keep)
    return df.drop(*[c for c in df.columns if c.endswith(suffix) and c not in keep])


def null_share_report(df: DataFrame, required: float, exclude: Iterable[str] = ()) -> DataFrame:
    """Per column: null_count (null or NaN), null_share over all rows, and dropped when
    the share is strictly above ``1 - required``."""
    exclude = set(exclude)
    cols = [c for c in df.columns if c not in exclude]
    limit = 1 - required
    stats = df.agg(
        F.count(F.lit(1)).alias("__n"),
        *[F.count(F.when(missing(df, c), F.lit(1))).alias(c) for c in cols],
    )
    entries = [F.struct(F.lit(c).alias("name"), F.col(c).cast("bigint").alias("null_count")) for c in cols]
    out = stats.select("__n", F.inline(F.array(*entries)))
    out = out.withColumn("null_share", F.try_divide(F.col("null_count").cast("double"), F.col("__n").cast("double")))
    return out.select("name", "null_count", "null_share", (F.col("null_share") > F.lit(limit)).alias("dropped"))


def drop_sparse_columns(df: DataFrame, required: float, exclude: Iterable[str] = ()) -> DataFrame:
    """Drop columns whose null share is strictly above ``1 - required``."""
    sparse = [r["name"] for r in null_share_report(df, required, exclude).where("dropped").collect()]
    return df.drop(*sparse)


def row_threshold(n_columns: int, required: float) -> int:
    """Values a row must hold: ``int(required * n_columns)``, rounded down."""
    return int(required * n_columns)


def drop_sparse_rows(df: DataFrame, required: float, exclude: Iterable[str] = ()) -> DataFrame:
    """Keep rows holding at least ``int(required * c)`` non-null, non-NaN values among the
    ``c`` columns not excluded."""
    exclude = set(exclude)
    cols = [c for c in df.columns if c not in exclude]
    need = row_threshold(len(cols), required)
    held = sum((F.when(missing(df, c), F.lit(0)).otherwise(F.lit(1)) for c in cols), F.lit(0))
    return df.where(held >= F.lit(need))


def drop_incomplete_rows(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Drop rows with any null or NaN (in ``columns``, default all)."""
    cols = list(columns) if columns is not None else df.columns
    cond = F.lit(True)
    for c in cols:
        cond = cond & ~missing(df, c)
    return df.where(cond)


def fill_zero(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Null (or NaN) becomes 0 in the listed columns that exist."""
    cols = [c for c in columns if c in df.columns]
    return df.withColumns(
        {c: F.when(missing(df, c), F.lit(0).cast(df.schema[c].dataType)).otherwise(F.col(c)) for c in cols}
    )


def merge_flag(df: DataFrame, target: str, source: str, drop: Iterable[str] = ()) -> DataFrame:
    """Set ``target`` to 1 where it is 0 and ``source`` is 1, then drop ``drop``."""
    merged = F.when((F.col(target) == 0) & (F.col(source) == 1), F.lit(1).cast(df.schema[target].dataType)).otherwise(
        F.col(target)
    )
    return df.withColumn(target, merged).drop(*drop)


def rule_filter(df: DataFrame, rules: Iterable[Column], drop: Iterable[str] = ()) -> DataFrame:
    """Keep rows passing every rule (a null rule result fails), then drop ``drop``.

    All rules fuse into one filter inside the scan's code-generated stage.
    """
    cond = F.lit(True)
    for r in rules:
        cond = cond & F.coalesce(r, F.lit(False))
    return df.where(cond).drop(*drop)


def not_in(c: Column, values: Iterable) -> Column:
    """Null-safe exclusion: true for null and for any value not listed."""
    return c.isNull() | ~c.isin(list(values))


def finite_rows(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Keep rows whose listed values are all finite numbers (no null, NaN or infinity)."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & finite(F.col(c))
    return df.where(cond)


def segment_filter(df: DataFrame, segment: str, values: Iterable, columns: Iterable[str] | None = None) -> DataFrame:
    """Rows whose ``segment`` is one of ``values``, optionally projected to ``columns``."""
    out = df.where(F.col(segment).isin(list(values)))
    return out.select(*columns) if columns is not None else out


def segment_split(df: DataFrame, segment: str, values: Iterable, columns: Iterable[str]) -> dict:
    """One lazily filtered table per segment value; other values are discarded."""
    cols = list(columns)
    return {v: df.where(F.col(segment) == F.lit(v)).select(*cols) for v in values}

