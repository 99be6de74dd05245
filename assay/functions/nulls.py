"""Missing-value expressions.  NaN in a floating column counts as missing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType


def is_floating(dtype: DataType) -> bool:
    return isinstance(dtype, (DoubleType, FloatType))


def missing(df: DataFrame, name: str) -> Column:
    """True where column ``name`` is null, or NaN for a floating column."""
    c = F.col(name)
    if is_floating(df.schema[name].dataType):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def present(df: DataFrame, name: str) -> Column:
    return ~missing(df, name)


def nan_to_null(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replace NaN by null in floating columns, so one missing marker remains."""
    names = columns if columns is not None else df.columns
    exprs = []
    for f in df.schema.fields:
        if f.name in names and is_floating(f.dataType):
            exprs.append(F.when(F.isnan(f.name), F.lit(None)).otherwise(F.col(f.name)).alias(f.name))
        else:
            exprs.append(F.col(f.name))
    return df.select(*exprs)


def finite(c: Column) -> Column:
    """True where ``c`` is a number other than NaN and the two infinities."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
