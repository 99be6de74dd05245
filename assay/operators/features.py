"""Feature derivation: integer truncation, ratios, recodes, labels, bands, indicators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ..functions.binning import band_label


def truncate_to_integer(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Truncate the listed numeric columns toward zero to bigint (2.7 -> 2, -2.7 -> -2).

    Values outside the bigint range or not finite become null instead of failing.
    """
    return df.withColumns({c: F.col(c).try_cast("bigint") for c in columns})


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    exclude = set(exclude)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in exclude]


def derive_age(df: DataFrame, year_col: str, as_of: int, alias: str = "age") -> DataFrame:
    """``as_of - year_col``."""
    return df.withColumn(alias, F.lit(as_of) - F.col(year_col))


def derive_abs(df: DataFrame, column: str, alias: str | None = None) -> DataFrame:
    """Absolute value of ``column`` (as ``alias``, default abs_<column>)."""
    return df.withColumn(alias or f"abs_{column}", F.abs(F.col(column)))


def ratio_half_even(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """numerator / denominator rounded half-even to ``places``; null when the denominator is 0."""
    scale = float(10**places)
    q = F.try_divide(numerator.cast("double"), denominator.cast("double"))
    q = F.when(denominator == 0, F.lit(None)).otherwise(q)
    return F.rint(q * F.lit(scale)) / F.lit(scale)


def recode_values(c: Column, mapping: Mapping[str, str]) -> Column:
    """Trim blanks, replace listed codes exactly (case matters), then read as a base-10 integer.

    A value that is not all digits afterwards, or null, gives null.
    """
    t = F.trim(c)
    for old, new in mapping.items():
        t = F.when(t == F.lit(old), F.lit(new)).otherwise(t)
    return F.when(t.rlike(r"^[0-9]+$"), t.try_cast("bigint"))


def case_label(rules: Sequence[tuple[Column, str]], default: str | None = None) -> Column:
    """The label of the first rule a row meets, else ``default`` (null when None)."""
    expr = None
    for cond, label in rules:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default).cast("string"))


def label_to_code(c: Column, mapping: Mapping[str, int], dtype: str = "int") -> Column:
    """Map labels to fixed integers; an unlisted label or null gives null."""
    expr = None
    for label, code in mapping.items():
        cond = c == F.lit(label)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr.cast(dtype)


def bin_values(df: DataFrame, column: str, edges: Sequence[float], alias: str) -> DataFrame:
    """Add ``alias``: the right-closed band (lo, hi] holding ``column``, as text."""
    return df.withColumn(alias, band_label(F.col(column), list(edges)))


def indicator_columns(df: DataFrame, column: str, levels: Sequence[str], drop_source: bool = True) -> DataFrame:
    """A 0/1 int column per listed level (exact match, null gives 0), then drop ``column``."""
    out = df.withColumns({lv: F.col(column).eqNullSafe(F.lit(lv)).cast("int") for lv in levels})
    return out.drop(column) if drop_source else out


def distinct_levels(df: DataFrame, column: str) -> list[str]:
    """Distinct non-null values of ``column`` in ascending code-point order.

    The list is as long as the encoded table is wide, so its size is that of the wanted result.
    """
    return sorted(r[0] for r in df.where(F.col(column).isNotNull()).select(column).distinct().collect())


def one_hot(
    df: DataFrame,
    columns: Iterable[str] | None = None,
    drop_levels: Mapping[str, str] | None = None,
) -> DataFrame:
    """Encode string columns as ``<column>_<value>`` 0/1 int columns in code-point order.

    The source column is removed and any level in ``drop_levels`` (the
    baseline) is left out.  A null is 0 in every column.  One small distinct
    query per column finds the levels.
    """
    if columns is None:
        columns = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    drop_levels = dict(drop_levels or {})
    out = df
    for c in columns:
        levels = [lv for lv in distinct_levels(df, c) if lv != drop_levels.get(c)]
        out = out.withColumns({f"{c}_{lv}": F.col(c).eqNullSafe(F.lit(lv)).cast("int") for lv in levels}).drop(c)
    return out
