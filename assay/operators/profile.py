"""Profiling: missing values, schema, summaries, frequencies, histograms, densities, boxes.

Each profile is one or two aggregate passes whose result is bounded by the
number of columns, groups or bins.  Numbers that a chart would draw are
returned as tables.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ..functions.binning import bin_edges, equal_width_bin
from ..functions.nulls import missing
from .ranks import exact_quantiles

Z975 = 1.959964


def null_profile(df: DataFrame) -> DataFrame:
    """Per column, in order: name, position (1-based), num_rows_missing (null or NaN) and
    pct_rows_missing, a 0-to-1 fraction.  One aggregate pass."""
    stats = df.agg(
        F.count(F.lit(1)).alias("__n"),
        *[F.count(F.when(missing(df, c), F.lit(1))).alias(f"__m{i}") for i, c in enumerate(df.columns)],
    )
    entries = [
        F.struct(F.lit(c).alias("name"), F.lit(i + 1).alias("position"), F.col(f"__m{i}").cast("bigint").alias("num_rows_missing"))
        for i, c in enumerate(df.columns)
    ]
    out = stats.select("__n", F.inline(F.array(*entries)))
    return out.select(
        "name",
        "position",
        "num_rows_missing",
        F.try_divide(F.col("num_rows_missing").cast("double"), F.col("__n").cast("double")).alias("pct_rows_missing"),
    )


def schema_profile(df: DataFrame) -> DataFrame:
    """Per column: name, position, data_type (Spark type name), non_null, and the table's
    n_rows and n_columns on every row.  One aggregate pass."""
    fields = df.schema.fields
    stats = df.agg(F.count(F.lit(1)).alias("__n"), *[F.count(F.col(f.name)).alias(f"__c{i}") for i, f in enumerate(fields)])
    entries = [
        F.struct(
            F.lit(f.name).alias("name"),
            F.lit(i + 1).alias("position"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"__c{i}").cast("bigint").alias("non_null"),
        )
        for i, f in enumerate(fields)
    ]
    out = stats.select(F.col("__n").cast("bigint").alias("n_rows"), F.inline(F.array(*entries)))
    return out.select("name", "position", "data_type", "non_null", "n_rows", F.lit(len(fields)).alias("n_columns"))


def unpivot_values(df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), name: str = "name") -> DataFrame:
    """Long form: (by..., name, value double) with one row per input row and column."""
    return df.unpivot(list(by) if by else [], list(columns), name, "value").withColumn("value", F.col("value").cast("double"))


def describe_numeric(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per numeric column: count, mean, sample std, min, exact q25/q50/q75, max over
    non-null, non-NaN values.  A column with no values has count 0 and nulls."""
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]
    cols = list(columns)
    long = unpivot_values(df.select(*[F.col(c).cast("double").alias(c) for c in cols]), cols)
    long = long.where(F.col("value").isNotNull() & ~F.isnan("value"))
    basic = long.groupBy("name").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    qs = exact_quantiles(long, "value", [0.25, 0.5, 0.75], by=["name"])
    wide = qs.groupBy("name").agg(
        *[F.max(F.when(F.col("q") == q, F.col("value"))).alias(a) for q, a in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"))]
    )
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)], "name string, __pos int")
    out = names.join(basic, "name", "left").join(wide, "name", "left")
    return out.select(
        "name",
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        "mean",
        "std",
        "min",
        "q25",
        "q50",
        "q75",
        "max",
        "__pos",
    ).orderBy("__pos").drop("__pos")


def frequency_rank(counts: DataFrame, value: str = "value", n: str = "n") -> DataFrame:
    """Number rows of a (value, n) table: 1 for the largest n, ties by value in code-point order.

    A distributed numbering over a range-partitioned sort, so values sharing a
    frequency are never gathered in one task.
    """
    from .relational import global_row_number

    ranked = global_row_number(counts, [F.col(n).desc(), F.col(value).asc()], "rank")
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Frequency of each distinct non-null value, compared exactly, most common first."""
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    return frequency_rank(counts).orderBy("rank")


def value_counts_all(df: DataFrame) -> DataFrame:
    """Frequency of every value in every column, nulls counted as their own value.

    Values are written as text; one pass unpivots and counts with a partial
    aggregate, so n sums to the row count within each column.
    """
    as_text = df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
    long = as_text.unpivot([], df.columns, "column_name", "value")
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def min_max(df: DataFrame, column: str) -> tuple:
    row = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    return (None if row["lo"] is None else float(row["lo"]), None if row["hi"] is None else float(row["hi"]))


def histogram(df: DataFrame, column: str, bins: int) -> DataFrame:
    """Equal-width histogram from the minimum to the maximum: bin 1..bins, bin_low,
    bin_high, n.  Bin b covers [low, high); the last also holds the maximum;
    empty bins are kept with n = 0."""
    x = F.col(column).cast("double")
    vals = df.select(x.alias("__x")).where(F.col("__x").isNotNull() & ~F.isnan("__x"))
    lo, hi = min_max(vals, "__x")
    counts = vals.groupBy(equal_width_bin(F.col("__x"), lo, hi, bins).alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    spine = df.sparkSession.createDataFrame(bin_edges(lo, hi, bins), "bin int, bin_low double, bin_high double")
    return (
        spine.join(F.broadcast(counts), "bin", "left")
        .select("bin", "bin_low", "bin_high", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
        .orderBy("bin")
    )


def grouped_histogram(df: DataFrame, variables: Mapping[str, int], group: str) -> DataFrame:
    """Per (variable, group, bin) counts on edges shared by all groups of a variable.

    Edges come from one min/max aggregate over all variables; counting is one
    pass over the long form with a partial aggregate.  Groups with rows get
    every bin, empty ones with n = 0.
    """
    names = list(variables)
    cast = df.select(F.col(group), *[F.col(v).cast("double").alias(v) for v in names])
    ext = cast.agg(*[F.min(v).alias(f"lo_{v}") for v in names], *[F.max(v).alias(f"hi_{v}") for v in names]).first()
    edges = {v: (ext[f"lo_{v}"], ext[f"hi_{v}"]) for v in names}
    long = cast.unpivot([group], names, "variable", "__x").where(F.col("__x").isNotNull() & ~F.isnan("__x"))
    bin_expr = None
    for v in names:
        b = equal_width_bin(F.col("__x"), edges[v][0], edges[v][1], variables[v])
        bin_expr = F.when(F.col("variable") == v, b) if bin_expr is None else bin_expr.when(F.col("variable") == v, b)
    counts = long.groupBy("variable", group, bin_expr.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    groups = long.select("variable", group).distinct()
    spine_rows = [(v, b, lo_b, hi_b) for v in names for b, lo_b, hi_b in bin_edges(*edges[v], variables[v])]
    spine = df.sparkSession.createDataFrame(spine_rows, "variable string, bin int, bin_low double, bin_high double")
    full = groups.join(F.broadcast(spine), "variable", "inner")
    return (
        full.join(counts, ["variable", group, "bin"], "left")
        .select("variable", group, "bin", "bin_low", "bin_high", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
        .orderBy("variable", group, "bin")
    )


def grouped_density(df: DataFrame, column: str, group: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density of ``column`` per group on an evenly spaced grid.

    Bandwidth h = sample std * m^(-1/5); the grid runs from min - 3h to max + 3h.
    Groups with m < 2 or h = 0 are absent.  Rows are counted by value first, and each count takes its group's grid
    along from a table of one row per group.  Tasks sum the kernels of a batch with NumPy and emit one partial
    sum per (group, point), so rows are never paired with grid points in Spark.
    """
    values = df.select(F.col(group).alias("g"), F.col(column).cast("double").alias("v")).where(
        F.col("v").isNotNull() & ~F.isnan("v") & F.col("g").isNotNull()
    )
    counts = values.groupBy("g", "v").agg(F.count(F.lit(1)).alias("cnt"))
    grids = values.groupBy("g").agg(
        F.count(F.lit(1)).alias("m"), (F.stddev_samp("v") * F.pow(F.count(F.lit(1)), F.lit(-0.2))).alias("h"), F.min("v").alias("lo"), F.max("v").alias("hi")
    )
    kind = df.schema[group].dataType.simpleString()

    def partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for some in batches:
            for (g, m, h, lo, hi), own in some.groupby(["g", "m", "h", "lo", "hi"], sort=False):
                grid = np.linspace(lo - 3 * h, hi + 3 * h, points)
                total = np.zeros(points)
                for part in np.array_split(own[["v", "cnt"]].to_numpy(float), len(own) // 2048 + 1):
                    z = (grid - part[:, :1]) / h
                    total += part[:, 1] @ np.exp(-0.5 * z * z)
                density = total / (m * h * math.sqrt(2 * math.pi))
                yield pd.DataFrame({"g": g, "point": np.arange(points, dtype="int32"), "x": grid, "density": density})

    sums = counts.join(grids.where("m >= 2 and h > 0"), "g").mapInPandas(partial_sums, f"g {kind}, point int, x double, density double")
    summed = sums.groupBy("g", "point").agg(F.first("x").alias("x"), F.sum("density").alias("density"))
    return summed.withColumnRenamed("g", group).orderBy(group, "point")


def box_stats(df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), name: str = "variable") -> DataFrame:
    """Box-plot numbers per variable (and group): n, q1, median, q3 (exact, linear), the
    whiskers (furthest values within 1.5 IQR of the quartiles) and the outlier count."""
    by = list(by)
    long = unpivot_values(df, list(columns), by, name)
    long = long.where(F.col("value").isNotNull() & ~F.isnan("value"))
    qs = exact_quantiles(long, "value", [0.25, 0.5, 0.75], by=[*by, name])
    fences = qs.groupBy(*by, name).agg(
        *[F.max(F.when(F.col("q") == q, F.col("value"))).alias(a) for q, a in ((0.25, "q1"), (0.5, "median"), (0.75, "q3"))]
    )
    fences = fences.withColumn("__iqr", F.col("q3") - F.col("q1"))
    fences = fences.withColumns({"__lo": F.col("q1") - 1.5 * F.col("__iqr"), "__hi": F.col("q3") + 1.5 * F.col("__iqr")})
    # Rows with the same value are counted first, so a common group meets its fences as a few records.
    counted = long.groupBy(*by, name, "value").agg(F.count(F.lit(1)).alias("__rows"))
    joined = counted.join(fences, [*by, name], "inner")
    out = joined.groupBy(*by, name).agg(
        F.sum("__rows").alias("n"),
        F.first("q1").alias("q1"),
        F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(F.col("value") >= F.col("__lo"), F.col("value"))).alias("whisker_low"),
        F.max(F.when(F.col("value") <= F.col("__hi"), F.col("value"))).alias("whisker_high"),
        F.sum(F.when((F.col("value") < F.col("__lo")) | (F.col("value") > F.col("__hi")), F.col("__rows")).otherwise(0)).alias("n_outliers"),
    )
    return out.select(*by, name, "n", "q1", "median", "q3", "whisker_low", "whisker_high", F.col("n_outliers").cast("bigint"))


def group_mean_ci(df: DataFrame, group: str, value: str, z: float = Z975) -> DataFrame:
    """Per group: n, mean, sample std and a normal-theory interval mean -/+ z std / sqrt(n)
    (null when n < 2).  One grouped aggregate."""
    g = df.groupBy(group).agg(
        F.count(F.col(value)).alias("n"), F.avg(value).alias("__mean"), F.stddev_samp(value).alias("__std")
    )
    half = F.lit(z) * F.col("__std") / F.sqrt(F.col("n").cast("double"))
    ok = F.col("n") >= 2
    return g.select(
        group,
        F.col("n").cast("bigint").alias("n"),
        F.col("__mean").alias(f"mean_{value}"),
        F.when(ok, F.col("__std")).alias(f"std_{value}"),
        F.when(ok, F.col("__mean") - half).alias("ci_low"),
        F.when(ok, F.col("__mean") + half).alias("ci_high"),
    )


def scatter_grid(df: DataFrame, x: str, y: str, group: str | Sequence[str], bins: int = 100) -> DataFrame:
    """Where points fall: per (group columns, x_bin, y_bin) with rows, the count n.  Equal-width
    bins 1..bins over each axis's range; rows missing either axis are left out."""
    groups = [group] if isinstance(group, str) else list(group)
    pts = df.select(*groups, F.col(x).cast("double").alias("__x"), F.col(y).cast("double").alias("__y")).where(
        F.col("__x").isNotNull() & F.col("__y").isNotNull() & ~F.isnan("__x") & ~F.isnan("__y")
    )
    ext = pts.agg(F.min("__x"), F.max("__x"), F.min("__y"), F.max("__y")).first()
    xb = equal_width_bin(F.col("__x"), ext[0], ext[1], bins)
    yb = equal_width_bin(F.col("__y"), ext[2], ext[3], bins)
    return pts.groupBy(*groups, xb.alias("x_bin"), yb.alias("y_bin")).agg(F.count(F.lit(1)).alias("n"))


def zero_value_audit(df: DataFrame, columns: Iterable[str], keys: Sequence[str]) -> DataFrame:
    """One row per (row, column) where the column's value equals 0; nulls never match.

    A single scan tags each row with the names of its zero columns.
    """
    tags = F.array_compact(F.array(*[F.when(F.col(c) == 0, F.lit(c)) for c in columns]))
    return df.select(*keys, F.explode(tags).alias("column_name"))
