"""Distributed ranks and exact quantiles.

Quantiles are selected, not sorted out.  One pass over the rows sketches each group, which
brackets every wanted value between two others close to it.  A second pass counts the rows
between brackets as a whole and those inside by value, so only the few values inside are
ranked.  Their counts are range-partitioned by group and value, each partition sums
its own in order, and the partitions' totals are prefix-summed over a small table.  A group of
any size is spread over as many partitions as it fills.

Quantiles follow the linear rule: for n sorted values x_0..x_(n-1) the
quantile at q is x_floor(h) + (h - floor h)(x_ceil(h) - x_floor(h)) with
h = (n - 1)q.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import fresh_path

#: A sketch is off by one rank in so many at most; brackets are SLACK times as wide on either side.
SKETCH_ACCURACY, SLACK = 4_000, 4
#: Rows of a group up to which all its values are ranked.
SMALL_GROUP = 2 * SKETCH_ACCURACY


def _values(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    v = F.col(column).cast("double")
    return df.select(*by, v.alias("__v")).where(F.col("__v").isNotNull() & ~F.isnan("__v"))


def _same(names: Sequence[str], prefix: str) -> Column:
    """Null-safe equality of the columns and those that ``_renamed`` made of them."""
    return reduce(and_, [F.col(c).eqNullSafe(F.col(f"{prefix}{i}")) for i, c in enumerate(names)], F.lit(True))


def _renamed(names: Sequence[str], prefix: str) -> list[Column]:
    return [F.col(c).alias(f"{prefix}{i}") for i, c in enumerate(names)]


def _rows_before(counts: DataFrame, order: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Add ``before``, the rows (by ``cnt``) of the group that come earlier in ``order``, and ``n``, all its rows."""
    spark = counts.sparkSession
    # Range bounds come from a sample: writing the partitions once fixes them for both branches below.
    path = fresh_path(spark, "value-ranks")
    counts.repartitionByRange(*by, *order).withColumn("__part", F.spark_partition_id()).write.parquet(path)
    counts = spark.read.parquet(path)
    earlier = Window.partitionBy(*by).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    totals = counts.groupBy(*by, "__part").agg(F.sum("cnt").alias("__rows"))
    totals = totals.select(
        *_renamed(by, "__by_"),
        F.col("__part").alias("__in"),
        F.coalesce(F.sum("__rows").over(earlier), F.lit(0)).alias("__earlier"),
        F.sum("__rows").over(Window.partitionBy(*by)).alias("n"),
    )
    smaller = Window.partitionBy(*by, "__part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("__smaller", F.coalesce(F.sum("cnt").over(smaller), F.lit(0)))
    joined = counts.join(totals, _same(by, "__by_") & (F.col("__part") == F.col("__in")))
    return joined.withColumn("before", F.col("__earlier") + F.col("__smaller")).select(*by, *order, "cnt", "before", "n")


def value_ranks(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """One row per (group, distinct non-null value): ``value``, ``cnt`` rows holding it,
    ``before`` rows of its group with a smaller value, and ``n`` rows in its group."""
    counts = _values(df, column, by).groupBy(*by, F.col("__v").alias("value")).agg(F.count(F.lit(1)).alias("cnt"))
    return _rows_before(counts, ["value"], list(by))


def with_average_rank(df: DataFrame, column: str, alias: str) -> DataFrame:
    """Add the average 1-based rank of each row's value, ties sharing the mean rank (10, 20, 20, 30 rank 1, 2.5, 2.5, 4).

    Rows carry their ranks along a range-partitioned sort.  A value that many rows share may fill several
    partitions: each partition knows how many rows before and behind it continue its first and its last value.
    """
    spark = df.sparkSession
    path = fresh_path(spark, "ranked")
    ranged = df.repartitionByRange(F.col(column), F.rand(0)).withColumn("__part", F.spark_partition_id())
    ranged.write.parquet(path)
    rows = spark.read.parquet(path)

    ends = rows.groupBy("__part").agg(F.count(F.lit(1)).alias("rows"), F.min(column).alias("low"), F.max(column).alias("high"))
    earlier = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each partition
    ends = ends.withColumn("offset", F.coalesce(F.sum("rows").over(earlier), F.lit(0)))
    local = Window.partitionBy("__part").orderBy(column)
    placed = rows.withColumns({"__less": F.rank().over(local) - 1, "__ties": F.count(F.lit(1)).over(Window.partitionBy("__part", column))})
    edge = placed.join(ends.select("__part", "low", "high"), "__part").where((F.col(column) == F.col("low")) | (F.col(column) == F.col("high")))
    edge = edge.groupBy("__part", F.col(column).alias("edge")).agg(F.count(F.lit(1)).alias("rows"))
    along = Window.partitionBy("edge").orderBy("__part")
    before = F.coalesce(F.sum("rows").over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    behind = F.coalesce(F.sum("rows").over(along.rowsBetween(1, Window.unboundedFollowing)), F.lit(0))
    shared = edge.select("__part", F.struct("edge", before.alias("before"), behind.alias("behind")).alias("e"))
    shared = shared.groupBy("__part").agg(F.min("e").alias("first"), F.max("e").alias("last"))
    known = placed.join(ends.select("__part", "offset").join(shared, "__part"), "__part")
    is_first, is_last = F.col(column) == F.col("first.edge"), F.col(column) == F.col("last.edge")
    least = F.col("offset") + F.col("__less") - F.when(is_first, F.col("first.before")).otherwise(0)
    most = F.col("offset") + F.col("__less") + F.col("__ties") + F.when(is_last, F.col("last.behind")).otherwise(0)
    return known.withColumn(alias, (least + most + 1) / 2.0).select(*df.columns, alias)


def _bracketed_counts(df: DataFrame, column: str, probs: Sequence[float], by: list[str]) -> DataFrame:
    """Row counts of each group in the order of its values, where rows far from all quantiles share a record.

    Records have ``gap`` (brackets below them), ``value`` (null for rows between brackets) and ``cnt``.
    """
    rows = _values(df, column, by)
    width = SLACK / SKETCH_ACCURACY
    levels = [min(max(q + side, 0.0), 1.0) for q in sorted(probs) for side in (-width, width)]
    near = F.percentile_approx("__v", levels, SKETCH_ACCURACY)
    sketch = rows.groupBy(*by).agg(F.when(F.count(F.lit(1)) > SMALL_GROUP, near).alias("__near"))
    if by:
        rows = rows.join(sketch.select(*_renamed(by, "__of_"), "__near"), _same(by, "__of_"))
    else:
        found = sketch.first()["__near"]
        rows = rows.withColumn("__near", F.lit(None).cast("array<double>") if found is None else F.array(*map(F.lit, found)))
    low, high = ([F.col("__near")[2 * i + side] for i in range(len(probs))] for side in (0, 1))
    inside = reduce(lambda a, b: a | b, [F.col("__v").between(a, b) for a, b in zip(low, high)]) | F.col("__near").isNull()
    gap = sum(((F.col("__v") > b).cast("int") for b in high), F.lit(0))
    cells = rows.select(*by, F.coalesce(gap, F.lit(0)).alias("gap"), F.when(inside, F.col("__v")).alias("value"))
    return cells.groupBy(*by, "gap", "value").agg(F.count(F.lit(1)).alias("cnt"))


def exact_quantiles(df: DataFrame, column: str, probs: Sequence[float], by: Sequence[str] = ()) -> DataFrame:
    """Exact, linearly interpolated quantiles of non-null, non-NaN ``column``.

    One row per (group, q): ``q`` and ``value``.  Groups with no values are
    absent; without grouping, an input with no values gives null values.  Each value inside a bracket knows the
    ranks it covers, so the two order statistics around every level are picked by one grouped aggregate.
    """
    by = list(by)
    ranked = _rows_before(_bracketed_counts(df, column, probs, by), ["gap", "value"], by)
    missed = F.raise_error(F.lit("a quantile lies outside its bracket")).cast("double")  # beyond the sketch's error bound
    picks = [F.first("n").alias("__n")]
    for i, q in enumerate(probs):
        h = (F.col("n") - 1).cast("double") * F.lit(float(q))
        for side, k in (("lo", F.floor(h)), ("hi", F.ceil(h))):
            covers = (F.col("before") <= k) & (k < F.col("before") + F.col("cnt"))
            picks.append(F.max(F.when(covers, F.coalesce("value", missed))).alias(f"__{side}{i}"))
    agg = ranked.groupBy(*by).agg(*picks)
    entries = []
    for i, q in enumerate(probs):
        h = (F.col("__n") - 1).cast("double") * F.lit(float(q))
        frac = h - F.floor(h)
        lo, hi = F.col(f"__lo{i}"), F.col(f"__hi{i}")
        entries.append(F.struct(F.lit(float(q)).alias("q"), (lo + frac * (hi - lo)).alias("value")))
    return agg.select(*by, F.inline(F.array(*entries)))


def quantile_row(df: DataFrame, column: str, probs: Sequence[float]) -> dict:
    """Exact quantiles of an ungrouped column as a small {q: value} dict (bounded by ``probs``)."""
    rows = exact_quantiles(df, column, probs).collect()
    got = {float(r["q"]): r["value"] for r in rows}
    return {float(q): got.get(float(q)) for q in probs}


def approx_quantiles(df: DataFrame, column: str, probs: Sequence[float], relative_error: float = 1e-4) -> DataFrame:
    """Quantiles from a mergeable sketch: each is an input value whose rank is within
    ``relative_error * n`` of the exact one.  Memory per task is fixed by the error, not n."""
    accuracy = int(math.ceil(1.0 / relative_error))
    v = F.col(column).cast("double")
    sk = df.where(v.isNotNull() & ~F.isnan(v)).agg(
        F.percentile_approx(v, [float(q) for q in probs], accuracy).alias("__qs")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in probs]).alias("q"), F.col("__qs").alias("value"))
    return sk.select(F.inline(pairs))
