"""Relational operators: latest rows per key, joins, dedupe, ordering, projection."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import fresh_path


def group_max(df: DataFrame, key: str, order_col: str, alias: str | None = None, count_alias: str | None = None) -> DataFrame:
    """Per ``key``: the largest non-null ``order_col`` and, optionally, the row count.

    A partial aggregate runs before the shuffle, so a key holding a large
    share of the rows costs one small record per input partition.
    """
    aggs = [F.max(order_col).alias(alias or f"max_{order_col}")]
    if count_alias:
        aggs.append(F.count(F.lit(1)).alias(count_alias))
    return df.groupBy(key).agg(*aggs)


def latest_per_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Rows on each key's latest non-null ``order_col``; ties and exact repeats all stay.

    A grouped maximum joined back on key and date.  By default both sides are shuffled by
    the two columns, which spreads a key holding a large share of the rows over its dates.  With
    ``spark.sql.requireAllClusterKeysForCoPartition=false`` the join can keep the aggregate's
    partitioning by key instead, and a later join on the key then needs no shuffle of this side.
    """
    latest = df.where(F.col(order_col).isNotNull()).groupBy(key).agg(F.max(order_col).alias("__latest"))
    latest = latest.withColumnRenamed(key, "__key")
    left = df.alias("__rows")
    joined = left.join(
        latest,
        (F.col(f"__rows.{key}") == F.col("__key")) & (F.col(f"__rows.{order_col}") == F.col("__latest")),
        "inner",
    )
    return joined.select(*[F.col(f"__rows.{c}").alias(c) for c in df.columns])


def inner_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Equi-join on ``key``; rows of either side without a match drop."""
    return left.join(right, key, "inner")


def lookup_join(
    df: DataFrame,
    lookups: Mapping[str, DataFrame],
    key_of: Mapping[str, str],
    value_of: Mapping[str, str],
) -> DataFrame:
    """Left-join each small code table, adding its description column.

    ``lookups`` maps a name to its code table, ``key_of`` to the code column
    (present in both ``df`` and the table) and ``value_of`` to the column
    added.  A null or unmatched code gives a null value and keeps the row.
    No hint is given: the planner broadcasts a code table when its measured
    size is under ``spark.sql.autoBroadcastJoinThreshold`` (and adaptive
    execution re-checks at run time), so the large side is never shuffled
    for it, and a table that grows past the limit falls back to a shuffle join.
    """
    out = df
    for name, table in lookups.items():
        k, v = key_of[name], value_of[name]
        side = table.select(F.col(k).alias("__code"), F.col(v))
        out = out.join(side, out[k] == side["__code"], "left").drop("__code")
    return out


def predicate_filter(df: DataFrame, *conditions: Column) -> DataFrame:
    """Keep rows meeting every condition; Catalyst pushes what it can into the scan."""
    cond = F.lit(True)
    for c in conditions:
        cond = cond & c
    return df.where(cond)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Drop exact repeats; nulls compare equal, as do NaNs."""
    return df.distinct()


def dedupe_keep_min(df: DataFrame, key: str, carry_max: Iterable[str] = ()) -> DataFrame:
    """Rows equal in every column but ``key`` (nulls equal) become one row with the smallest key.

    Columns in ``carry_max`` are not compared; each merged row keeps their
    largest value.  A grouped minimum: the map side already merges repeats
    within each partition, so a row repeated a great many times never
    gathers in one task.
    """
    carry = list(carry_max)
    others = [c for c in df.columns if c != key and c not in carry]
    merged = df.groupBy(*others).agg(F.min(key).alias(key), *[F.max(c).alias(c) for c in carry])
    return merged.select(*df.columns)


def union_by_name(*frames: DataFrame) -> DataFrame:
    """Append rows by column name, keeping repeats; missing columns become null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by ``mapping``; names absent from ``df`` are ignored."""
    present = {a: b for a, b in mapping.items() if a in df.columns}
    return df.withColumnsRenamed(present) if present else df


def head_rows(df: DataFrame, order_col: str, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest ``order_col``: a top-k per partition, then a merge."""
    return df.orderBy(F.col(order_col).asc()).limit(n)


def global_row_number(df: DataFrame, order: list[Column], alias: str = "rank") -> DataFrame:
    """Number rows 1..n (long) in a total ``order`` without gathering them in one task.

    Rows are range-partitioned and sorted within each partition; each
    partition's row count (one small row per partition) is prefix-summed, and a
    row's number is its partition's offset plus its position inside the
    partition.  Range bounds come from a sample, so the tagged rows are written
    once to the shared folder: the counts and the numbering then read the very
    same partitions, whatever is recomputed after a lost executor.
    """
    spark = df.sparkSession
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = ranged.withColumns({"__pid": F.spark_partition_id(), "__mid": F.monotonically_increasing_id()})
    path = fresh_path(spark, "numbered")
    tagged.write.parquet(path)
    tagged = spark.read.parquet(path)
    prior = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    sizes = tagged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__rows"))
    offsets = sizes.select("__pid", F.coalesce(F.sum("__rows").over(prior), F.lit(0)).alias("__before"))
    local = F.col("__mid") - F.shiftleft(F.col("__pid").cast("long"), 33)
    numbered = tagged.join(offsets, "__pid").withColumn(alias, F.col("__before") + local + 1)
    return numbered.select(*df.columns, alias)


def sort_rows(df: DataFrame, by: str, tie_break: str, rank_alias: str = "rank", ascending: bool = False) -> DataFrame:
    """Order a small result table by ``by`` (missing last), ties by ``tie_break``, and number it.

    Meant for tables bounded by the number of features or models; the
    numbering window spans the whole table.
    """
    order = F.col(by).desc_nulls_last() if not ascending else F.col(by).asc_nulls_last()
    w = Window.orderBy(order, F.col(tie_break).asc())
    return df.withColumn(rank_alias, F.row_number().over(w)).orderBy(rank_alias)
