"""Repeatable train / validate / test splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.hashing import unit_hash
from .relational import global_row_number

# (label, upper bound of the hash) in order; the last bound is 1.
HOUSING_SPLIT = (("test", 0.2), ("validate", 0.44), ("train", 1.0))
MALL_SPLIT = (("train", 0.70), ("test", 0.85), ("validate", 1.0))


def split_label(key: Column, seed: int, bands: Sequence[tuple[str, float]]) -> Column:
    """The split of a row: the first band whose upper bound exceeds the row's hash."""
    u = unit_hash(seed, key)
    expr = None
    for label, upper in bands[:-1]:
        expr = F.when(u < F.lit(upper), F.lit(label)) if expr is None else expr.when(u < F.lit(upper), F.lit(label))
    last = F.lit(bands[-1][0])
    return last if expr is None else expr.otherwise(last)


def split_three_way(
    df: DataFrame, key: str, seed: int = 42, bands: Sequence[tuple[str, float]] = HOUSING_SPLIT, alias: str = "split"
) -> DataFrame:
    """Add a ``split`` column fixed by ``seed`` and the row's ``key``.

    Every row gets one split, rows sharing a key share it, and the result
    does not depend on row order or partitioning.  Shares approach the band
    widths on many keys.  No shuffle: it is a projection.
    """
    return df.withColumn(alias, split_label(F.col(key), seed, bands))


def exact_split(
    df: DataFrame, key: str, seed: int, sizes: Sequence[tuple[str, int]], alias: str = "split", ties: Sequence[str] = ()
) -> DataFrame:
    """Split of exact sizes: rows are ranked by the hash of ``key``, then by key and ``ties``, and
    cut at the given counts (in order; the last takes the rest).

    Rows are split singly, so rows that share a key may fall on either side of a border.
    """
    order = [F.col(c) for c in ("__u", key, *ties)]
    ranked = global_row_number(df.withColumn("__u", unit_hash(seed, F.col(key))), order, "__n")
    label, total = F.lit(sizes[-1][0]), sum(count for _, count in sizes[:-1])
    for name, count in reversed(sizes[:-1]):
        label = F.when(F.col("__n") <= total, F.lit(name)).otherwise(label)
        total -= count
    return ranked.withColumn(alias, label).drop("__u", "__n")


def features_and_target(df: DataFrame, key: Sequence[str], target: str, split: str = "split") -> tuple[DataFrame, DataFrame]:
    """Features and target of split rows as two tables sharing the ``key`` columns and ``split``."""
    return df.drop(target), df.select(*key, split, target)
