"""Reproducible global shuffle into shards, with computable places.

Rows are numbered 0..n-1 in a total order, and a keyed permutation of those
numbers says where each row goes: place ``p`` is slot ``p div shards`` of shard
``p mod shards``.  Shard sizes differ by one row at most, slots have no gaps, and
any row's place follows from its number, ``n`` and the seed alone, without
reading data.  All steps are column expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.relational import global_row_number

FEISTEL_ROUNDS = 6
#: Longest walk outside the range that is followed; a longer one raises an error.
#: About one number in sqrt(n) lies outside, so a walk of this length has odds below n**-15.
MAX_WALK = 32


def permute(number: Column, n: int, seed: int, inverse: bool = False) -> Column:
    """Map 0..n-1 onto itself, one to one, by a Feistel network with cycle walking.

    The network works on pairs (left, right) with left < a and right < b, where
    a * b is the smallest near-square product of at least ``n``.  Numbers that
    land at ``n`` or above go through it again until they land below.
    ``inverse`` gives the number that maps to the given one.
    """
    if n <= 1:
        return number.cast("long")
    a = math.isqrt(n - 1) + 1
    b = -(-n // a)
    rounds = list(range(FEISTEL_ROUNDS))

    def one_round(pair: Column, i: Column) -> Column:
        left, right = pair["left"], pair["right"]
        sign = -1 if inverse else 1
        moved_left = F.pmod(left + F.lit(sign) * F.pmod(F.xxhash64(F.lit(seed), i, right), F.lit(a)), F.lit(a))
        moved_right = F.pmod(right + F.lit(sign) * F.pmod(F.xxhash64(F.lit(seed), i, left), F.lit(b)), F.lit(b))
        even = i % 2 == 0
        return F.struct(
            F.when(even, moved_left).otherwise(left).cast("long").alias("left"),
            F.when(even, right).otherwise(moved_right).cast("long").alias("right"),
        )

    def network(x: Column) -> Column:
        start = F.struct(F.floor(x / F.lit(b)).cast("long").alias("left"), (x % F.lit(b)).cast("long").alias("right"))
        order = F.array(*[F.lit(i) for i in (reversed(rounds) if inverse else rounds)])
        return F.aggregate(order, start, one_round, lambda pair: pair["left"] * F.lit(b) + pair["right"])

    walked = F.aggregate(
        F.sequence(F.lit(1), F.lit(MAX_WALK)),
        network(number.cast("long")),
        lambda x, _: F.when(x < n, x).otherwise(network(x)),
    )
    return F.when(walked < n, walked).otherwise(F.raise_error(F.lit("a cycle walk is longer than MAX_WALK")))


def place(number: Column, n: int, shards: int, seed: int) -> tuple[Column, Column]:
    """Shard and slot of the row with this number."""
    p = permute(number, n, seed)
    return (p % shards).cast("int"), F.floor(p / F.lit(shards)).cast("long")


def row_at(shard: Column, slot: Column, n: int, shards: int, seed: int) -> Column:
    """Number of the row that lies in this slot of this shard: the inverse of ``place``."""
    return permute(slot.cast("long") * shards + shard, n, seed, inverse=True)


def shard_rows(df: DataFrame, order: list[Column], shards: int, seed: int = 0) -> DataFrame:
    """Add ``row_number`` (from 0), ``shard`` and ``slot`` to every row.

    ``order`` says how rows are numbered; ties are numbered in any order, each
    row once.  Nulls sort first.  Equal rows get places of their own.  An empty
    table stays empty, and columns of these three names are replaced.  Only ``df``'s own columns
    are shuffled, once, so pass narrow rows and join texts by the result.
    """
    kept = df.drop("row_number", "shard", "slot")
    numbered = global_row_number(kept.withColumn("__tie", F.monotonically_increasing_id()), [*order, F.col("__tie")], "__n")
    n = numbered.count()
    shard, slot = place(F.col("row_number"), n, shards, seed)
    return (
        numbered.drop("__tie")
        .withColumn("row_number", F.col("__n") - 1)
        .drop("__n")
        .withColumns({"shard": shard, "slot": slot})
    )
