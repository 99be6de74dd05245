"""Repeatable pseudo-random numbers from a seed and a key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def unit_hash(seed: int, key: Column) -> Column:
    """A number in [0, 1) fixed by ``seed`` and ``key``.

    The first eight hex digits of md5('<seed>:<key>') read as an integer and
    divided by 2^32.  It depends only on the row's key, never on row order
    or partitioning, so a split made with it is repeatable everywhere.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)
