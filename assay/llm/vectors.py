"""Integer vectors, and searches that meet every query with every row, block by block."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .tables import stored, with_row_id

#: Rows and queries that meet in one task at most.
ROWS_PER_BLOCK, QUERIES_PER_BLOCK = 65_536, 8_192


def integer_vectors(df: DataFrame, vector: str, scale: int, *columns: str) -> DataFrame:
    """The usable rows with ``row`` (a number of their own), the given columns and ``vector`` as floor(scale * x), stored.

    Rows whose vector is null or holds a null, NaN or infinite component take no part.
    """
    x = F.col(vector)
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    whole = F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("double"))
    rows = with_row_id(df.select(*columns, vector), "row").where(x.isNotNull() & ~bad)
    return stored(rows.select("row", *columns, whole.alias("vector")), "integer-vectors")


def matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """A row for each vector; shorter ones are filled with zeros."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def width_of(*vectors: pa.ChunkedArray) -> int:
    """Components of the longest vector."""
    return max((max(v.combine_chunks().value_lengths().to_pylist(), default=0) for v in vectors), default=0)


def meet_in_blocks(queries: DataFrame, rows: DataFrame, search: Callable[[pa.Table, pa.Table], list], names: list[str]) -> DataFrame:
    """Apply ``search`` to each pair of a block of queries and a block of rows; both tables have a ``row``.

    It gives a column of integers for each of ``names``.  Blocks are dealt by a hash of the row number, so their sizes are even whatever the data, and a task holds one pair.
    """
    spark = rows.sparkSession
    row_blocks = max(rows.count() // ROWS_PER_BLOCK + 1, 2 * spark.sparkContext.defaultParallelism)
    query_blocks = queries.count() // QUERIES_PER_BLOCK + 1
    block = lambda n: F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    queries = queries.select(*[F.col(c).alias(c) for c in queries.columns])  # both sides may come from one table
    left = queries.withColumn("query_block", block(query_blocks)).withColumn("row_block", every(row_blocks))
    right = rows.withColumn("row_block", block(row_blocks)).withColumn("query_block", every(query_blocks))
    keys = ["row_block", "query_block"]

    def meet(some: pa.Table, others: pa.Table) -> pa.Table:
        found = search(some, others) if some.num_rows and others.num_rows else [np.zeros(0, np.int64)] * len(names)
        return pa.table([pa.array(c) if isinstance(c, np.ndarray) else c for c in found], names=names)

    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(meet, ", ".join(f"{name} long" for name in names))


def best_of(found: DataFrame, query: list[str], k: int, identity: str) -> DataFrame:
    """The ``k`` highest scores of each query over all blocks, ties to the smaller ``identity``, numbered in ``rank``."""
    order = Window.partitionBy(*query).orderBy(F.desc("score"), identity, "row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
