"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Hang every node's larger (or other) neighbours, and itself, on the smallest node it knows.

    Edges may come out more than once, but never more of them than went in, one for each node aside.
    """
    if larger:
        edges = edges.union(edges.select("b", "a"))
    least = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
    least = least.withColumn("least", F.least("node", "least"))
    moved = edges.join(least, F.col("a") == F.col("node"))
    if larger:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select(F.col("node").alias("a"), F.col("least").alias("b"))
        )
    return moved.where("a > b")


def _joined_stars(edges: DataFrame) -> DataFrame:
    """Nodes that hang on two others, or on one while others hang on them; none when every component is one star."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(edges.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1 and up > 0")


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Per node that has an edge to another one: ``node`` and ``root``, the smallest node it is linked with.

    Large and small stars in turn, until each component is one star around its smallest node; the number of edges
    never grows, and each state is written to the shared folder.  Edges from a node to itself are ignored.
    """
    now = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    now = stored(now, "components")
    while not _joined_stars(now).isEmpty():
        now = stored(_stars(_stars(now, larger=True), larger=False).distinct(), "components")
    roots = now.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("root"))
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
