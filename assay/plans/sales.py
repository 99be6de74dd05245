"""Distribution of valuation error over all recorded sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import profile as pr
from ..operators.ranks import approx_quantiles as approx
from ..sources import read_table

LEVELS = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Twenty-bin histogram of logerror over all sales, repeats included."""
    return pr.histogram(read_table(spark, folder, "valuations"), "logerror", 20)


def approx_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch quantiles of logerror, each within 0.0001 n ranks of the exact one."""
    return approx(read_table(spark, folder, "valuations"), "logerror", LEVELS, 1e-4).orderBy("q")
