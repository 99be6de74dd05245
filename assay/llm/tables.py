"""Reading the text tables, and row identity for tables whose keys may repeat."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_path
from ..sources.tables import table_path


def read_text_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def with_row_id(df: DataFrame, alias: str = "__row") -> DataFrame:
    """Tag each row with a number that is its own even where every column repeats.

    The number comes from the scan partition and the position inside it, so it
    is the same each time the same stored table is read in a session.  Give it
    a stored table (or a plain projection of one), not the result of a shuffle.
    """
    return df.withColumn(alias, F.monotonically_increasing_id())


def choose_rows(docs: DataFrame, rows: DataFrame, how: str) -> DataFrame:
    """``docs`` with (``how`` "left_semi") or without ("left_anti") the rows whose number is in column ``row`` of ``rows``.

    The numbers are those of ``with_row_id``.  All columns of ``docs`` stay, whatever their names.
    """
    name = "__row"
    while name in map(str.lower, docs.columns):
        name += "_"
    return with_row_id(docs, name).join(rows.select(F.col("row").alias(name)), name, how).drop(name)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table once to the shared folder and read it back.

    This cuts the lineage, so an executor lost later costs a read and not a
    second computation.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
