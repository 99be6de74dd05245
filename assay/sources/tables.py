"""Read the stored Parquet tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .schemas import CODE_TABLE_STEMS, schema_of


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema.

    Parquet keeps column pruning and predicate pushdown, so callers select
    and filter freely and only the needed columns and row groups are read.
    """
    return spark.read.schema(schema_of(name)).parquet(table_path(folder, name))


def read_code_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The seven code tables, keyed by stem (``airconditioning`` ...)."""
    return {stem: read_table(spark, folder, f"{stem}type") for stem in CODE_TABLE_STEMS}
