"""Database scans over JDBC.

Callers pass the JDBC URL and connection properties (user, password,
driver); no credentials are looked up here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_query_scan(
    spark: SparkSession, url: str, query: str, properties: dict[str, str] | None = None
) -> DataFrame:
    """Run ``query`` on the database and load its result.

    The database plans and runs the query; Spark reads the result over one
    connection.  Use ``jdbc_table_scan`` for large tables, which reads in
    parallel ranges.
    """
    return spark.read.format("jdbc").options(url=url, query=query, **(properties or {})).load()


def jdbc_table_scan(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Load a whole table, in ``num_partitions`` parallel range reads when a
    numeric ``partition_column`` and its bounds are given."""
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=props,
    )
