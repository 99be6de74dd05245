"""A saved copy of a derived table that is reused until it is removed."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_MARKER = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def complete_copies(spark: SparkSession, path: str) -> list[str]:
    """Copies under ``path`` whose commit marker exists, oldest name first.

    The marker is written only after every part file is in place, so a save
    that was stopped part-way never counts as a copy.
    """
    root, fs = _fs(spark, path)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        if status.isDirectory():
            sub = status.getPath()
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(sub, _MARKER)
            if fs.exists(marker):
                found.append(sub.toString())
    return sorted(found)


def has_complete_copy(spark: SparkSession, path: str) -> bool:
    return bool(complete_copies(spark, path))


def cached_source(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Read the complete copy under ``path`` if there is one; otherwise build the table,
    save it as a new copy there and read it back.

    The copy never expires: changes to the sources stay unseen until the copy
    is removed.  Parquet keeps names, types (dates stay dates) and nulls.
    Each save goes to a new folder, so a stopped save is simply ignored and
    nothing already on disk is removed.
    """
    copies = complete_copies(spark, path)
    if not copies:
        target = f"{path.rstrip('/')}/copy-{uuid.uuid4().hex}"
        build().write.mode("errorifexists").parquet(target)
        copies = [target]
    return spark.read.parquet(copies[0])
