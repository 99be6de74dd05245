"""CSV scan and sink, and CSV tables that are replaced as a whole."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from .cache import complete_copies

# Quotes are doubled, blanks at either end kept, an empty text is quoted and a null is not.
FORMAT = {
    "header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "nullValue": "", "emptyValue": '""',
}


def csv_scan(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read CSV with a header line.

    With a schema nothing is inferred and the read is a single pass; without
    one, types are inferred from the data, which costs an extra pass.
    """
    # The reader turns an unquoted empty field into nullValue and that into null: it must be no text that occurs.
    reader = spark.read.options(**FORMAT | {"emptyValue": "", "nullValue": "\0", "multiLine": "true"})
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def csv_sink(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header and no index column to the new folder ``path``.

    The output is a folder of part files committed together (with a commit
    marker).  An existing path is an error: nothing already on disk is removed.
    """
    df.write.mode("errorifexists").options(**FORMAT).csv(path)


def replace_csv(df: DataFrame, location: str) -> None:
    """Make ``df`` the table at ``location``, whatever was there before.

    It is written as a new copy below the location.  Copies count once they are complete, and their names
    sort by time, so ``newest_csv`` reads this one from then on.
    """
    csv_sink(df, f"{location.rstrip('/')}/copy-{time.time_ns():020d}-{uuid.uuid4().hex}")


def newest_csv(spark: SparkSession, location: str, schema: StructType | str | None = None) -> DataFrame:
    """Read the table that ``replace_csv`` last completed at ``location``."""
    return csv_scan(spark, complete_copies(spark, location)[-1], schema)
