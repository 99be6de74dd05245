"""Keep each parcel's latest sales up to date while sales arrive as a stream.

A streaming aggregate counts the rows of each (parcel, date, error).  Every batch writes the counts it changed
to a Parquet sink.  Counts only grow, so readers take the largest of each, then the parcel's latest date: a
late row with an older date changes nothing, one with a newer date replaces the parcel's earlier rows.

State and progress are committed with each batch in the checkpoint.  A query stopped and restarted on it may write
its last batch again, which repeats counts that are already there and so changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.relational import latest_per_key
from ..session import fresh_path
from ..sources.schemas import VALUATIONS

SALE = ["parcelid", "logerror", "transactiondate"]
COUNTED = "parcelid long, logerror double, transactiondate date, n long"


def sales_stream(spark: SparkSession, folder: str, pattern: str = "valuations*.parquet", max_files: int | None = None) -> DataFrame:
    """Sales read as a stream from what matches ``pattern`` in ``folder``: Parquet files, or folders of them."""
    reader = spark.readStream.schema(VALUATIONS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # A streamed path must hold a wildcard to stand for single files as well as folders.
    wild = pattern if set(pattern) & set("*?[{") else f"{pattern[:-1]}[{pattern[-1]}]"
    return reader.parquet(f"{folder.rstrip('/')}/{wild}")


def start_latest_sales(stream: DataFrame, sink_path: str, checkpoint_path: str, available_now: bool = True) -> StreamingQuery:
    """Start the query maintaining latest sales from ``stream`` into ``sink_path``."""
    counts = stream.where(F.col("transactiondate").isNotNull()).groupBy(*SALE).agg(F.count(F.lit(1)).alias("n"))

    def save(batch: DataFrame, number: int) -> None:
        batch.write.parquet(f"{sink_path}/batch={number}/try={uuid.uuid4().hex}")

    writer = counts.writeStream.foreachBatch(save).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.outputMode("update").start()


def current_latest(spark: SparkSession, sink_path: str) -> DataFrame:
    """The latest sales as of the last batch, each repeated as often as it was recorded."""
    counts = spark.read.schema(COUNTED).option("recursiveFileLookup", True).parquet(sink_path)
    counts = counts.groupBy(*SALE).agg(F.max("n").alias("n"))
    latest = latest_per_key(counts, "parcelid", "transactiondate")
    return latest.select(*SALE, F.explode(F.sequence(F.lit(1), F.col("n"))).alias("copy")).drop("copy")


def latest_sale_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the stream over the stored sales to completion and return the latest sales."""
    base = fresh_path(spark, "latest-sale-stream")
    query = start_latest_sales(sales_stream(spark, folder, "valuations.parquet"), f"{base}/sink", f"{base}/checkpoint")
    query.awaitTermination()
    return current_latest(spark, f"{base}/sink")
