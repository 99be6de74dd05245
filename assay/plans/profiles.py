"""Profiles of the raw parcel extract and of the acquired housing rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import outliers as ol
from ..operators import profile as pr
from ..operators import relational as rel
from ..sources import read_table
from . import housing as h

# Columns where a recorded zero is suspect: living area, lot size, bedrooms.
ZERO_AUDIT = ["calculatedfinishedsquarefeet", "lotsizesquarefeet", "bedroomcnt"]


def _parcels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "parcels")


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing count and share of every parcel column."""
    return pr.null_profile(_parcels(spark, folder))


def acquired_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing count and share of every column of the acquired rows."""
    return pr.null_profile(h.load_acquired(spark, folder))


def schema_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Shape, types and non-null counts of the parcel extract."""
    return pr.schema_profile(_parcels(spark, folder))


def describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Summary statistics of every numeric parcel column."""
    return pr.describe_numeric(_parcels(spark, folder))


def value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency of each county land-use code, most common first."""
    return pr.value_counts(_parcels(spark, folder), "propertycountylandusecode")


def head_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The first five parcels by surrogate id."""
    return rel.head_rows(_parcels(spark, folder), "id", 5)


def zero_value_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Parcels recording zero living area, lot size or bedrooms, one row per match."""
    return pr.zero_value_audit(_parcels(spark, folder), ZERO_AUDIT, ["id", "parcelid"])


def sqft_iqr_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Parcels whose living area lies beyond the 1.5 IQR fences of the extract."""
    p = _parcels(spark, folder).withColumn("sqft", F.col("calculatedfinishedsquarefeet"))
    return ol.iqr_outliers(p, "sqft", ["id", "parcelid", "sqft"])
