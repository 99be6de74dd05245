"""Mall customers: acquire, encode, trim, split and scale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import features as fe
from ..operators import outliers as ol
from ..operators import profile as pr
from ..operators.ranks import exact_quantiles
from ..operators.scale import minmax_scale as scale_minmax
from ..operators.split import MALL_SPLIT, exact_split, split_three_way
from ..sources import read_table

SEED = 7
TRIM = (0.05, 0.95)
SCALED = ["age", "annual_income"]
BASELINE = {"gender": "Male"}


def customers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "mall_customers")


def with_split(df: DataFrame) -> DataFrame:
    return split_three_way(df, "customer_id", SEED, MALL_SPLIT)


def prepare(df: DataFrame) -> DataFrame:
    """One-hot gender (Male baseline), trim age to (p05, p95], split 70/15/15, and
    min-max scale age and income on train rows with train statistics."""
    out = fe.one_hot(df, ["gender"], BASELINE)
    if "gender_Female" not in out.columns:
        out = out.withColumn("gender_Female", F.lit(0))
    out = ol.quantile_trim(out, "age", *TRIM)
    out = with_split(out)
    train = F.col("split") == "train"
    out = scale_minmax(out, SCALED, fit_on=train, only=train)
    return out.select("customer_id", "age", "annual_income", "spending_score", "gender_Female", "split")


def mall_acquire(spark: SparkSession, folder: str) -> DataFrame:
    """The whole customer table, unchanged."""
    return customers(spark, folder)


def mall_prepare(spark: SparkSession, folder: str) -> DataFrame:
    return prepare(customers(spark, folder))


def mall_split(spark: SparkSession, folder: str) -> DataFrame:
    """Repeatable 70/15/15 split of customers."""
    return with_split(customers(spark, folder)).select("customer_id", "split")


def mall_exact_split(spark: SparkSession, folder: str) -> DataFrame:
    """Train, test and validate customers in exact sizes: seven tenths, half of the rest, and the others."""
    rows = customers(spark, folder).select("customer_id")
    n = rows.count()
    n_train = 7 * n // 10
    return exact_split(rows, "customer_id", SEED, [("train", n_train), ("test", (n - n_train) // 2), ("validate", n)])


def one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """Gender as 0/1 columns with Male as the dropped baseline."""
    return fe.one_hot(customers(spark, folder), ["gender"], BASELINE)


def quantile_trim(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with p05 < age <= p95."""
    return ol.quantile_trim(customers(spark, folder), "age", *TRIM)


def quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact quantiles of age at the trimming and fence levels."""
    return exact_quantiles(customers(spark, folder), "age", [0.05, 0.25, 0.75, 0.95]).orderBy("q")


def iqr_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose age lies beyond the 1.5 IQR fences."""
    return ol.iqr_outliers(customers(spark, folder), "age", ["customer_id", "age"])


def minmax_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Age and income min-max scaled with train statistics, applied to every split."""
    df = with_split(customers(spark, folder))
    out = scale_minmax(df, SCALED, fit_on=F.col("split") == "train")
    return out.select("customer_id", "split", "age", "annual_income")


def value_counts_all(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency of every value in every customer column, nulls included."""
    return pr.value_counts_all(customers(spark, folder))


def mall_spending_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-bin histogram of spending scores."""
    return pr.histogram(customers(spark, folder), "spending_score", 10)
