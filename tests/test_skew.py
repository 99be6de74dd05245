"""A key or value holding a third of all rows: results stay exact and the heavy steps
aggregate before they shuffle."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from assay.operators import relational as rel
from assay.operators.ranks import exact_quantiles
from assay.operators.stats import spearman_test


@pytest.fixture(scope="module")
def skewed(spark):
    rng = np.random.default_rng(1)
    n = 30000
    parcel = np.where(np.arange(n) % 3 == 0, 7, rng.integers(100, 5000, n))
    day = rng.integers(0, 400, n)
    err = np.round(rng.normal(0, 0.1, n), 3)
    err[np.arange(n) % 3 == 1] = 0.25  # one value repeated on a third of the rows
    pdf = pd.DataFrame({"parcelid": parcel.astype("int64"), "logerror": err,
                        "transactiondate": pd.to_datetime("2016-01-01") + pd.to_timedelta(day, "D")})
    pdf["transactiondate"] = pdf["transactiondate"].dt.date
    return pdf, spark.createDataFrame(pdf, "parcelid long, logerror double, transactiondate date").repartition(8)


def test_latest_per_key_under_a_hot_parcel(spark, skewed):
    pdf, df = skewed
    got = rel.latest_per_key(df, "parcelid", "transactiondate").toPandas()
    latest = pdf.groupby("parcelid")["transactiondate"].transform("max")
    want = pdf[pdf["transactiondate"] == latest]
    assert len(got) == len(want)
    assert sorted(map(tuple, got.values.tolist())) == sorted(map(tuple, want.values.tolist()))


def test_grouped_max_combines_before_the_shuffle(spark, skewed):
    _pdf, df = skewed
    plan = rel.group_max(df, "parcelid", "transactiondate", "m", "n")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("HashAggregate") >= 2  # partial below the exchange, final above it


def test_dedupe_and_quantiles_under_a_hot_value(spark, skewed):
    pdf, df = skewed
    ded = rel.dedupe_keep_min(df.select("parcelid", "logerror"), "parcelid").count()
    assert ded == pdf["logerror"].nunique()
    qs = {r.q: r.value for r in exact_quantiles(df, "logerror", [0.1, 0.5, 0.9]).collect()}
    for q, v in zip([0.1, 0.5, 0.9], np.quantile(pdf["logerror"], [0.1, 0.5, 0.9])):
        assert qs[q] == pytest.approx(v, abs=1e-12)
    s = spearman_test(df.withColumn("d", F.datediff("transactiondate", F.lit("2016-01-01"))), "logerror", "d").first()
    ranks = pdf[["logerror"]].assign(d=(pd.to_datetime(pdf["transactiondate"]) - pd.Timestamp("2016-01-01")).dt.days)
    assert s.rho == pytest.approx(ranks.rank().corr().iloc[0, 1], abs=1e-10)


def test_stream_under_a_hot_parcel(spark, skewed, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq

    from assay.streaming.latest_sale import current_latest, sales_stream, start_latest_sales

    pdf, df = skewed
    src = tmp_path / "in"
    src.mkdir()
    for i, part in enumerate(np.array_split(pdf.sample(frac=1, random_state=3), 4)):
        pq.write_table(pa.Table.from_pandas(part, preserve_index=False), src / f"valuations_{i}.parquet")
    q = start_latest_sales(sales_stream(spark, str(src), max_files=1), str(tmp_path / "sink"), str(tmp_path / "ck"))
    q.awaitTermination()
    got = current_latest(spark, str(tmp_path / "sink"))
    want = rel.latest_per_key(df, "parcelid", "transactiondate")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
