"""Importance resampling: held-out accuracy on labelled documents, the draw's law, and odd rows."""

import os

import numpy as np
from pyspark.sql import functions as F

from assay.llm.quality import gumbel_top_k, keep_good, select_good

DOCS, LABELS = "doc_id long, text string, row string, label string", "doc_id long, quality int, toxic int"


def test_held_out_accuracy(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    labels = spark.read.parquet(os.path.join(data_dir, "sf0.01", "labels.parquet"))
    kept = {r.doc_id for r in select_good(docs, labels.where("doc_id % 2 = 0")).collect()}
    held_out = labels.where("doc_id % 2 = 1 and toxic = 0").collect()
    good = [r.doc_id in kept for r in held_out if r.quality == 1]
    bad = [r.doc_id in kept for r in held_out if r.quality == 0]
    assert len(good) > 100 and len(bad) > 20
    assert np.mean(good) > 0.98 and np.mean(bad) < 0.05


def test_held_out_toxic_documents(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.1", "documents.parquet"))
    labels = spark.read.parquet(os.path.join(data_dir, "sf0.1", "labels.parquet"))
    kept = {r.doc_id for r in select_good(docs, labels.where("doc_id % 2 = 0")).collect()}
    held_out = labels.where("doc_id % 2 = 1 and quality = 1").collect()
    toxic = [r.doc_id not in kept for r in held_out if r.toxic == 1]
    clean = [r.doc_id not in kept for r in held_out if r.toxic == 0]
    assert len(toxic) > 100 and len(clean) > 1000
    assert np.mean(toxic) > 0.8 and np.mean(clean) < 0.03


def test_draws_follow_the_weights(spark):
    weights = spark.createDataFrame([(i, i, float(np.log(w))) for i, w in enumerate([1, 2, 7])], "row long, doc_id long, log_weight double")
    first = [gumbel_top_k(weights, 1, seed).first().doc_id for seed in range(60)]
    assert first.count(2) > first.count(1) > 0 and 0.5 < first.count(2) / 60 < 0.9
    assert gumbel_top_k(weights, 2, 5).count() == 2


def test_odd_rows_and_columns(spark):
    rows = [(1, "Plain words in a row.", "a", "b"), (1, "Plain words in a row.", "a", "b"), (None, None, None, None), (3, "", "a", None), (4, "BUY!! " * 50_000, "a", "b"), (5, "\n", "", ""), (6, "Other plain words, in a row.", "a", "b")]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(1, 1, 0), (1, 1, None), (4, 0, 0), (6, 1, 0), (None, 0, 0), (3, None, None), (99, 1, 1)], LABELS)
    got = sorted(map(tuple, keep_good(docs, labels).collect()), key=str)
    assert got == sorted((r for r in rows if r[0] != 4), key=str)
    assert keep_good(docs, labels.where("quality = 1")).count() == len(rows)
    assert keep_good(docs, labels.limit(0)).count() == len(rows)
    assert keep_good(docs.limit(0), labels).count() == 0


def test_fit_uses_a_bounded_number_of_labels(spark):
    """The bound is the number of labels: each is used, once."""
    from assay.llm.quality import known_documents

    labels = spark.range(100).select(F.col("id").alias("doc_id"), (F.col("id") % 2).cast("int").alias("quality"), F.lit(0).alias("toxic"))
    known = known_documents(labels).collect()
    good, bad = ([r.doc_id for r in known if (r.fits_good or r.label == 1) == is_good] for is_good in (True, False))
    assert len(good) + len(bad) == 100 and {i % 2 for i in good} == {1} and {i % 2 for i in bad} == {0}
    assert sum(r.fits_good is True for r in known) == sum(r.label == 1 for r in known) == 25
    assert sum(r.fits_toxic == 0 for r in known) == sum(r.toxic == 0 for r in known) == 50


def test_every_label_counts(spark, tmp_path):
    # Made-up adverts are the only bad documents: the 40 that come last by a hash of their ids, of 60,000 labelled ones.
    ids = spark.range(60_000)
    bad = {r.id for r in ids.orderBy(F.xxhash64("id").desc()).limit(40).collect()}
    is_bad = F.col("id").isin(bad)
    text = F.when(is_bad, F.repeat(F.lit("BUY!! NOW!! "), 30)).otherwise(F.lit("Plain words in a row."))
    ids.select(F.col("id").alias("doc_id"), text.alias("text")).write.parquet(f"{tmp_path}/documents")
    labels = ids.select(F.col("id").alias("doc_id"), (~is_bad).cast("int").alias("quality"), F.lit(0).alias("toxic"))
    kept = {r.doc_id for r in keep_good(spark.read.parquet(f"{tmp_path}/documents"), labels).select("doc_id").collect()}
    assert kept == set(range(60_000)) - bad
