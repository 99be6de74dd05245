"""Shuffled shards: a permutation with equal shards, gapless slots and computable places."""

import pytest
from pyspark.sql import functions as F

from assay.llm.sharding import permute, place, row_at, shard_rows


@pytest.mark.parametrize("n", [1, 2, 3, 7, 10, 97, 1000, 5003])
def test_numbers_map_one_to_one_and_back(spark, n):
    ids = spark.range(n)
    there = ids.select("id", permute(F.col("id"), n, 5).alias("to"))
    rows = there.select("id", "to", permute(F.col("to"), n, 5, inverse=True).alias("back")).collect()
    assert sorted(r["to"] for r in rows) == list(range(n))
    assert all(r["id"] == r["back"] for r in rows)


def test_seed_changes_the_order(spark):
    row = spark.range(100).select(*[F.collect_list(permute(F.col("id"), 100, s)).alias(f"s{s}") for s in (1, 2)]).first()
    assert row.s1 != row.s2 and row.s1 != sorted(row.s1)


def test_shards_are_even_and_slots_gapless_with_odd_rows(spark):
    rows = [(i % 50 or None, "x", "own") for i in range(103)]
    df = spark.createDataFrame(rows, "doc_id long, text string, shard string").repartition(5)
    got = shard_rows(df, [F.col("doc_id")], shards=10, seed=3)
    assert got.columns == ["doc_id", "text", "row_number", "shard", "slot"]
    places = {}
    for r in got.collect():
        places.setdefault(r["shard"], []).append(r["slot"])
    assert sorted(len(v) for v in places.values()) == [10] * 7 + [11] * 3
    assert all(sorted(v) == list(range(len(v))) for v in places.values())


def test_place_follows_from_the_row_number_alone(spark):
    got = shard_rows(spark.range(57).toDF("doc_id"), [F.col("doc_id")], shards=4, seed=9)
    shard, slot = place(F.col("row_number"), 57, 4, 9)
    assert got.where((shard != F.col("shard")) | (slot != F.col("slot")) | (F.col("row_number") != F.col("doc_id"))).count() == 0
    assert got.where(row_at(F.col("shard"), F.col("slot"), 57, 4, 9) != F.col("row_number")).count() == 0


def test_empty_table(spark):
    assert shard_rows(spark.createDataFrame([], "doc_id long"), [F.col("doc_id")], 4).count() == 0
