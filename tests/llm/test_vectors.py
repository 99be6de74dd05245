"""Nearest vectors and hard negatives against brute force over every pair."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from assay.llm import jobs
from assay.llm.hard_negatives import Search, SplitPointTree, mine_hard_negatives
from assay.llm.top_k import SortedLists, nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, row string, vector string, score string"


def usable(table, scale, labelled=False):
    rows = []
    for r in table.collect():
        v = r.embedding
        if r.vec_id is None or v is None or any(x is None or not math.isfinite(x) for x in v) or labelled and r.label is None:
            continue
        rows.append((r.vec_id, np.array([math.floor(scale * x) for x in v], object), r.label))
    return rows


def product(a, b):
    return int(sum(x * y for x, y in zip(a, b)))


def brute_nearest(rows, k):
    out = []
    for i, (q, v, _) in enumerate(rows):
        if q % 100 == 0:
            found = sorted((-product(v, w), c) for j, (c, w, _) in enumerate(rows) if j != i)[:k]
            out += [(q, n + 1, c, -s) for n, (s, c) in enumerate(found)]
    return sorted(out)


def brute_negatives(rows, n_positives=5, n_negatives=5):
    out = []
    for i, (anchor, v, label) in enumerate(rows):
        if anchor % 100:
            continue
        scores = sorted((-product(v, w), c, other == label) for j, (c, w, other) in enumerate(rows) if j != i)
        for s, positive, _ in [x for x in scores if x[2]][:n_positives]:
            near = [(c, n) for n, c, same in scores if not same and 80 * -s <= 100 * -n <= 100 * -s][:n_negatives]
            out += [(anchor, positive, rank + 1, c, -s, -n) for rank, (c, n) in enumerate(near)]
    return sorted(out)


def shifted(rows):
    return [(i, v, (label + 1) % 10 if i % 7 == 0 else label) for i, v, label in rows]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_stored_tables(spark, data_dir, folder):
    table = spark.read.parquet(f"{data_dir}/{folder}/embeddings.parquet")
    got = jobs.nearest_vectors(spark, f"{data_dir}/{folder}").select("query_id", "rank", "vec_id", "score")
    assert sorted(map(tuple, got.collect())) == brute_nearest(usable(table, 1024), 10)
    got = jobs.hard_negative_vectors(spark, f"{data_dir}/{folder}")
    assert sorted(map(tuple, got.collect())) == brute_negatives(shifted(usable(table, 256, labelled=True)))


def made_up(n, seed):
    """Vectors made up for the test: a third are copies, others lie in clumps, some are short, null or not finite."""
    random = np.random.default_rng(seed)
    clumps = random.normal(size=(5, 6))
    rows = []
    for i in range(n):
        v = clumps[0] if i % 3 == 0 else clumps[i % 5] + random.normal(size=6) * 0.2
        rows.append((i, [float(x) for x in v], i % 4, "r", "v", "s"))
    odd = [(n, None), (n + 100, [float("nan")] * 6), (n + 1, [None] * 6), (n + 2, [1.0, 2.0]), (n + 3, []), (None, [1.0] * 6), (0, [0.0] * 6)]
    return rows + [(i, v, 1, None, None, None) for i, v in odd] + [(200, [1.0] * 6, None, None, None, None)] + rows[:2]


def test_copies_clumps_and_odd_rows(spark):
    table = spark.createDataFrame(made_up(400, 3), SCHEMA).coalesce(1)
    got = nearest_vectors(table, F.col("vec_id") % 100 == 0, k=7, scale=64)
    assert sorted(map(tuple, got.collect())) == brute_nearest(usable(table, 64), 7)
    got = mine_hard_negatives(table, F.col("vec_id") % 100 == 0, F.col("label"), scale=64)
    assert sorted(map(tuple, got.collect())) == brute_negatives(usable(table, 64, labelled=True))


def test_few_and_no_rows(spark):
    few = spark.createDataFrame([(0, [1.0], 1, "", "", ""), (1, [2.0], 1, "", "", "")], SCHEMA)
    assert [tuple(r) for r in nearest_vectors(few, F.col("vec_id") == 0, scale=1).collect()] == [(0, 1, 1, 2)]
    empty = spark.createDataFrame([], SCHEMA)
    assert nearest_vectors(empty, F.lit(True)).count() == 0
    assert mine_hard_negatives(empty, F.lit(True), F.col("label")).count() == 0


def test_lists_are_not_read_to_their_ends():
    random = np.random.default_rng(1)
    vectors = np.floor(random.exponential(100, size=(2000, 4)))
    lists, query = SortedLists(vectors), np.array([3.0, 1.0, 0.0, 2.0])
    rows, scores = lists.best(query, 5)
    every = vectors @ query
    assert len(rows) < 500
    assert sorted(scores)[-5:] == sorted(every)[-5:]


def test_tree_leaves_out_subtrees():
    random = np.random.default_rng(2)
    vectors = random.normal(size=(6000, 3))
    vectors = np.floor(256 * vectors / np.linalg.norm(vectors, axis=1)[:, None])
    tree, query = SplitPointTree(vectors), vectors[:20]
    low, high = np.full(20, 20_000.0), np.full(20, 30_000.0)
    read = []

    class Counted(Search):
        def _read(self, rows, some):
            read.append(len(rows) * len(some))
            super()._read(rows, some)

    asked, row, score = Counted(tree, query, low, high, 4, lambda some, rows: np.ones((len(some), len(rows)), bool)).results()
    assert sum(read) < 20 * 6000 / 4
    every = query @ vectors.T
    for q in range(20):
        inside = np.flatnonzero((every[q] >= 20_000) & (every[q] <= 30_000))
        assert row[asked == q].tolist() == sorted(inside, key=lambda i: (-every[q, i], i))[:4]
