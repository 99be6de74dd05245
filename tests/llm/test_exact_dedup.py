"""Exact copies against a brute-force grouping, and the digest index under inserts and deletes."""

import hashlib
import re

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from assay.llm import exact_dedup
from assay.llm.exact_dedup import CuckooFilter, drop_copies, group_copies, resize_index, update_index

SCHEMA = "doc_id long, text string, digest string, kept string"


def test_copies_against_brute_force(spark):
    texts = ["a b", "ab", "a  b ", None, "", " \t\n", "a b", "x" * 200_000, "x" * 200_000 + " ", "Ab", "a b"]
    rows = [(i, t, "own", "own") for i, t in enumerate(texts)] + [(10, "a b", "own", "own"), (None, "ab", "own", "own")]
    got = group_copies(spark.createDataFrame(rows, SCHEMA).coalesce(1)).collect()
    bare = [re.sub(r"[\x20\x09-\x0D]", "", t or "") for _, t, *_ in rows]
    assert len(got) == len(rows)
    for r in got:
        same = [k for k, b in enumerate(bare) if b == bare[r.row]]
        best = min(same, key=lambda k: (-len(rows[k][1] or ""), rows[k][0] is None, rows[k][0] or 0, k))
        assert (r.keep_row, r.keep_id, r.group_size, r.kept) == (best, rows[best][0], len(same), r.row == best)
        assert r.digest == hashlib.sha256(bare[r.row].encode()).digest()


def test_drop_copies_keeps_one_row_and_all_columns(spark):
    rows = [(1, "a", "p", "q"), (1, "a", "p", "q"), (2, "a ", "r", "s"), (3, None, None, None)]
    got = drop_copies(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, got.collect())) == [(2, "a ", "r", "s"), (3, None, None, None)]


def test_empty_table(spark):
    assert group_copies(spark.createDataFrame([], SCHEMA)).count() == 0


def test_index_over_inserts_and_deletes(spark):
    def changes(ids, copies):
        digest = F.unhex(F.sha2(F.col("id").cast("string"), 256))
        return spark.createDataFrame([(i,) for i in ids], "id long").select(
            digest.alias("digest"), F.lit(copies).cast("long").alias("copies"), F.lit(5).cast("long").alias("n_chars"), F.col("id").alias("doc_id"), F.col("id").alias("row")
        )

    def live(state):
        return {r.doc_id: (r.copies, r.known) for r in state.where("digest is not null").collect()}

    first = update_index(None, changes(range(300), 1), 3)
    second = update_index(first, changes(range(200, 2000), 2), 3)  # overflows the filters
    third = update_index(second, changes([0, 250, 9999], -1), 3)
    assert live(second) == {i: (1, True) for i in range(200)} | {i: (3, True) for i in range(200, 300)} | {
        i: (2, False) for i in range(300, 2000)
    }
    assert set(live(third)) == set(range(1, 2000)) - {250}
    again = update_index(resize_index(third, 7), changes([0, 300], 1), 7)
    assert live(again) == {i: (c, True) for i, (c, _) in live(third).items()} | {0: (1, False), 300: (3, True)}


def test_copies_are_found_by_the_filter(monkeypatch):
    numbers = ["copies", "n_chars", "doc_id", "row"]
    held = pd.DataFrame(columns=["shard", "digest", *numbers, "known", "slots"])
    digests = [bytes([i]) * 31 + b"\0" for i in (1, 2, 1, 1, 3, 1, 2, 1)]
    batch = pd.DataFrame({"shard": 0, "digest": digests, "copies": 1, "n_chars": range(8), "doc_id": range(8), "row": range(8)}, index=[0, 1, 2, 3] * 2)
    live = lambda out: sorted(out[out["digest"].notna()][["doc_id", "copies"]].itertuples(index=False, name=None))
    assert live(exact_dedup._update_shard((0,), held, batch)) == [(4, 1), (6, 2), (7, 5)]
    monkeypatch.setattr(CuckooFilter, "contains", lambda self, hashes: np.zeros(len(hashes), bool))
    assert live(exact_dedup._update_shard((0,), held, batch)) == [(i, 1) for i in range(8)]


def test_filter_has_no_false_negatives_and_few_false_positives():
    hashes = np.random.default_rng(1).integers(0, 2**64, 60_000, dtype=np.uint64)
    inside, outside = hashes[:30_000], hashes[30_000:]
    made = CuckooFilter.of(inside)
    assert made.contains(inside).all() and made.contains(outside).mean() < 0.001
    made.delete(inside[:10_000])
    assert made.contains(inside[10_000:]).all() and made.contains(inside[:10_000]).mean() < 0.001
    assert not CuckooFilter(4).insert(inside[:100])
