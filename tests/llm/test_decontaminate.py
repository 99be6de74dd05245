"""Leak search on made-up texts: copies and paraphrases are found with their items, clean text is left alone."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from assay.llm import decontaminate
from assay.llm.decontaminate import drop_leaks, find_leaks, in_order

DOCS, ITEMS = "doc_id long, text string, row string, item_id string", "item_id long, text string, row string"
COMMON = "the of and to in is it that was for".split()


def sentence(rng, n):
    words = [rng.choice(COMMON) if rng.random() < 0.4 else f"{rng.choice('bcdfg')}{rng.choice('aeiou')}{rng.randrange(4000)}" for _ in range(n)]
    return " ".join(words).capitalize() + "."


def changed(rng, text, share):
    """Replace this share of the words before the last sentence."""
    body, _, answer = text.rpartition("\n")
    words = body.split()
    for i in rng.sample(range(len(words)), int(share * len(words))):
        words[i] = f"new{rng.randrange(10**6)}"
    return " ".join(words) + "\n" + answer


@pytest.mark.parametrize("items_a_pass", [2_000, 7])
def test_planted_leaks(spark, monkeypatch, items_a_pass):
    monkeypatch.setattr(decontaminate, "ITEMS_A_PASS", items_a_pass)
    rng = random.Random(8)
    items = [(i, sentence(rng, rng.randint(12, 45)) + "\n" + sentence(rng, 8), "own") for i in range(20)]
    docs, want, free = [], set(), set()
    for d in range(300):
        text = [sentence(rng, rng.randint(5, 30)) for _ in range(rng.randint(1, 25))]
        if d % 5 == 0:
            item = items[d // 5 % 20]
            how = d // 5 % 3
            text.insert(rng.randint(0, len(text)), [item[1].upper(), changed(rng, item[1], 0.1), changed(rng, item[1], 0.35)][how])
            want.add((d, item[0]))
        docs.append((d, " ".join(text), "own", "own"))
    docs += [(0, docs[0][1], None, None), (None, None, None, None), (901, "", "", ""), (902, "?! ...", "", ""), (903, "the of and " * 40_000, "", "")]
    items += [(None, None, None), (50, "", ""), (51, " ?", ""), (3, items[3][1], "again")]
    docs, items = spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)
    got = {(r.doc_id, r.item_id) for r in find_leaks(docs, items).collect()}
    assert got == want
    kept = drop_leaks(docs, items)
    assert kept.columns == docs.columns
    left = {r.doc_id for r in kept.collect()}
    assert left == {d for d in range(300) if d % 5} | {None, 901, 902, 903}


def test_short_answers_and_numbers(spark):
    items = spark.createDataFrame([(1, '"Yes"', ""), (2, "(B)", ""), (3, "$5", ""), (4, "-7 or 3.14?", ""), (5, '"?"', "")], ITEMS)
    texts = ['They said "yes" to us.', "Option (B) fits.", "It costs $5 now.", "Is it -7 or 3.14?", "Nothing of that kind here."]
    docs = spark.createDataFrame([(i + 1, t, "", "") for i, t in enumerate(texts)], DOCS)
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, items).collect()} == {(i, i) for i in range(1, 5)}


def test_words_keep_what_follows_punctuation():
    plain = lambda text: decontaminate.plain_words(pa.array([text]))[0].tolist()
    assert plain('"Yes", (B) $5 -7 3.14 «?» ...') == plain("yes b 5 7 3 14 « »")


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "some words here", "", "")], DOCS), spark.createDataFrame([(1, "other words", "")], ITEMS)
    assert find_leaks(docs.limit(0), items).count() == 0 and find_leaks(docs, items.limit(0)).count() == 0
    assert drop_leaks(docs, items.limit(0)).count() == 1 and drop_leaks(docs, items).count() == 1


def test_words_in_order_against_the_table_method():
    rng = np.random.default_rng(3)
    for _ in range(200):
        a, b = rng.integers(0, 6, rng.integers(1, 90)), rng.integers(0, 6, rng.integers(0, 60))
        best = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1, j + 1] = best[i, j] + 1 if x == y else max(best[i, j + 1], best[i + 1, j])
        assert in_order(a, b) == pytest.approx(best[-1, -1] / len(a))


def test_latent_space_rests_on_every_document(spark):
    word = lambda i: F.concat(F.lit("w"), F.pmod(F.xxhash64("id", F.lit(i)), F.lit(60)))
    item = " ".join(f"w{i}" for i in range(12))
    near_copy = item.replace("w3 ", "w35 ").replace("w8 ", "w41 ")  # its cosine with the item depends on the space
    text = F.when(F.col("id") % 3_000 == 0, F.lit(near_copy)).otherwise(F.concat_ws(" ", *map(word, range(6))))
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), text.alias("text"))
    items = spark.createDataFrame([(1, item), (2, " ".join(f"w{i}" for i in range(30, 50)))], "item_id long, text string")
    block = decontaminate.Items.of([tuple(r) for r in items.collect()])
    want = decontaminate.search(docs, block, decontaminate.latent_space(docs, block.vocabulary))
    cosines = lambda leaks: {(r.doc_id, r.item_id): r.cosine for r in leaks.collect()}
    got = cosines(find_leaks(docs, items))
    assert set(got) == {(i, 1) for i in range(0, 30_000, 3_000)}
    assert got == pytest.approx(cosines(want), abs=1e-6)


def test_latent_space_keeps_passages_close_to_their_likes(spark):
    rng = np.random.default_rng(1)
    words = [f"w{i}" for i in range(200)]
    topics = [rng.choice(200, 12, replace=False) for _ in range(10)]
    docs = spark.createDataFrame([(" ".join(words[t] for t in rng.permutation(topics[i % 10])),) for i in range(400)], "text string")
    hashes = decontaminate.plain_words(pa.array(words))[0]
    vocabulary = np.sort(hashes)
    space = decontaminate.latent_space(docs, vocabulary)
    vectors = np.stack([space[np.searchsorted(vocabulary, hashes[t])].sum(axis=0) for t in topics])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    apart = vectors @ vectors.T - np.eye(10)
    shared = np.array([[len(np.intersect1d(a, b)) / 12 for b in topics] for a in topics]) - np.eye(10)
    assert np.abs(apart - shared).max() < 0.25
