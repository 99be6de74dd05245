"""Similar documents against a brute-force comparison of all pairs."""

import random

import numpy as np
import pyarrow as pa
import pytest

from assay.llm import ngram_join
from assay.llm.components import connected_components
from assay.llm.words import shingle_sets, word_hashes

SCHEMA = "doc_id long, text string, n string, row string"


def plain_set(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def roots_of(n, links):
    root = list(range(n))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return [find(i) for i in range(n)]


def varied_texts(seed):
    """Families of texts with a few words changed, so that similarities lie on both sides of the bound."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(40)]
    texts = []
    for size in [3, 5, 8, 14, 20, 40, 40, 60, 90, 150]:
        first = rng.choices(words, k=size)
        family = [first]
        for _ in range(14):
            new = list(rng.choice(family))
            for _ in range(rng.randint(0, max(1, size // 18))):
                new[rng.randrange(len(new))] = rng.choice(words)
            family.append(new)
        texts += [rng.choice([" ", "\n", "\t "]).join(t) for t in family]
    return texts


@pytest.mark.parametrize("limits", [{}, {"TRIE_SHINGLES": 300}, {"COMPARED_SETS": 1, "TRIE_SHINGLES": 900}])
def test_groups_against_all_pairs(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(ngram_join, name, value)
    texts = [*varied_texts(len(limits)), None, "", " \n", "", "One", "one", "A b C d e f", "a B c d E f"]
    rows = [(1000 - i, t, "own", "own") for i, t in enumerate(texts)] + [(7, texts[0], None, None), (7, texts[0], None, None), (None, "lone null", "", "")]
    sets = [plain_set(t) for _, t, *_ in rows]
    links = [
        (i, j) for j, b in enumerate(sets) for i, a in enumerate(sets[:j]) if a and b and 100 * len(a & b) >= 75 * len(a | b)
    ]
    roots = roots_of(len(rows), links)
    got = ngram_join.similar_groups(spark.createDataFrame(rows, SCHEMA).coalesce(1)).collect()
    assert sorted(r.row for r in got) == list(range(len(rows)))
    kept = {}
    for r in got:
        members = [i for i, root in enumerate(roots) if root == roots[r.row]]
        assert r.n_shingles == len(sets[r.row])
        assert r.component_id == min((rows[i][0] for i in members if rows[i][0] is not None), default=None)
        kept.setdefault(roots[r.row], []).append(r.kept)
    assert all(sum(k) == 1 for k in kept.values())


def test_drop_similar_keeps_one_row_with_all_columns(spark):
    text = " ".join(f"v{i}" for i in range(60))
    rows = [(3, text, "a", "b"), (2, text + " end", "c", "d"), (2, text + " end", "c", "d"), (9, None, None, None), (8, "", None, None)]
    got = ngram_join.drop_similar(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got), key=str) == [(2, text + " end", "c", "d"), (8, "", None, None), (9, None, None, None)]


def test_empty_table(spark):
    assert ngram_join.similar_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components(spark):
    rng = random.Random(5)
    edges = [(i, i + 1) for i in range(100, 160)] + [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(70)] + [(9, 9)]
    want = {i: r for i, r in enumerate(roots_of(300, edges)) if any(i in e and e[0] != e[1] for e in edges)}
    got = connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()
    assert {r.node: r.root for r in got} == want and len(got) == len(want)


def test_hashed_words_are_those_of_plain_splitting():
    texts = ["The  cat\tSAT", None, "", "ÉCOLE école the", "\x1cx\x0by\x85z", " lead", "x" * 3_000_000 + " tail the"]
    hashes, bounds = word_hashes(pa.array(texts))
    words = [w for t in texts for w in (t or "").encode().lower().split()]
    assert np.diff(bounds).tolist() == [len((t or "").encode().lower().split()) for t in texts]
    assert len(set(words)) == len(set(hashes.tolist())) == len(set(zip(words, hashes.tolist())))
    for text, s in zip(texts, shingle_sets(pa.array(texts))):
        assert len(s) == len(plain_set(text))
