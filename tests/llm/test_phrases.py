"""Phrase mining against plain counting of every phrase."""

import re
from collections import Counter, defaultdict

import pytest

from assay.llm import jobs, phrases

SCHEMA = "doc_id long, text string, lang string, phrase string, f long, n_words string"


def brute(rows, support, best):
    f, n = defaultdict(Counter), Counter()
    for text, lang in rows:
        text = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            for length in (1, 2, 3):
                f[lang or "und"].update(tuple(words[i : i + length]) for i in range(len(words) - length + 1))
    out = []
    for lang, counts in f.items():
        found = {p: a for p, a in counts.items() if len(p) > 1 and a >= support}
        gone = {q for p, a in found.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * counts[q]}
        scored = []
        for p, a in found.items():
            if p not in gone:
                score, _, l, r = min((1000000 * a * a // (counts[p[:k]] * counts[p[k:]]), k, counts[p[:k]], counts[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:best], 1):
            out.append((lang, rank, p.decode(), -a, l, r, n[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_tables(spark, data_dir, folder):
    docs = spark.read.parquet(f"{data_dir}/{folder}/documents.parquet").select("text", "lang").collect()
    assert sorted(map(tuple, jobs.collocations(spark, f"{data_dir}/{folder}").collect())) == brute(docs, 10, 2000)


def test_odd_texts_in_small_steps(spark, monkeypatch):
    monkeypatch.setattr(phrases, "STEP", 300)
    texts = [
        "New York, new york. NEW\tYORK  city", "the big  apple the big apple", "a a a a a", "", None, " \t ", ".,;", "é É é É", "x y x y z",
        "new york city " * 40, "one", "big, apple", "the\x0bbig\x0capple",
    ]
    rows = [(i, t, lang, "p", 1, "w") for i, t in enumerate(texts * 5) for lang in ("en", None, "und")]
    table = spark.createDataFrame(rows, SCHEMA).repartition(7)
    got = phrases.mine_phrases(table, support=4, best=6)
    assert sorted(map(tuple, got.collect())) == brute([(t, lang) for _, t, lang, *_ in rows], 4, 6)


def test_empty_table(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], SCHEMA)).count() == 0
