"""The whole pipeline on made-up documents: every kind of unwanted text goes, clean text arrives whole."""

import random

import corpus_pipeline
from assay.llm import decontaminate


def text(rng, n):
    return " ".join(f"{rng.choice('bcdfg')}{rng.choice('aeiou')}{rng.choice('lmnrst')}{rng.choice(['', 'a', 'e', 'on'])}" for _ in range(n)).capitalize() + "."


def test_pipeline(spark, tmp_path):
    rng = random.Random(2)
    item = text(rng, 40)
    clean = {i: text(rng, rng.randint(60, 200)) for i in range(150)}
    junk = {1000 + i: " ".join(w.upper() + "!!" for w in text(rng, 80).split()) for i in range(40)}
    copies = {2000 + i: clean[i] + "" for i in range(10)}
    near = {3000 + i: clean[i][:-1] + " end" for i in range(20, 30)}
    leaks = {4000 + i: text(rng, 50) + " " + item for i in range(5)}
    docs = [(i, t, "en", "own", len(t), "own") for i, t in (clean | junk | copies | near | leaks).items()] + [(None, None, None, None, None, None)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long, __row string").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i < 1000), 0) for i in [*range(100), *range(1000, 1030)]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    left = spark.read.parquet(f"{tmp_path}/documents.parquet")
    columns, kept = left.columns, []
    for n, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, left, str(tmp_path)).write.parquet(f"{tmp_path}/stage-{n}")
        left = spark.read.parquet(f"{tmp_path}/stage-{n}")
        assert left.columns == columns
        kept.append({r.doc_id for r in left.select("doc_id").collect()})
    every = {d[0] for d in docs}
    assert kept[0] == every - set(junk)
    assert kept[1] == kept[0] - set(copies)
    assert kept[2] == kept[1] - set(near)
    assert kept[3] == kept[2] - set(leaks) == set(clean) | {None}
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {p.doc_id for p in pieces} == kept[3]
    assert sum(p.length for p in pieces) == sum({p.doc_id: p.doc_tokens for p in pieces}.values())


def test_leak_stage_weighs_terms_by_every_document(spark, tmp_path, monkeypatch):
    spark.createDataFrame([(1, "one benchmark item of six words")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.range(30_000).selectExpr("id AS doc_id", "concat('document ', id) AS text").write.parquet(f"{tmp_path}/documents.parquet")
    fitted, fit = [], decontaminate.latent_space
    monkeypatch.setattr(decontaminate, "latent_space", lambda docs, *rest: fitted.append(docs.count()) or fit(docs, *rest))
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path)).count() == 30_000
    assert fitted == [30_000]
