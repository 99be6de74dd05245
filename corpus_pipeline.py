"""The training-text pipeline: raw documents in, packed token sequences out.

Each stage takes (spark, docs, folder), where ``docs`` is the stored result of the stage before and ``folder`` holds
the stored tables, and returns what it keeps.  All but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assay.llm import decontaminate, exact_dedup, ngram_join, packing, quality
from assay.llm.jobs import vocabulary
from assay.llm.tables import read_text_table, stored


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are unlikely as good text."""
    return quality.keep_good(docs, read_text_table(spark, folder, "labels"), seed=23)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of those with the same text, white space aside."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group linked by a similarity of 0.75 in five-word shingles."""
    return ngram_join.drop_similar(docs, percent=75, width=5)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item, copied or paraphrased."""
    return decontaminate.drop_leaks(docs, read_text_table(spark, folder, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lay the documents' tokens into sequences of up to 4096."""
    return packing.pack_documents(docs, vocabulary("word_bpe_49k.json").decode(), end_id=2, window=4096)


STAGES = [
    ("quality", keep_good_text),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``, each on the stored result of the one before."""
    docs = read_text_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), f"pipeline-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, folder)
