"""Jobs over the stored text tables: each takes (spark, folder) and returns its whole result."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_path
from . import (
    chat, decontaminate, exact_dedup, hard_negatives, html_text, ngram_join, packing, phrases, quality, sharding, token_counts, top_k, warc,
)
from .tables import read_text_table


def shuffle_into_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in a reproducible shuffle over 40 shards of equal row counts."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = read_text_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    placed = sharding.shard_rows(rows, [F.col("doc_id"), F.col("text_crc32"), F.col("size")], shards=40, seed=17)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "row_number"
    )


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation rendered once for each of its speakers as the assistant, with training spans."""
    return chat.rotate_perspectives(read_text_table(spark, folder, "conversations"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for each text that several documents share."""
    groups = exact_dedup.group_copies(read_text_table(spark, folder, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_main_text(read_text_table(spark, folder, "pages")).select("page_id", "url", "text", "n_chars")


def vocabulary(name: str, folder: str | None = None) -> bytes:
    """A tokenizer's file, from ``folder`` or the one that TOKENIZER_DIR names; tasks get its content, not its path."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as tokens in sequences of up to 4096, with a checksum of each piece's ids."""
    pieces = packing.pack_documents(
        read_text_table(spark, folder, "documents"), vocabulary("word_bpe_49k.json").decode(), end_id=2, window=4096
    )
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def section_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, counted for each of its lines."""
    return token_counts.count_tokens_by_section(read_text_table(spark, folder, "documents"), vocabulary("byte_bpe_50k.tiktoken"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every web page written to archives, these normalised to one gzip member a record, and read back."""
    base = fresh_path(spark, "archives")
    warc.write_streams(warc.page_records(read_text_table(spark, folder, "pages")), f"{base}/streams")
    warc.normalise(spark, f"{base}/streams", f"{base}/members")
    index = warc.write_index(spark, f"{base}/members", f"{base}/index")
    page = lambda c: F.regexp_extract(c, r":(-?\d+)>$", 1)
    number = lambda c: F.when(page(c) != "", page(c)).cast("long")
    return index.select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number("refers_to").alias("refers_to"), "file", "offset", "length",
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    groups = ngram_join.similar_groups(read_text_table(spark, folder, "documents"), percent=75, width=5)
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def good_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents drawn by how much more likely they are as good text than as any text."""
    docs, labels = (read_text_table(spark, folder, name) for name in ("documents", "labels"))
    return quality.select_good(docs, labels, seed=23).select("doc_id", "log_weight", "key")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, copied or paraphrased, with the item."""
    docs, items = (read_text_table(spark, folder, name) for name in ("documents", "benchmark"))
    return decontaminate.find_leaks(docs, items).drop("row")


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 most telling phrases of two and three words in each language."""
    return phrases.mine_phrases(read_text_table(spark, folder, "documents"), support=10, best=2000)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return top_k.nearest_vectors(read_text_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, k=10, scale=1024)


def hard_negative_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth vector, where the label of every seventh one is taken to be the next label."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine_hard_negatives(read_text_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, label)
