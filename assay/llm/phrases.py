"""Collocations: phrases whose words occur together far more often than chance, mined by partitioned counting.

1. The documents are dealt into a few shards.  A phrase that reaches the support over all documents reaches its
   share of it in one shard at least, so the phrases that do so in some shard are the only candidates.
2. A second pass over the documents counts every candidate over all shards.

Both passes count inside each task first.  The first one knows phrases by hashes alone, dealt over tasks by their
leading bits, and yields a bit for each hash that is frequent somewhere.  The second one counts the text of phrases
whose bit is set, so two phrases with one hash stay apart, and the support decides on exact counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .tables import stored
from .words import by_bytes, hash_spans, mix, text_bytes

#: Shards that are mined by themselves.  Local support falls as they grow in number, and at 1 it rules nothing out.
SHARDS = 3
#: Words of the longest phrase.
LONGEST = 3
#: Bits of the table of candidates, as a power of two.  Phrases that share a bit with a candidate are counted for nothing.
FILTER_BITS = 27
#: Bytes of text whose phrases are counted together in a task.
STEP = 4 << 20
#: Phrases whose text is handed on together.
ROWS = 100_000

_KINDS = np.zeros(256, np.uint8)
_KINDS[[0x20, 0x09]] = 1  # between words
_KINDS[[ord(c) for c in ".,;:!?\n\v\f\r"]] = 2  # between pieces


class Phrases:
    """All phrases of some texts: for each length, the hash and the first word of each, and counts of equal ones."""

    def __init__(self, texts: pa.Array, languages: pa.Array) -> None:
        self.data, bounds = text_bytes(texts)
        kinds = _KINDS[self.data]
        word = kinds == 0
        begins, ends = word.copy(), word.copy()
        begins[1:] &= ~word[:-1]
        ends[:-1] &= ~word[1:]
        inner = bounds[(bounds > 0) & (bounds < len(word))]
        begins[inner], ends[inner - 1] = word[inner], word[inner - 1]
        self.starts, self.stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.piece = np.cumsum(kinds == 2, dtype=np.int32)[self.starts]
        self.words_to = np.searchsorted(self.starts, bounds)
        self.document = np.repeat(np.arange(len(texts)), np.diff(self.words_to))
        self.languages = languages.dictionary_encode()
        self.hashes = hash_spans(self.data, self.starts, self.stops)

    def distinct(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(hash, first word, count) of every distinct phrase of this many words in each language."""
        n = max(0, len(self.starts) - length + 1)
        code = hash_names(self.languages.dictionary)[self.languages.indices.to_numpy()] if len(self.languages) else np.zeros(0, np.uint64)
        h = code[self.document[:n]] + np.uint64(length)
        for i in range(length):
            h = mix(h * np.uint64(0x9E3779B97F4A7C15) + self.hashes[i : n + i])
        last = slice(length - 1, n + length - 1)
        whole = np.flatnonzero((self.piece[:n] == self.piece[last]) & (self.document[:n] == self.document[last]))
        found, first, counts = np.unique(h[whole], return_index=True, return_counts=True)
        return found, whole[first], counts

    def text(self, first: np.ndarray, length: int) -> pa.Array:
        """The phrases that begin with these words, lower-cased and with one blank between words."""
        words = []
        for at in (first + i for i in range(length)):
            sizes = self.stops[at] - self.starts[at]
            offsets = np.append(0, np.cumsum(sizes))
            letters = self.data[np.arange(offsets[-1]) + np.repeat(self.starts[at] - offsets[:-1], sizes)]
            letters = letters + ((letters >= 65) & (letters <= 90)) * np.uint8(32)
            words.append(pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(letters)))
        return pc.binary_join_element_wise(*words, pa.scalar(" ", pa.large_string())) if length > 1 else words[0]

    def language(self, first: np.ndarray) -> pa.Array:
        return self.languages.dictionary.take(self.languages.indices.take(pa.array(self.document[first])))


def hash_names(names: pa.Array) -> np.ndarray:
    """A number for each name, the same in every task."""
    data, bounds = text_bytes(names)
    return np.array([int.from_bytes(data[a:b].tobytes(), "little") * 0x9E3779B97F4A7C15 % (2**61 - 1) for a, b in zip(bounds[:-1], bounds[1:])], np.uint64)


def _phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[Phrases]:
    for some in by_bytes(batches, "text", STEP, 100_000):
        yield Phrases(some.column("text"), some.column("lang"))


def frequent_somewhere(docs: DataFrame, support: int, shards: int = SHARDS) -> np.ndarray:
    """A bit for each hash: whether a phrase with it reaches its share of ``support`` in one of the shards."""
    spark = docs.sparkSession
    buckets = 1 << (int(spark.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length()
    shift, local = np.uint64(64 - (buckets - 1).bit_length()), -(-support // shards)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() % shards
        for phrases in _phrases(batches):
            for length in range(1, LONGEST + 1):
                found, _, counts = phrases.distinct(length)
                cuts = np.searchsorted(found >> shift, np.arange(buckets + 1)) if buckets > 1 else np.array([0, len(found)])
                parts = [slice(a, b) for a, b in zip(cuts[:-1], cuts[1:])]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(buckets, shard, np.int32)), pa.array(np.arange(buckets, dtype=np.int32)),
                        pa.array([found[p].tobytes() for p in parts], pa.binary()),
                        pa.array([np.minimum(counts[p], local).astype(np.uint8 if local < 256 else np.int64).tobytes() for p in parts], pa.binary()),
                    ],
                    names=["shard", "bucket", "hashes", "counts"],
                )

    width = (1 << FILTER_BITS) // buckets

    def mine(part: pa.Table) -> pa.Table:
        hashes = np.concatenate([np.frombuffer(h.as_buffer(), np.uint64) for h in part["hashes"]])
        counts = np.concatenate([np.frombuffer(c.as_buffer(), np.uint8 if local < 256 else np.int64) for c in part["counts"]])
        order = np.argsort(hashes)
        hashes, sums = hashes[order], np.append(0, np.cumsum(counts[order], dtype=np.int64))
        first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])) if len(hashes) else np.zeros(0, np.int64)
        frequent = hashes[first[np.diff(sums[np.append(first, len(hashes))]) >= local]]
        bits = np.zeros(width, bool)
        bits[(frequent >> np.uint64(64 - FILTER_BITS)).astype(np.int64) % width] = True
        return pa.table({"bucket": part["bucket"][:1], "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})

    counted = docs.mapInArrow(count, "shard int, bucket int, hashes binary, counts binary")
    mined = counted.groupBy("shard", "bucket").applyInArrow(mine, "bucket int, bits binary")
    bits = np.zeros((buckets, width // 8), np.uint8)
    for bucket, part in mined.toLocalIterator():  # FILTER_BITS for each shard, whatever the corpus
        bits[bucket] |= np.frombuffer(part, np.uint8)
    return bits.ravel()


def count_candidates(docs: DataFrame, candidates: np.ndarray) -> DataFrame:
    """(lang, n_words, phrase, f) of every phrase whose bit is set, and the words of each language as the phrase of no words."""

    def batch(lang: pa.Array, length: int, text: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
        columns = [lang.cast(pa.string()), pa.array(np.full(len(counts), length, np.int32)), text.cast(pa.string()), pa.array(counts)]
        return pa.RecordBatch.from_arrays(columns, names=["lang", "n_words", "phrase", "f"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for phrases in _phrases(batches):
            names = phrases.languages.dictionary
            words = np.bincount(phrases.languages.indices.to_numpy(), np.diff(phrases.words_to), len(names)).astype(np.int64)
            yield batch(names, 0, pa.array([""] * len(names), pa.string()), words)
            for length in range(1, LONGEST + 1):
                found, first, counts = phrases.distinct(length)
                at = found >> np.uint64(64 - FILTER_BITS)
                set_ = (candidates[at >> np.uint64(3)] >> (np.uint8(7) - (at & np.uint64(7)).astype(np.uint8))) & 1 == 1
                first, counts = first[set_], counts[set_]
                for few in (slice(i, i + ROWS) for i in range(0, len(first), ROWS)):
                    yield batch(phrases.language(first[few]), length, phrases.text(first[few], length), counts[few])

    counted = docs.mapInArrow(count, "lang string, n_words int, phrase string, f long")
    return counted.groupBy("lang", "n_words", "phrase").agg(F.sum("f").alias("f"))


def _with_scores(counts: DataFrame) -> DataFrame:
    """Phrases of two words and more with the cut that gives the lowest score: its two parts' counts and the score."""
    cut = lambda k: F.struct(
        F.lit(k).alias("k"), F.substring_index("phrase", " ", k).alias("left"), F.expr(f"substring_index(phrase, ' ', {k} - n_words)").alias("right")
    )
    cuts = F.explode(F.filter(F.array(*map(cut, range(1, LONGEST))), lambda c: c["k"] < F.col("n_words")))
    parts = counts.where("n_words > 1").select("lang", "n_words", "phrase", F.col("f").alias("a"), cuts.alias("cut")).select("lang", "n_words", "phrase", "a", "cut.*")
    known = lambda side: counts.where(f"n_words between 1 and {LONGEST - 1}").select("lang", F.col("phrase").alias(side), F.col("f").alias(side[0]))
    parts = parts.join(known("left"), ["lang", "left"]).join(known("right"), ["lang", "right"])
    score = F.expr("cast(1000000 * cast(a as decimal(15,0)) * cast(a as decimal(15,0)) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0))) as long)")
    best = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("best")
    return parts.groupBy("lang", "n_words", "phrase", "a").agg(best).select("lang", "n_words", "phrase", "a", "best.l", "best.r", "best.score")


def _without_parts(scored: DataFrame, counts: DataFrame, percent: int) -> DataFrame:
    """Drop phrases that stand inside a longer candidate at ``percent`` hundredths of their occurrences or more."""
    inner = [
        F.array_join(F.slice(F.split("phrase", " "), at, n), " ")
        for n in range(2, LONGEST)
        for at in range(1, LONGEST - n + 2)
    ]
    longer = counts.where("n_words > 2").select("lang", "n_words", F.explode(F.array(*inner)).alias("phrase"), "f")
    longer = longer.where(F.size(F.split("phrase", " ")) < F.col("n_words")).groupBy("lang", "phrase").agg(F.max("f").alias("within"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(f"within is null or 100 * within < {percent} * a")
    return kept.drop("within")


def mine_phrases(docs: DataFrame, support: int = 10, best: int = 2000, percent: int = 50) -> DataFrame:
    """The phrases of two and three words that say most about their language, ``best`` for each.

    A-Z count as a-z.  Words are parted by blanks and tabs, and no phrase crosses one of ``.,;:!?`` or a line break.  ``f``
    counts a phrase's occurrences in all texts of a language, overlapping ones too.  A phrase with at least ``support``
    of them is a candidate.  It may be cut in two; of all cuts, the lowest floor(1,000,000 * a * a / (l * r)) is its score,
    where a, l and r are the counts of the phrase and its parts.  A candidate goes if a longer one around it has
    ``percent`` hundredths of its occurrences.

    Returns lang, ``rank`` from 1 (by score, then a, then the phrase's bytes), phrase, a, l, r, ``n`` (words of the
    language) and score.  A null lang counts as ``und``, a null text as empty; repeated rows all count; an empty table
    gives no rows.  Columns other than text and lang are not read.
    """
    texts = docs.select(F.col("text").cast("string").alias("text"), F.coalesce("lang", F.lit("und")).alias("lang"))
    counts = stored(count_candidates(texts, frequent_somewhere(texts, support)).where(f"f >= {support} or n_words = 0"), "phrase-counts")
    kept = stored(_without_parts(_with_scores(counts), counts, percent), "phrases")

    order = [F.desc("score"), F.desc("a"), "phrase"]
    shares = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = F.pmod(F.xxhash64("phrase"), F.lit(shares))
    ranked = lambda df, *by: df.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order))).where(F.col("rank") <= best)
    top = ranked(ranked(kept.withColumn("share", share), "lang", "share"), "lang")  # a language's best are among those of its shares
    words = counts.where("n_words = 0").select("lang", F.col("f").alias("n"))
    return top.join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
