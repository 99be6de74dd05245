"""Exact deduplication on an index of live text digests.

The index is cut into shards by digest.  Each shard holds a cuckoo filter of
16-bit fingerprints and, beside it, the full digests that are live.  A digest
the filter does not know is new; one it seems to know is checked against the
stored digests, and is a copy if it is there.  Digests can be inserted and deleted; a
filter that overflows is rebuilt at twice the size from the stored ones, and an index
that outgrows its shards is dealt into more of them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import choose_rows, stored, with_row_id

#: Live digests that a shard is planned for; with their records they take some 50 MB in a task.
DIGESTS_PER_SHARD = 50_000

#: Stands for a null doc_id inside the index; sorts last.
NO_ID = 2**63 - 1

INDEX_SCHEMA = "shard int, digest binary, copies long, n_chars long, doc_id long, row long, known boolean, slots binary"


class CuckooFilter:
    """Set of 64-bit hashes with deletion: four 16-bit fingerprints in a bucket, two buckets for each hash."""

    WAYS, MAX_KICKS, FILL = 4, 500, 0.75

    def __init__(self, buckets: int = 1, slots: bytes | None = None) -> None:
        if slots is None:
            self.slots = np.zeros((buckets, self.WAYS), np.uint16)
        else:
            self.slots = np.frombuffer(slots, np.uint16).reshape(-1, self.WAYS).copy()

    @classmethod
    def of(cls, hashes: np.ndarray) -> CuckooFilter:
        """A filter that holds these hashes, doubled in size until they fit."""
        buckets = 1 << max(0, int(np.ceil(np.log2(max(1, len(hashes)) / (cls.WAYS * cls.FILL)))))
        while not (made := cls(buckets)).insert(hashes):
            buckets *= 2
        return made

    def _marks(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        marks = (hashes >> np.uint64(48)).astype(np.uint16)
        marks[marks == 0] = 1
        return marks, (hashes & np.uint64(len(self.slots) - 1)).astype(np.int64)

    def _other(self, bucket: np.ndarray, marks: np.ndarray) -> np.ndarray:
        step = (marks.astype(np.uint64) * np.uint64(0x5BD1E9955BD1E995)) >> np.uint64(20)
        return bucket ^ (step & np.uint64(len(self.slots) - 1)).astype(np.int64)

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        marks, first = self._marks(hashes)
        second = self._other(first, marks)
        return ((self.slots[first] == marks[:, None]) | (self.slots[second] == marks[:, None])).any(axis=1)

    def insert(self, hashes: np.ndarray) -> bool:
        """Add all hashes; False on overflow, after which the filter must be rebuilt."""
        marks, bucket = self._marks(hashes)
        random = np.random.default_rng(len(hashes))
        for _ in range(self.MAX_KICKS):
            if not len(marks):
                return True
            _, turn = np.unique(bucket, return_index=True)  # one hash a bucket at a time
            free = self.slots[bucket[turn]] == 0
            has_room = free.any(axis=1)
            settle, kick = turn[has_room], turn[~has_room]
            self.slots[bucket[settle], free[has_room].argmax(axis=1)] = marks[settle]
            way = random.integers(0, self.WAYS, len(kick))
            out = self.slots[bucket[kick], way].copy()
            self.slots[bucket[kick], way] = marks[kick]
            marks[kick], bucket[kick] = out, self._other(bucket[kick], out)
            waits = np.ones(len(marks), bool)
            waits[settle] = False
            marks, bucket = marks[waits], bucket[waits]
        return not len(marks)

    def delete(self, hashes: np.ndarray) -> None:
        """Remove one fingerprint for each hash; each must have been inserted."""
        marks, first = self._marks(hashes)
        second = self._other(first, marks)
        for mark, a, b in zip(marks.tolist(), first.tolist(), second.tolist()):
            bucket = a if (self.slots[a] == mark).any() else b
            self.slots[bucket, int((self.slots[bucket] == mark).argmax())] = 0


def _hashes(digests: pd.Series) -> np.ndarray:
    """The last eight bytes of each digest; its first ones choose the shard."""
    return np.frombuffer(b"".join(d[-8:] for d in digests), np.uint64).copy()


def _among(digests: pd.Series, others: pd.Series) -> np.ndarray:
    """Which digests are among the others.  (``isin`` compares them as fixed-length text, which ends before trailing zeros.)"""
    known = set(others)
    return np.fromiter((d in known for d in digests), bool, len(digests))


def _update_shard(key: tuple, held: pd.DataFrame, batch: pd.DataFrame) -> pd.DataFrame:
    held, batch = held.reset_index(drop=True), batch.reset_index(drop=True)  # each Arrow batch numbers its rows from 0
    live = held[held["digest"].notna()].copy()
    live["known"] = True
    packed = held["slots"].dropna()
    filter_ = CuckooFilter(slots=packed.iloc[0]) if len(packed) else CuckooFilter.of(_hashes(live["digest"]))

    gone = batch[batch["copies"] < 0]
    if len(gone):
        dropped = _among(live["digest"], gone["digest"])
        filter_.delete(_hashes(live["digest"][dropped]))
        live = live[~dropped]

    added = batch[batch["copies"] > 0].assign(known=False)
    # The first record of each digest, then the second, the next two, the next four ...: all but the first meet it in the filter.
    turn = np.ceil(np.log2(added.groupby("digest").cumcount().to_numpy() + 1)).astype(int)
    for _, new in added.groupby(turn):
        hit = filter_.contains(_hashes(new["digest"]))
        known = np.zeros(len(new), bool)
        known[hit] = _among(new["digest"][hit], live["digest"])
        fresh = new[~known]
        if known.any():
            both = pd.concat([live, new[known]])
            best = both.sort_values(["n_chars", "doc_id", "row"], ascending=[False, True, True]).drop_duplicates("digest")
            sums = both.groupby("digest", as_index=False).agg({"copies": "sum", "known": "max"})
            live = best.drop(columns=["copies", "known"]).merge(sums, on="digest")
        live = pd.concat([live, fresh]) if len(live) else fresh
        if not filter_.insert(_hashes(fresh["digest"])):
            filter_ = CuckooFilter.of(_hashes(live["digest"]))

    numbers = ["copies", "n_chars", "doc_id", "row"]
    top = pd.DataFrame({"slots": [filter_.slots.tobytes()], "digest": [None], "known": [False]} | {c: [0] for c in numbers})
    out = pd.concat([top, live.assign(slots=None)]) if len(live) else top
    return out.assign(shard=key[0])[["shard", "digest", *numbers, "known", "slots"]]


def _shard_of(digest: Column, shards: int) -> Column:
    return (F.conv(F.hex(F.substring(digest, 1, 7)), 16, 10).cast("long") % shards).cast("int")


def update_index(index: DataFrame | None, changes: DataFrame, shards: int) -> DataFrame:
    """Insert and delete digests, and return the next state of the index.

    ``changes`` has rows (digest, copies, n_chars, doc_id, row), several for a digest where it comes from
    several places; ``copies`` below 0 deletes the digest.  In the returned table, rows with
    a digest are live ones: ``copies`` so far, the record that stays for it
    (most characters, then smallest doc_id, then row), and ``known``, false for
    those this call brought in.  The other row of a shard holds its filter.
    ``index`` is an earlier state with the same number of shards, or None; ``resize_index`` gives it more.  No number may be null.
    """
    if index is None:
        index = changes.sparkSession.createDataFrame([], INDEX_SCHEMA)
    batch = changes.select(_shard_of(F.col("digest"), shards).alias("shard"), "digest", "copies", "n_chars", "doc_id", "row")
    return index.groupBy("shard").cogroup(batch.groupBy("shard")).applyInPandas(_update_shard, INDEX_SCHEMA)


def resize_index(index: DataFrame, shards: int) -> DataFrame:
    """The live digests of an index, dealt into another number of shards; the next update builds their filters."""
    return index.where(F.col("digest").isNotNull()).withColumn("shard", _shard_of(F.col("digest"), shards))


def text_digests(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, digest of the text without ASCII white space, and code points of the text as it is."""
    text = F.coalesce(F.col("text"), F.lit(""))
    bare = F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")
    return with_row_id(docs.select("doc_id", "text"), "row").select(
        "row", "doc_id", F.unhex(F.sha2(bare, 256)).alias("digest"), F.length(text).cast("long").alias("n_chars")
    )


def group_copies(docs: DataFrame) -> DataFrame:
    """Say for every row which row stays of those with the same text.

    Texts are equal when they are the same without ASCII white space; a null text
    is an empty one, and empty texts are equal to each other.  The row with the
    most code points stays, then the smallest doc_id (null last), then the
    first of rows that repeat it.  ``docs`` is a stored table; columns other than
    doc_id and text are not read.  Returns row, doc_id, digest, keep_id, keep_row, group_size and kept.

    Copies are counted within each input partition first, so a text that fills a third of the table reaches
    its shard as one record from each.  The index finds those of other partitions.
    """
    records = stored(text_digests(docs), "digests")
    rank = F.struct((-F.col("n_chars")).alias("less"), F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "row")
    changes = records.groupBy("digest", F.shiftright("row", 33).alias("partition")).agg(F.count(F.lit(1)).alias("copies"), F.min(rank).alias("best")).select(
        "digest", "copies", (-F.col("best.less")).alias("n_chars"), F.col("best.doc_id").alias("doc_id"), F.col("best.row").alias("row")
    )
    shards = records.count() // DIGESTS_PER_SHARD + 1
    index = stored(update_index(None, changes, shards), "digest-index")
    live = index.where(F.col("digest").isNotNull()).select(
        "digest", F.col("copies").alias("group_size"), F.nullif("doc_id", F.lit(NO_ID)).alias("keep_id"), F.col("row").alias("keep_row")
    )
    return records.join(live, "digest").withColumn("kept", F.col("row") == F.col("keep_row"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns; nulls, ties and repeated rows as in ``group_copies``."""
    return choose_rows(docs, group_copies(docs).where(~F.col("kept")), "left_anti")
