"""Benchmark passages in documents, copied or paraphrased, found by latent semantic retrieval.

1. A randomised singular value decomposition of the corpus's passages, weighted by TF-IDF over the benchmark's telling
   words, gives a latent space.  One pass over all documents applies the passages' Gram matrix to random vectors, and
   the decomposition follows from the result alone.
2. Windows of all documents whose latent vectors lie close to an item's are candidates.
3. A candidate is a leak when its words have enough of the item's words in the same order: nearly all of them, or
   half of them and the answer.  This is checked where the candidate is found, so no text is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import choose_rows, with_row_id
from .words import PUNCTUATION, by_bytes, hash_spans, word_spans

#: Benchmark items searched for in one pass; what tasks are sent grows with them and not with the corpus.
ITEMS_A_PASS = 2_000
#: Words that more items than this share (or more than COMMON_ITEMS) have in common tell nothing,
#: but each item keeps its LEAST_WORDS rarest.
COMMON_SHARE, COMMON_ITEMS, LEAST_WORDS = 0.05, 3, 5
#: Size of the latent space and words of a passage.
DIMENSIONS, PASSAGE_WORDS = 48, 64
#: A candidate's least cosine with an item, and the least share of the item's vector, and of its telling words, that
#: it must cover.
COSINE, COVERAGE = 0.35, 0.3
#: Windows have the length of an item, rounded up to a power of this and to a multiple of four.
WIDTHS = 1.25
#: Windows compared with the items together, few enough for a processor's cache.
WINDOWS = 4_000
#: Shares of an item's words, in order, that make a leak: alone, or with this share of the answer's.
COPIED, PARAPHRASED, ANSWERED = 0.8, 0.5, 0.8

LEAKS = "row long, doc_id long, item_id long, cosine double, in_order double, answer_in_order double, first_word int, last_word int"


def plain_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the texts' words without punctuation, and each text's bounds in them."""
    data, starts, stops, bounds = word_spans(texts, around=True)
    words = ~PUNCTUATION[data[starts]]
    return hash_spans(data, starts, stops)[words], np.append(0, np.cumsum(words))[bounds]


@dataclass
class Items:
    """Benchmark items of one pass: their words, their telling words as terms, and the words of their answers."""

    ids: list[int | None]
    words: list[np.ndarray]
    answers: list[np.ndarray]
    vocabulary: np.ndarray
    terms: list[np.ndarray]

    @classmethod
    def of(cls, rows: list[tuple[int | None, str]]) -> Items:
        split = lambda texts: (lambda h, b: np.split(h, b[1:-1]))(*plain_words(pa.array(texts, pa.string())))
        words = split([text for _, text in rows])
        # An item ends with its answer: the last sentence, and five words at least.
        answers = [w[-max(5, len(a)) :] for w, a in zip(words, split([re.split(r"[.!?\n]\s*(?=\S)", t.strip())[-1] for _, t in rows]))]
        every, n_items = np.unique(np.concatenate([np.unique(w) for w in words]), return_counts=True)
        telling = n_items <= max(COMMON_ITEMS, COMMON_SHARE * len(rows))
        for w in words:
            own = np.searchsorted(every, np.unique(w))
            telling[own[np.argsort(n_items[own], kind="stable")[:LEAST_WORDS]]] = True
        vocabulary = every[telling]
        return cls([i for i, _ in rows], words, answers, vocabulary, [_terms(vocabulary, w)[1] for w in words])


def _terms(vocabulary: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the words are in the vocabulary, and their places there."""
    low = np.uint64(0xFFFF)
    endings = np.zeros(1 << 16, bool)  # most other words are told by the last bits of their hash
    endings[vocabulary & low] = True
    maybe = np.flatnonzero(endings[words & low])
    at = np.searchsorted(vocabulary, words[maybe])
    at[at == len(vocabulary)] = 0
    found = vocabulary[at] == words[maybe]
    return maybe[found], at[found]


@dataclass
class Telling:
    """Telling words of some documents on one line, with ``gap`` empty places at least behind each document."""

    words: np.ndarray  # all plain words of the documents in a row
    bounds: np.ndarray  # each document's bounds in them
    begins: np.ndarray  # where on the line each document begins: multiples of the passage size
    places: np.ndarray
    terms: np.ndarray
    n_passages: int

    @classmethod
    def of(cls, texts: pa.Array, vocabulary: np.ndarray, gap: int) -> Telling:
        words, bounds = plain_words(texts)
        found, terms = _terms(vocabulary, words)
        lengths = np.diff(bounds)
        room = -(-(lengths + gap) // PASSAGE_WORDS) * PASSAGE_WORDS
        begins = np.cumsum(room) - room
        places = found + np.repeat(begins - bounds[:-1], np.diff(np.searchsorted(found, bounds)))
        return cls(words, bounds, begins, places, terms, int((-(-lengths // PASSAGE_WORDS)).sum()))


def latent_space(docs: DataFrame, vocabulary: np.ndarray, seed: int = 0) -> np.ndarray:
    """A vector for each term, such that sums of them are TF-IDF passages in the latent space.

    With T the term counts of the passages of ``docs`` and R random, one pass gives Y = T'T R.  Then T'T is close to
    Y (R'Y)^-1 Y', whose factor, weighted by IDF, has the wanted singular vectors.
    """
    n_terms = len(vocabulary)
    random = np.random.default_rng(seed).standard_normal((n_terms, DIMENSIONS))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, n_passages = np.zeros((n_terms + 1, DIMENSIONS)), np.zeros(n_terms + 1, np.int64)  # last: all passages
        for texts in by_bytes(batches, 0):
            some = Telling.of(texts.column(0), vocabulary, 0)
            n_passages[n_terms] += some.n_passages
            terms = some.terms
            if not len(terms):
                continue
            starts = np.flatnonzero(np.diff(some.places // PASSAGE_WORDS, prepend=-1))
            images = np.add.reduceat(random[terms], starts)
            order = np.argsort(terms, kind="stable")
            terms, passage = terms[order], np.repeat(np.arange(len(starts)), np.diff(starts, append=len(terms)))[order]
            new_term = np.diff(terms, prepend=-1) > 0
            first = np.flatnonzero(new_term)
            sums[terms[first]] += np.add.reduceat(images[passage], first)
            n_passages += np.bincount(terms[new_term | (np.diff(passage, prepend=-1) > 0)], minlength=n_terms + 1)
        used = np.flatnonzero(n_passages)
        vectors = pa.FixedSizeListArray.from_arrays(pa.array(sums[used].ravel()), DIMENSIONS).cast(pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(n_passages[used]), vectors], names=["term", "n", "image"])

    images = docs.select("text").mapInArrow(apply, "term long, n long, image array<double>")
    sums = images.groupBy("term").agg(F.sum("n").alias("n"), *[F.sum(F.col("image")[i]).alias(f"d{i}") for i in range(DIMENSIONS)])
    rows = sums.toPandas()  # a row for each term of the benchmark at most
    image, n = np.zeros((n_terms + 1, DIMENSIONS)), np.zeros(n_terms + 1)
    image[rows["term"]], n[rows["term"]] = rows[[f"d{i}" for i in range(DIMENSIONS)]].to_numpy(), rows["n"]
    image, weight = image[:-1], np.log((n[-1] + 1) / (n[:-1] + 1))[:, None] + 1e-3

    shift = 1e-6 * np.linalg.norm(image) + 1e-9  # keeps the small system regular
    image += shift * random
    inner = random.T @ image
    values, vectors = np.linalg.eigh((inner + inner.T) / 2)
    values = np.maximum(values, 1e-9 * values.max())
    directions, _, _ = np.linalg.svd(weight * (image @ (vectors / np.sqrt(values))), full_matrices=False)
    return weight * directions


def _running_sums(table: np.ndarray, picks: np.ndarray) -> np.ndarray:
    """Sums of the picked columns before each pick, and of all: the sum of picks a to b is the difference at b and a."""
    out = np.zeros((len(table), len(picks) + 1))
    np.cumsum(np.take(table, picks, axis=1), axis=1, out=out[:, 1:])
    return out


def _shared_terms(terms: np.ndarray, steps: np.ndarray, begins: np.ndarray, owners: np.ndarray, n_items: int) -> np.ndarray:
    """How many terms each window of four steps shares with each item; term t belongs to owners[begins[t] : begins[t + 1]]."""
    inside = terms[steps[0] : steps[-1]]
    n = begins[inside + 1] - begins[inside]
    ends = np.cumsum(n)
    item = owners[np.arange(ends[-1]) + np.repeat(begins[inside] - ends + n, n)]
    step = np.repeat(np.repeat(np.arange(len(steps) - 1), np.diff(steps)), n)
    counts = np.bincount(step * n_items + item, minlength=(len(steps) - 1) * n_items).reshape(-1, n_items).astype(np.int32)
    pairs = counts[:-1] + counts[1:]
    return pairs[:-2] + pairs[2:]


class Retriever:
    """Finds stretches of documents near an item in the latent space."""

    def __init__(self, items: Items, space: np.ndarray) -> None:
        self.columns = np.ascontiguousarray(space.T)
        vectors = np.stack([space[t].sum(axis=0) for t in items.terms])
        self.norms = np.linalg.norm(vectors, axis=1)
        self.vectors = (vectors / self.norms[:, None]).astype(np.float32)
        self.norms = self.norms.astype(np.float32)
        lengths, self.n_terms = (np.array([len(x) for x in of]) for of in (items.words, items.terms))
        self.widths = 4 * np.ceil(WIDTHS ** np.ceil(np.log(lengths) / np.log(WIDTHS)) / 4).astype(int)
        self.groups = []  # by width: its items, and for each term where its owners among them begin, and these
        for width in np.unique(self.widths).tolist():
            mine = np.flatnonzero(self.widths == width)
            own = [np.unique(items.terms[i]) for i in mine]
            terms, owners = np.concatenate(own), np.repeat(np.arange(len(mine)), [len(x) for x in own])
            order = np.argsort(terms, kind="stable")
            self.groups.append((width, mine, np.searchsorted(terms[order], np.arange(len(space) + 1)), owners[order]))

    def windows(self, some: Telling) -> Iterator[tuple]:
        """(document, item, first place, width, cosine) of each window near an item."""
        places, terms = some.places, some.terms
        if not len(terms):
            return
        sums_to = np.ascontiguousarray(_running_sums(self.columns, terms).T)
        for width, mine, begins, owners in self.groups:
            grid = np.arange(-width + 1, places[-1] + 1 + width, width // 4)
            at = np.searchsorted(places, grid)
            fewest, least = self.n_terms[mine].min(), np.ceil(COVERAGE * self.n_terms[mine]).astype(np.int32)
            full = at[4:] - at[:-4] >= max(min(2, fewest), COVERAGE * fewest)  # a window is four steps wide
            vectors, norms = self.vectors[mine].T, self.norms[mine]
            for start in range(0, len(full), WINDOWS):
                part = full[start : start + WINDOWS]
                if not part.any():
                    continue
                steps = at[start : start + len(part) + 4]
                sums = sums_to[steps]
                sums = (sums[4:] - sums[:-4]).astype(np.float32)
                dots, lengths = sums @ vectors, np.linalg.norm(sums, axis=1)
                near = (dots >= COSINE * lengths[:, None]) & (dots >= COVERAGE * norms) & part[:, None]
                near &= _shared_terms(terms, steps, begins, owners, len(mine)) >= least
                w, i = np.divmod(np.flatnonzero(near), len(mine))
                if not len(w):
                    continue
                doc = np.searchsorted(some.begins, places[steps[w]], "right") - 1
                cosine = dots[w, i] / lengths[w]
                yield from zip(doc.tolist(), mine[i].tolist(), grid[start + w].tolist(), [width] * len(w), cosine.tolist())

    def stretches(self, some: Telling) -> list[list]:
        """[document, item, first place, end, best cosine], where windows that touch are one."""
        joined: list[list] = []
        for doc, item, first, width, cosine in sorted(self.windows(some)):
            if joined and joined[-1][:2] == [doc, item] and first <= joined[-1][3]:
                joined[-1][3:] = first + width, max(joined[-1][4], cosine)
            else:
                joined.append([doc, item, first, first + width, cosine])
        return joined


def in_order(words: np.ndarray, text: np.ndarray) -> float:
    """Share of ``words`` in their longest common subsequence with ``text``, a word of it at a time on a row of bits."""
    marks: dict[int, int] = {}
    for i, w in enumerate(words.tolist()):
        marks[w] = marks.get(w, 0) | 1 << i
    every = row = (1 << len(words)) - 1
    for w in text.tolist():
        if hit := row & marks.get(w, 0):
            row = (row + hit | row - hit) & every
    return 1 - row.bit_count() / len(words)


def search(docs: DataFrame, items: Items, space: np.ndarray) -> DataFrame:
    """Leaks of these items in the documents: candidates by latent vectors, kept if their words are in order."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        retriever = Retriever(items, space)
        for some in by_bytes(batches, 2):
            text = Telling.of(some.column(2), items.vocabulary, int(retriever.widths.max()))
            leaks: dict[tuple, tuple] = {}
            for doc, item, first, end, cosine in retriever.stretches(text):
                words = text.words[text.bounds[doc] : text.bounds[doc + 1]]
                half = len(items.words[item]) // 2
                first, last = max(0, first - int(text.begins[doc]) - half), min(len(words), end - int(text.begins[doc]) + half)
                share = in_order(items.words[item], words[first:last])
                answer = in_order(items.answers[item], words[first:last])
                if share >= COPIED or share >= PARAPHRASED and answer >= ANSWERED:
                    row, doc_id = some.column(0)[doc].as_py(), some.column(1)[doc].as_py()
                    leak = (row, doc_id, items.ids[item], cosine, share, answer, first, last)
                    leaks[doc, item] = max(leaks.get((doc, item), leak), leak, key=lambda x: x[4])
            columns = list(zip(*leaks.values())) or [()] * 8
            types = [pa.int64()] * 3 + [pa.float64()] * 3 + [pa.int32()] * 2
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=[c.split()[0] for c in LEAKS.split(", ")])

    rows = with_row_id(docs.select(F.col("doc_id").cast("long"), "text"), "row").select("row", "doc_id", "text")
    return rows.mapInArrow(find, LEAKS)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document row and benchmark item whose text it holds, copied or paraphrased.

    ``docs`` is a stored table with (doc_id, text), ``benchmark`` has (item_id, text).  Shares say how much of the item, and of
    its last sentence, the words from ``first_word`` to ``last_word`` hold in order.  Items and texts that are
    null or have no words match nothing, and an item of one word matches every text with that word; repeated rows and items are each reported; empty tables give no rows.  Whole texts are
    searched.  A benchmark of more than ``ITEMS_A_PASS`` items is searched for in several passes.
    """
    items = benchmark.where(F.col("text").rlike(r"[^\s\p{Punct}]")).select(F.col("item_id").cast("long"), "text")
    results = []
    for rows in batched(items.toLocalIterator(), ITEMS_A_PASS):
        block = Items.of([tuple(r) for r in rows])
        results.append(search(docs, block, latent_space(docs, block.vocabulary)))
    return reduce(DataFrame.union, results) if results else docs.sparkSession.createDataFrame([], LEAKS)


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns; nulls and repeated rows as in ``find_leaks``."""
    return choose_rows(docs, find_leaks(docs, benchmark), "left_anti")
