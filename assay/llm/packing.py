"""Documents packed into fixed-length token sequences, in order and with little padding."""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from .words import by_bytes, hash_spans, word_spans

#: Cost, in tokens of padding, of a cut inside a document: after a sentence, or elsewhere.
SENTENCE_CUT, WORD_CUT = 32, 128
#: Stretches without a sentence end may be cut at every so many tokens.
WORD_CUT_EVERY = 64
#: Windows planned together; the last ones are planned again with what follows.
PLANNED_WINDOWS, REPLANNED_WINDOWS = 64, 2
#: Words whose ids are remembered.
REMEMBERED_WORDS = 2_000_000

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"

_SENTENCE_ENDS = b".!?\"')"


class WordEncoder:
    """Token ids of texts, for a tokenizer that lower-cases and never joins what white space parts,
    nor a letter or digit with punctuation behind it.

    Each distinct part is encoded once; its ids lie in one flat array, found by the part's hash.
    """

    def __init__(self, tokenizer_json: str) -> None:
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks run side by side already
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.specials = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        if suffix:
            self.ends_word[[i for t, i in self.tokenizer.get_vocab().items() if t.endswith(suffix)]] = True
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, np.uint64)  # rising
        self.ids = np.zeros(0, np.uint32)
        self.starts, self.counts, self.closes = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all words, and where in them each word starts and how many it has.

        Words of letters only are encoded as one text, in which the ids that end a word part them again;
        that takes half the time.
        """
        letters = np.fromiter(map(str.isalpha, words), bool, len(words))
        joined = " ".join(w for w, only in zip(words, letters) if only)
        ids = np.array(self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, np.uint32)
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) != np.count_nonzero(letters):  # the tokenizer does not mark word ends
            letters[:] = False
            ids, ends = ids[:0], ends[:0]
        rest = [w for w, only in zip(words, letters) if not only]
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)]
        counts = np.zeros(len(words), np.int64)
        counts[letters] = np.diff(ends, prepend=0)
        counts[~letters] = np.fromiter(map(len, encoded), np.int64, len(encoded))
        order = np.argsort(~letters, kind="stable")  # as the ids lie
        starts = np.zeros(len(words), np.int64)
        starts[order] = np.cumsum(counts[order]) - counts[order]
        return np.append(ids, np.fromiter(chain.from_iterable(encoded), np.uint32)), starts, counts

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        ids, starts, counts = self._encode_words([w.decode() for w in words])
        at = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, at, hashes)
        self.starts = np.insert(self.starts, at, len(self.ids) + starts)
        self.counts = np.insert(self.counts, at, counts)
        self.closes = np.insert(self.closes, at, [not w.strip(_SENTENCE_ENDS) for w in words])
        self.ids = np.append(self.ids, ids)

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text, its ids and the counts of ids up to the end of each sentence."""
        data, starts, stops, bounds = word_spans(texts, part=True)
        distinct, first, at = np.unique(hash_spans(data, starts, stops), return_index=True, return_inverse=True)
        new = ~np.isin(distinct, self.known, assume_unique=True)
        if len(self.known) + np.count_nonzero(new) > REMEMBERED_WORDS:
            self.forget()
            new[:] = True
        if new.any():
            self._learn(distinct[new], [data[starts[i] : stops[i]].tobytes() for i in first[new]])
        at = np.searchsorted(self.known, distinct)[at]
        counts = self.counts[at]
        ends = np.append(0, np.cumsum(counts))
        ids = self.ids[np.arange(ends[-1]) + np.repeat(self.starts[at] - ends[:-1], counts)]
        closes = self.closes[at]
        for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
            own = ids[ends[a] : ends[b]], ends[a + 1 : b + 1][closes[a:b]] - ends[a]
            yield self._with_specials(texts[i].as_py(), own)

    def _with_specials(self, text: str | None, own: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """A text that spells out a special token, in any case, is encoded as a whole."""
        if text and "<" in text and any(s in text.encode().lower() for s in self.specials):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32), own[1][:0]
        return own


@lru_cache(maxsize=2)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    return WordEncoder(tokenizer_json)


def possible_cuts(n: int, sentence_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where a document of ``n`` tokens may be cut, its end included, and what each cut costs."""
    ends = sentence_ends[(sentence_ends > 0) & (sentence_ends < n)]
    cost = np.full(len(ends) + 1, SENTENCE_CUT)
    cost[-1] = 0
    ends = np.append(ends, n)
    gaps = np.diff(ends, prepend=0)
    if (gaps > 2 * WORD_CUT_EVERY).any():
        extra = np.arange(WORD_CUT_EVERY, n, WORD_CUT_EVERY)
        extra = extra[(gaps > 2 * WORD_CUT_EVERY)[np.searchsorted(ends, extra)]]
        ends, first = np.unique(np.append(ends, extra), return_index=True)
        cost = np.append(cost, np.full(len(extra), WORD_CUT))[first]
    return ends, cost


def choose_cuts(ends: list[int], costs: list[int], window: int) -> list[int]:
    """The window ends, out of ``ends``, with the least padding and cut costs in all.

    With best(j) the least cost of packing everything up to end j,
    best(j) = min over i of best(i) + (window - (end j - end i)) + cost j,
    for all i whose end is at most ``window`` before end j.  The i to take has the least
    best(i) + end i, which a queue of rising values holds at its front.
    Neighbouring ends must be at most ``window`` apart.
    """
    before = [0] * len(ends)
    queue = deque([(0, 0, -1)])  # value, end, index
    for j, (end, cost) in enumerate(zip(ends, costs)):
        while queue[0][1] < end - window:
            queue.popleft()
        value, _, before[j] = queue[0]
        value += window + cost  # best(j) + end j
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, end, j))
    cuts, j = [], len(ends) - 1
    while j >= 0:
        cuts.append(ends[j])
        j = before[j]
    return cuts[::-1]


def _last_windows(start: int, end: int) -> list[int]:
    """Ends of windows with lengths that are powers of two, longest first; these need no padding."""
    out = []
    while start < end:
        start += 1 << ((end - start).bit_length() - 1)
        out.append(start)
    return out


class Packer:
    """Takes documents in order and gives back their pieces in sequences."""

    def __init__(self, window: int, first_sequence: int) -> None:
        self.window, self.sequence = window, first_sequence
        self.docs: deque = deque()  # doc_id, ids, tokens already placed
        self.ends: list[int] = []  # possible cuts of what waits, counted from its first token
        self.costs: list[int] = []
        self.waiting = 0

    def add(self, doc_id: int | None, ids: np.ndarray, sentence_ends: np.ndarray) -> Iterator[tuple]:
        ends, costs = possible_cuts(len(ids), sentence_ends)
        self.docs.append((doc_id, ids, 0))
        self.ends += (ends + self.waiting).tolist()
        self.costs += costs.tolist()
        self.waiting += len(ids)
        if self.waiting >= self.window * PLANNED_WINDOWS:
            yield from self._place(choose_cuts(self.ends, self.costs, self.window)[:-REPLANNED_WINDOWS])

    def finish(self) -> Iterator[tuple]:
        if self.waiting:
            cuts = choose_cuts(self.ends, self.costs, self.window)
            yield from self._place(cuts[:-1] + _last_windows(cuts[-2] if len(cuts) > 1 else 0, cuts[-1]))

    def _place(self, cuts: list[int]) -> Iterator[tuple]:
        at = 0
        for cut in cuts:
            offset = 0
            while at < cut:
                doc_id, ids, done = self.docs.popleft()
                take = min(len(ids) - done, cut - at)
                yield doc_id, done, take, len(ids), self.sequence, offset, ids[done : done + take].astype("<u4").tobytes()
                if done + take < len(ids):
                    self.docs.appendleft((doc_id, ids, done + take))
                at, offset = at + take, offset + take
            self.sequence += 1
        left = int(np.searchsorted(self.ends, at, "right"))
        self.ends, self.costs = [e - at for e in self.ends[left:]], self.costs[left:]
        self.waiting -= at


def pack_documents(docs: DataFrame, tokenizer_json: str, end_id: int, window: int = 4096) -> DataFrame:
    """Encode every document, end it with ``end_id`` and lay all of them into sequences of up to ``window`` tokens.

    Documents keep their order and follow each other without gaps.  Sequences end where that costs
    least: padding counts one a token, and cutting a document counts more, more still inside a sentence.
    The last tokens of an input partition go to shorter sequences whose lengths are powers of two.

    One row per piece, a stretch of one document in one sequence: doc_id, ``start`` and ``length`` in the
    document, ``doc_tokens`` with the end id, ``sequence_id``, ``offset`` in the sequence, and ``ids`` as
    little-endian unsigned 32-bit integers.  A null or empty text is the end id alone.  Rows that repeat are all
    packed, a null doc_id stays null, other columns are not read, and an empty table gives no rows.

    Each input partition is packed by itself, reading ahead by ``PLANNED_WINDOWS`` sequences, so a task holds
    that much and one document.  ``tokenizer_json`` is a tokenizer that drops white space.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_json)
        packer = Packer(window, TaskContext.get().partitionId() << 32)
        end = np.array([end_id], np.uint32)
        rows: list[tuple] = []

        def batch() -> pa.RecordBatch:
            columns = list(zip(*rows))
            rows.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in columns[:-1]] + [pa.array(columns[-1], pa.binary())],
                names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
            )

        for few in by_bytes(batches, 1):
            for doc_id, (ids, ends) in zip(few.column(0).to_pylist(), encoder.encode(few.column(1))):
                rows += packer.add(doc_id, np.append(ids, end), ends)
                if len(rows) > 2000:
                    yield batch()
        rows += packer.finish()
        if rows:
            yield batch()

    return docs.select("doc_id", "text").mapInArrow(pack, PIECES)
