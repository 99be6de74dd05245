"""Hashed words and word shingles of whole texts, a batch of texts at a time.

A word is a run of bytes other than the six ASCII white-space characters, with
A-Z lower-cased.  Its hash is a polynomial over its bytes modulo 2**64, taken
from running sums over the whole batch, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed together; bounds the memory of one step whatever a text's length.
WINDOW_BYTES = 1 << 20
#: Text and documents that are handled together, unless a caller says otherwise.
TEXT_BYTES, DOCUMENTS = 2 << 20, 500

_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xFF51AFD7ED558CCD)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
ALNUM = np.array([chr(b).isalnum() and b < 128 for b in range(256)])
PUNCTUATION = np.array([0x21 <= b < 0x7F and not chr(b).isalnum() for b in range(256)])


def _letter_codes() -> np.ndarray:
    codes = np.random.default_rng(20_011).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    return codes


_CODES = _letter_codes()


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the base and of its inverse, grown when a single word needs more."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up, self.down = _powers(_BASE, n), _powers(pow(_BASE, -1, 2**64), n)
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a 64-bit value over all its bits."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(29))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and each text's bounds in them; null is empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]] if len(bounds) else data[:0], bounds - bounds[0] if len(bounds) else np.zeros(1, np.int64)


def word_spans(texts: pa.Array, part: bool = False, around: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts' bytes, where each word starts and stops in them, and each text's bounds in the words.

    ``part`` also parts words before ASCII punctuation that follows an ASCII letter or digit,
    ``around`` from all ASCII punctuation before, inside and behind them.
    """
    data, bounds = text_bytes(texts)
    n = len(data)
    word = ~_SPACE[data]
    begins, ends = word.copy(), word.copy()
    begins[1:] &= ~word[:-1]
    ends[:-1] &= ~word[1:]
    cuts = bounds[(bounds > 0) & (bounds < n)]
    if part:
        cuts = np.append(cuts, np.flatnonzero(ALNUM[data[:-1]] & PUNCTUATION[data[1:]]) + 1)
    if around:
        marks = PUNCTUATION[data]
        cuts = np.append(cuts, np.flatnonzero(marks[:-1] != marks[1:]) + 1)
    begins[cuts] = word[cuts]
    ends[cuts - 1] = word[cuts - 1]
    starts = np.flatnonzero(begins)
    return data, starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, bounds).astype(np.int64)


def by_bytes(batches: Iterator[pa.RecordBatch], column: str | int, limit: int = TEXT_BYTES, rows: int = DOCUMENTS) -> Iterator[pa.RecordBatch]:
    """The batches cut into slices of at most ``limit`` bytes of text and ``rows`` rows; a longer text is one of its own."""
    for batch in batches:
        texts = batch.column(column)
        ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < batch.num_rows:
            upto = int(np.searchsorted(ends, (ends[at - 1] if at else 0) + limit, "right"))
            upto = min(max(upto, at + 1), at + rows)
            yield batch.slice(at, upto - at)
            at = upto


def hash_spans(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A hash of the bytes from each start to its stop; spans are in order and apart."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        origin = starts[at]
        upto = max(at + 1, int(np.searchsorted(stops, origin + WINDOW_BYTES, "right")))
        length = int(stops[upto - 1] - origin)
        up, down = _POWERS.get(max(length, WINDOW_BYTES))
        sums = np.zeros(length + 1, np.uint64)
        np.cumsum(_CODES[data[origin : origin + length]] * up[:length], out=sums[1:])
        a, b = starts[at:upto] - origin, stops[at:upto] - origin
        out[at:upto] = mix((sums[b] - sums[a]) * down[a])
        at = upto
    return out


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in order, and each text's bounds in them."""
    data, starts, stops, bounds = word_spans(texts)
    return hash_spans(data, starts, stops), bounds


def shingle_sets(texts: pa.Array, width: int = 5) -> Iterator[np.ndarray]:
    """Each text's sorted distinct word shingles, hashed.

    A text with fewer than ``width`` words has one shingle, its whole word
    sequence; a text without words has none.
    """
    words, bounds = word_hashes(texts)
    whole = max(0, len(words) - width + 1)
    runs = np.full(whole, width, np.uint64)
    for i in range(width):
        runs = mix(runs * np.uint64(_BASE) + words[i : whole + i])
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= width:
            yield np.unique(runs[a : b - width + 1])
        elif b > a:
            h = np.array([b - a], np.uint64)
            for w in words[a:b]:
                h = mix(h * np.uint64(_BASE) + w)
            yield h
        else:
            yield words[:0]
