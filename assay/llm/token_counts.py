"""Tokens of whole documents, attributed to the sections they fall in."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .words import by_bytes

#: How byte-level vocabularies of this family part a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space that is encoded apart: the pattern's look-ahead fails on runs of a million.
_LONG_BLANKS = re.compile(r"[^\S\x1c-\x1f]{100000,}")

COUNTS = "doc_id long, section int, start long, n_chars long, n_tokens long, n_shared long, doc_tokens long"


class ByteTokenizer:
    """Byte-level tokenizer from a rank file; its tokens' bytes in a row are the text's own."""

    def __init__(self, ranks: bytes) -> None:
        import tiktoken

        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={})
        self.blanks = tiktoken.Encoding("blanks", pat_str=r"\s+", mergeable_ranks=merges, special_tokens={})
        self.n_bytes = np.zeros(max(merges.values()) + 1, np.int64)
        for token, rank in merges.items():
            self.n_bytes[rank] = len(token)

    def token_ends(self, text: str) -> np.ndarray:
        """Where each token of the text ends, in UTF-8 bytes."""
        ids, at = [], 0
        for run in _LONG_BLANKS.finditer(text):
            stop = run.end() - (run.end() < len(text))  # the last blank before a word is parted from the others
            ids += [self.encoding.encode_to_numpy(text[at : run.start()], disallowed_special=()), self.blanks.encode_to_numpy(run[0][: stop - run.start()])]
            at = stop
        ids.append(self.encoding.encode_to_numpy(text[at:], disallowed_special=()))
        return np.cumsum(self.n_bytes[np.concatenate(ids)])


@lru_cache(maxsize=2)
def byte_tokenizer(ranks: bytes) -> ByteTokenizer:
    return ByteTokenizer(ranks)


def line_ends(text: bytes) -> np.ndarray:
    """Sections of a text: its lines, each with its line break; ends in bytes."""
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 0x0A) + 1
    return ends if len(ends) and ends[-1] == len(text) else np.append(ends, len(text))


def attribute(token_ends: np.ndarray, section_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of each section, and how many of these reach into another one.

    A token belongs to the section that holds most of its bytes, and to the first of equals.
    """
    starts = np.append(0, token_ends)[:-1]
    first = np.searchsorted(section_ends, starts, "right")
    last = np.searchsorted(section_ends, token_ends, "left")
    owner = first.copy()
    for t in np.flatnonzero(first != last):  # tokens over a boundary are few
        cuts = section_ends[first[t] : last[t]]
        owner[t] += int(np.argmax(np.diff(cuts, prepend=starts[t], append=token_ends[t])))
    n = len(section_ends)
    return np.bincount(owner, minlength=n), np.bincount(owner[first != last], minlength=n)


def count_tokens_by_section(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Encode each whole document once and say how many of its tokens each line has.

    One row per line: doc_id, ``section`` (from 0), ``start`` and ``n_chars`` in characters with the line
    break, ``n_tokens``, ``n_shared`` (those of its tokens that reach into another line), and ``doc_tokens`` of
    the whole document.  Every token is counted once, in the line with most of its bytes, the first of
    equals, so the lines of a document sum to ``doc_tokens``.  A null or empty text has one empty section
    with no tokens.  Repeated rows are counted each, other columns are not read, and an
    empty table gives no rows.  ``ranks`` is the content of a byte-level rank file.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_tokenizer(ranks)
        for few in by_bytes(batches, 1):
            parts = []
            for text in few.column(1).to_pylist():
                text = text or ""
                data = text.encode()
                sections, tokens = line_ends(data), tokenizer.token_ends(text)
                chars = sections
                if len(data) > len(text):
                    chars = np.append(0, np.cumsum(np.frombuffer(data, np.uint8) & 0xC0 != 0x80))[sections]
                starts = np.append(0, chars)[:-1]
                own, shared = attribute(tokens, sections)
                parts.append((np.arange(len(sections)), starts, chars - starts, own, shared, np.full(len(sections), len(tokens))))
            rows = np.repeat(np.arange(len(parts)), [len(p[0]) for p in parts])
            columns = [pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*parts)]
            yield pa.RecordBatch.from_arrays(
                [few.column(0).cast(pa.int64()).take(pa.array(rows)), columns[0].cast(pa.int32()), *columns[1:]],
                names=["doc_id", "section", "start", "n_chars", "n_tokens", "n_shared", "doc_tokens"],
            )

    return docs.select("doc_id", "text").mapInArrow(count, COUNTS)
