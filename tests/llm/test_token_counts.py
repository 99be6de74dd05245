"""Token attribution against a tokenizer's own offsets and a brute-force rule."""

import os
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from assay.llm.token_counts import ByteTokenizer, attribute, count_tokens_by_section

SCHEMA = "doc_id long, text string, section string, start string"


@pytest.fixture(scope="module")
def folder():
    return Path(os.environ["TOKENIZER_DIR"])


def test_counts_against_another_librarys_offsets(spark, folder):
    from tokenizers import Tokenizer

    other = Tokenizer.from_file(str(folder / "byte_bpe_50k.json"))
    texts = ["Title\n\n\n  Body text, über alles.\nLast", "no break", "\n\n\n\n", None, "", "日本\n語 🎉\n", "a\n" * 5000, "<|endoftext|>", "y" * 20_000]
    rows = [(i, t, "own", "own") for i, t in enumerate(texts)] + [(1, texts[1], None, None), (None, "x", None, None)]
    got = count_tokens_by_section(spark.createDataFrame(rows, SCHEMA), (folder / "byte_bpe_50k.tiktoken").read_bytes()).collect()
    assert len([r for r in got if r.doc_id == 1]) == 2 and len([r for r in got if r.doc_id is None]) == 1
    for i, text in enumerate(texts):
        text = text or ""
        mine = {r.section: r for r in got if r.doc_id == i}
        lines = text.splitlines(keepends=True) or [""]
        assert [text[r.start : r.start + r.n_chars] for _, r in sorted(mine.items())] == lines
        assert len({r.doc_tokens for r in mine.values()}) == 1 and sum(r.n_tokens for r in mine.values()) == mine[0].doc_tokens
        if i in (0, 1, 2, 6):  # ASCII or Latin, where that library's offsets are exact
            want = Counter()
            owner = [k for k, line in enumerate(lines) for _ in line]
            for a, b in other.encode(text).offsets:
                want[Counter(owner[a:b]).most_common(1)[0][0]] += 1
            assert {k: r.n_tokens for k, r in mine.items() if r.n_tokens} == dict(want)


def test_a_token_goes_to_the_section_with_most_of_it():
    random = np.random.default_rng(2)
    for _ in range(300):
        tokens = np.cumsum(random.integers(1, 9, 12))
        inner = np.unique(random.integers(1, tokens[-1], 6))
        sections = np.append(inner[inner < tokens[-1]], tokens[-1])
        owner = np.searchsorted(sections, np.arange(tokens[-1]), "right")
        want, shared = Counter(), Counter()
        for a, b in zip([0, *tokens[:-1]], tokens):
            held = Counter(owner[a:b].tolist())
            best = min(held, key=lambda s: (-held[s], s))
            want[best] += 1
            shared[best] += len(held) > 1
        own, over = attribute(tokens, sections)
        assert own.tolist() == [want[s] for s in range(len(sections))]
        assert over.tolist() == [shared[s] for s in range(len(sections))]


def test_empty_table(spark, folder):
    ranks = (folder / "byte_bpe_50k.tiktoken").read_bytes()
    assert count_tokens_by_section(spark.createDataFrame([], SCHEMA), ranks).count() == 0


def test_long_white_space(spark, folder, monkeypatch):
    ranks = (folder / "byte_bpe_50k.tiktoken").read_bytes()
    tokenizer = ByteTokenizer(ranks)
    runs = [f"{a}{blank * 100_001}{b}" for blank in (" ", "\n", " \n") for a in ("", "a") for b in ("", "b", ".", " b")]
    apart = [tokenizer.token_ends(t) for t in runs]
    monkeypatch.setattr(tokenizer, "blanks", None)
    monkeypatch.setattr("assay.llm.token_counts._LONG_BLANKS", re.compile("(?!)"))
    assert all((tokenizer.token_ends(t) == ends).all() for t, ends in zip(runs, apart))
    monkeypatch.undo()

    long = [(1, "a" + " " * 2_000_000 + "b", "", ""), (2, "\n" * 2_000_000, "", "")]
    got = count_tokens_by_section(spark.createDataFrame(long, SCHEMA), ranks).groupBy("doc_id").agg({"n_tokens": "sum", "doc_tokens": "max", "n_chars": "sum"})
    sums = {r.doc_id: r for r in got.collect()}
    assert all(r["sum(n_tokens)"] == r["max(doc_tokens)"] > 0 for r in sums.values())
    assert {i: r["sum(n_chars)"] for i, r in sums.items()} == {1: 2_000_002, 2: 2_000_000}
