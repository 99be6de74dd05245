"""Packing: exact round trip of every token, optimal cuts, and little padding."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from assay.llm.packing import Packer, choose_cuts, pack_documents, possible_cuts, word_encoder

SCHEMA = "doc_id long, text string, start string, ids string"


@pytest.fixture(scope="module")
def vocabulary():
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()


def sequences_of(pieces):
    out = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        at = out.setdefault(p.sequence_id, 0)
        assert p.offset == at and p.length > 0 and len(p.ids) == 4 * p.length
        out[p.sequence_id] += p.length
    return out


def test_every_token_lies_in_one_piece(spark, vocabulary):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_str(vocabulary)
    texts = [
        "Two words. And more!", None, "", " \n\t", "naïve café é ́x <|endoftext|> it's 12,5%\x1cq r s ΣΣ İ",
        "no sentence end " * 9000, "Short one. " * 5000, "x" * 3000, "Two words. And more!",
    ]
    rows = [(i, t, "own", "own") for i, t in enumerate(texts)] + [(0, texts[0], None, None)]
    got = pack_documents(spark.createDataFrame(rows, SCHEMA).coalesce(1), vocabulary, 2, window=512).collect()
    lengths = sequences_of(got)
    assert all(n <= 512 for n in lengths.values())
    for i, text in enumerate(texts):
        want = [*plain.encode(text or "", add_special_tokens=False).ids, 2] * (2 if i == 0 else 1)
        mine = sorted((p for p in got if p.doc_id == i), key=lambda p: (p.sequence_id, p.offset))
        assert np.frombuffer(b"".join(p.ids for p in mine), "<u4").tolist() == want
        assert {p.doc_tokens for p in mine} == {len(want) // (2 if i == 0 else 1)}
    padding = sum(512 - n for n in lengths.values() if n & (n - 1))
    assert padding < 0.03 * sum(lengths.values())


def test_empty_table(spark, vocabulary):
    assert pack_documents(spark.createDataFrame([], SCHEMA), vocabulary, 2).count() == 0


def test_cuts_are_the_cheapest_of_all():
    random = np.random.default_rng(4)
    for _ in range(300):
        ends = np.cumsum(random.integers(1, 8, random.integers(1, 10))).tolist()
        costs = random.integers(0, 6, len(ends)).tolist()
        window = int(random.integers(8, 15))

        def cost(chosen):
            at = [0, *(ends[i] for i in chosen)]
            widths = np.diff(at)
            return sum(window - w for w in widths) + sum(costs[i] for i in chosen) if max(widths) <= window else 10**9

        last = len(ends) - 1
        options = [[i for i in range(last) if bits >> i & 1] + [last] for bits in range(1 << last)]
        chosen = [ends.index(c) for c in choose_cuts(ends, costs, window)]
        assert cost(chosen) == min(map(cost, options))


def test_documents_are_not_cut_without_need():
    packer = Packer(100, 0)
    pieces = []
    for i in range(200):
        pieces += packer.add(i, np.full(49, i, np.uint32), np.array([20, 30]))
    pieces += packer.finish()
    assert sum(p[2] == 49 for p in pieces) > 195


def test_long_stretches_can_be_cut_anywhere():
    ends, costs = possible_cuts(1000, np.array([10, 900]))
    assert ends[-1] == 1000 and costs[-1] == 0 and np.diff(ends).max() <= 128 and len(set(ends)) == len(ends)
    assert possible_cuts(1, np.array([], int))[0].tolist() == [1]


def test_parts_encode_like_whole_texts(vocabulary):
    from tokenizers import Tokenizer

    plain, encoder = Tokenizer.from_str(vocabulary), word_encoder(vocabulary)
    random = np.random.default_rng(7)
    letters = list("aZ9é.,'<|>!-_*\u0301\u00a0ß½𝟙 \n\x1c") + ["'s", "'LL", "<|endoftext|>", "<|ENDOFTEXT|>", "the", "\u2028"]
    texts = ["".join(random.choice(letters, 30)) for _ in range(3000)]
    for text, (ids, ends) in zip(texts, encoder.encode(pa.array(texts))):
        assert ids.tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)
        assert (ends <= len(ids)).all()
