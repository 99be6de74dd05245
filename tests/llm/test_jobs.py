"""Jobs over the stored text tables, compared row by row with plain Python versions of their results."""

import base64
import hashlib
import re
import zlib
from collections import Counter, defaultdict

import pytest

from assay.llm import jobs

LAST = 2**63 - 1
FOLDERS = pytest.mark.parametrize("folder", ["sf0.001", "odd"])


def read(spark, data_dir, folder, name, *columns):
    return list(map(tuple, spark.read.parquet(f"{data_dir}/{folder}/{name}.parquet").select(*columns).collect()))


@FOLDERS
def test_exact_copies(spark, data_dir, folder):
    groups = defaultdict(list)
    for doc_id, text in read(spark, data_dir, folder, "documents", "doc_id", "text"):
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), LAST if doc_id is None else doc_id, doc_id))
    want = Counter()
    for text, rows in groups.items():
        keep, digest = min(rows, key=lambda r: r[:2])[2], hashlib.sha256(text.encode()).hexdigest()
        want.update((doc_id, keep, len(rows), digest) for _, _, doc_id in rows)
    got = jobs.exact_copies(spark, f"{data_dir}/{folder}").collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == want
    assert sum(r.kept for r in got) == len(groups) and all(r.doc_id == r.keep_id for r in got if r.kept)


@FOLDERS
def test_shards_hold_every_document_once_in_even_counts(spark, data_dir, folder):
    docs = [(doc_id, (text or "").encode()) for doc_id, text in read(spark, data_dir, folder, "documents", "doc_id", "text")]
    got = jobs.shuffle_into_shards(spark, f"{data_dir}/{folder}").collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == Counter((i, len(t) + 16, zlib.crc32(t)) for i, t in docs)
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    counts = [len(slots[shard]) for shard in range(40)]
    assert sum(counts) == len(docs) and max(counts) - min(counts) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


@FOLDERS
def test_page_archives(spark, data_dir, folder):
    groups = defaultdict(list)
    for page_id, html in read(spark, data_dir, folder, "pages", "page_id", "html"):
        groups[(html or "").encode()].append(page_id)
    want = Counter()
    for payload, pages in groups.items():
        first, *others = sorted(pages, key=lambda p: LAST if p is None else p)
        facts = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
        want.update([(first, *facts, "response", None), *((p, *facts, "revisit", first) for p in others)])
    got = jobs.page_archives(spark, f"{data_dir}/{folder}")
    columns = "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    assert Counter(map(tuple, got.select(*columns).collect())) == want


def test_chat_perspectives(spark, data_dir):
    """Every speaker's view names the others, in order, and trains on that speaker's words alone."""
    dialogues = defaultdict(list)
    for conv_id, turn, role, text in read(spark, data_dir, "sf0.001", "conversations", "conv_id", "turn", "role", "text"):
        dialogues[conv_id].append((turn, role, text))
    want = {}
    for conv_id, turns in dialogues.items():
        for speaker in {role for _, role, _ in turns} - {"system"}:
            heads = {speaker: "assistant", "system": "system"}
            want[conv_id, speaker] = "".join(
                f"<|im_start|>{heads.get(role, f'user name={role}')}\n{text or ''}<|im_end|>\n" for _, role, text in sorted(turns, key=lambda t: t[:2])
            )
    got = jobs.chat_perspectives(spark, f"{data_dir}/sf0.001").collect()
    assert {(r.conv_id, r.speaker): r.text for r in got} == want and len(got) == len(want)
