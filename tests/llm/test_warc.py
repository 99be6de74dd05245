"""Archives: exact round trip from pages through one-stream files to records read by offset."""

import base64
import gzip
import hashlib
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from assay.llm import warc

SCHEMA = "page_id long, url string, html string, record string"


def archive(spark, tmp_path, rows, archive_bytes=128 << 20, **options):
    pages = spark.createDataFrame([(*r, "own") for r in rows], SCHEMA).coalesce(1)
    warc.write_streams(warc.page_records(pages, **options), f"{tmp_path}/streams")
    warc.normalise(spark, f"{tmp_path}/streams", f"{tmp_path}/members", archive_bytes)
    return warc.write_index(spark, f"{tmp_path}/members", f"{tmp_path}/index").collect()


def payload_at(row):
    with open(row.file.removeprefix("file:"), "rb") as f:
        record = warc.read_record(f.read(), row.offset, row.length)
    assert record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
    return record[:-4].split(b"\r\n\r\n", 2)[2]


def test_round_trip_with_revisits_and_odd_rows(spark, tmp_path):
    noise = "".join(random.Random(3).choices("abcdefghij<>\r\n é", k=3_000_000))
    pages = [
        (5, "http://a/", "<p>same</p>"), (2, "http://b/", "<p>same</p>"), (2, "http://b/", "<p>same</p>"), (3, None, None), (4, "http://c/\r\nX: y", ""),
        (6, "u", "WARC/1.1\r\n\r\nContent-Length: 5\r\n\r\n\r\n"), (7, "u", noise), (None, "u", "né"), (8, "u", "x" * 17_000_000),
    ]
    rows = archive(spark, tmp_path, pages)
    assert len(rows) == len(pages) and all(r.intact for r in rows)
    name = lambda k: f"<urn:page:{k}:{'' if pages[k][0] is None else pages[k][0]}>"
    by_name = {r.record_id: r for r in rows}
    for k, (_, _, html) in enumerate(pages):
        row, data = by_name[name(k)], (html or "").encode()
        assert (row.payload_bytes, row.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        first = {0: 1, 2: 1, 4: 3}.get(k)
        assert (row.record_type, row.refers_to) == (("response", None) if first is None else ("revisit", name(first)))
        assert payload_at(row) == (data if first is None else b"")
    assert "\r" not in by_name[name(4)].target_uri


def test_small_payloads_are_not_revisited_below_the_bound(spark, tmp_path):
    rows = archive(spark, tmp_path, [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")], revisit_from_bytes=3)
    assert sorted(r.record_type for r in rows) == ["response"] * 3 + ["revisit"]


def test_normalised_archives_are_plain_gzip_and_normalise_to_themselves(spark, tmp_path):
    archive(spark, tmp_path, [(i, "u", f"<p>{i}</p>" * i) for i in range(50)])
    warc.normalise(spark, f"{tmp_path}/members", f"{tmp_path}/again")
    read = lambda folder: [p.read_bytes() for p in sorted((tmp_path / folder).glob("part-*"))]
    streams, members, again = map(read, ("streams", "members", "again"))
    assert members == again and [gzip.decompress(m) for m in members] == [gzip.decompress(s) for s in streams]


def test_one_payload_on_a_third_of_the_pages(spark, tmp_path):
    rows = archive(spark, tmp_path, [(i, "u", "hot" if i % 3 == 0 else f"<p>{i}</p>") for i in range(300, 0, -1)])
    revisits = [r for r in rows if r.record_type == "revisit"]
    assert len(rows) == 300 and len(revisits) == 99 and {r.refers_to.split(":")[-1] for r in revisits} == {"3>"}


def test_long_archives_continue_in_further_files(spark, tmp_path):
    pages = [(i, "u", f"<p>{i}</p>\r\n" + "\r\n" * (i % 5)) for i in range(60)]
    rows = archive(spark, tmp_path, pages, archive_bytes=1600)
    assert len({r.file for r in rows}) > 3 and all(r.intact for r in rows)
    assert sorted(payload_at(r).decode() for r in rows) == sorted(html for _, _, html in pages)
    ordered = [r.record_id for r in sorted(rows, key=lambda r: (r.file, r.offset))]
    stream = next((tmp_path / "streams").glob("part-*.gz")).read_bytes()
    assert [re.search(r"WARC-Record-ID: (.*)\r", r.decode())[1] for r in warc.split_records(memoryview(stream))] == ordered


def test_archives_that_end_early_stop_the_job(spark, tmp_path):
    record = b"WARC/1.1\r\nContent-Length: 4\r\n\r\nabcd\r\n\r\n"
    whole = gzip.compress(record * 3)
    for k, broken in enumerate((whole[:-12], gzip.compress(record * 2 + record[:-6]))):
        (tmp_path / f"broken-{k}").mkdir()
        (tmp_path / f"broken-{k}" / "a.warc.gz").write_bytes(broken)
        with pytest.raises(Exception, match="(?i)end|eof"):
            warc.normalise(spark, f"{tmp_path}/broken-{k}", f"{tmp_path}/out-{k}")


def test_empty_table(spark, tmp_path):
    assert archive(spark, tmp_path, []) == []


def test_damaged_archives_raise():
    record = b"WARC/1.1\r\nContent-Length: 4\r\n\r\nabcd\r\n\r\n"
    whole = gzip.compress(record * 3)
    assert list(warc.split_records(memoryview(whole))) == [record] * 3
    for broken in (whole[:-12], gzip.compress(record[:-6]), gzip.compress(b"WARC/1.1\r\n\r\nabc")):
        with pytest.raises((EOFError, ValueError, zlib.error)):
            list(warc.split_records(memoryview(broken)))


def test_base32_digest(spark):
    got = spark.createDataFrame([("",), ("é",)], "t string").select("t", warc.sha1_base32(F.col("t").cast("binary")).alias("d")).collect()
    assert all(r.d == base64.b32encode(hashlib.sha1(r.t.encode()).digest()).decode() for r in got)
