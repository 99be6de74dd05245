"""Web archives: writing pages as WARC records, and giving each record its own gzip member.

Many archives are one gzip stream over the whole file, which can only be read from the start.  The
normaliser inflates such a stream once, writes every record as a gzip member of its own, and an index
beside the archives says where each one lies, so a record can be read by itself.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import with_row_id

#: Bytes inflated at a time, and bytes of records handed on together.
STEP, BATCH = 1 << 20, 8 << 20
#: Rows of members after which a normalised archive is closed and the next one begins.
ROWS_PER_ARCHIVE = 16
#: Tasks that the pages with one payload are dealt over, at least.
SPREAD = 16
#: What stands between a record's headers and its block, and behind the block.
BLANK = "\r\n\r\n"
_GZIP = 16 + zlib.MAX_WBITS
_LENGTH = re.compile(rb"\r\nContent-Length:[ \t]*(\d+)", re.I)
#: A member with no content: 20 bytes that any reader skips.
_EMPTY_MEMBER = bytes.fromhex("1f8b08000000000000ff03000000000000000000")

INDEX = (
    "file string, offset long, length long, record_id string, record_type string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes long, intact boolean"
)


def sha1_base32(data: Column) -> Column:
    """SHA-1 in base 32, as WARC headers state it."""
    digest = F.sha1(data)
    groups = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.upper(F.concat(*groups)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def page_records(pages: DataFrame, date: str = "1970-01-01T00:00:00Z", revisit_from_bytes: int = 0) -> DataFrame:
    """One WARC record (column ``record``, without its closing blank lines) per row of (page_id, url, html).

    Of pages whose payloads are equal and have at least ``revisit_from_bytes`` bytes, the one with the smallest
    page_id (null last, then the first row) is a response; the others are revisit records that refer to it and hold no
    payload.  A null html is an empty payload.  A null url becomes ``urn:page:<page_id>``, and control characters in a url
    are percent-encoded away.  ``pages`` is a stored table.
    """
    html = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = with_row_id(pages.select("page_id", "url", "html")).withColumns(
        {"digest": sha1_base32(html), "n": F.octet_length(html), "html": F.coalesce("html", F.lit(""))}
    )
    rank = F.struct(F.coalesce("page_id", F.lit(2**63 - 1)).alias("order"), "__row", "page_id")
    first = (
        rows.where(F.col("n") >= revisit_from_bytes)
        .groupBy(F.col("digest").alias("__digest"))
        .agg(F.count(F.lit(1)).alias("copies"), F.min(rank).alias("first"))
        .where("copies > 1")
        .withColumn("__salt", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    )
    found = rows.join(first, (F.col("digest") == F.col("__digest")) & (F.pmod("__row", F.lit(SPREAD)) == F.col("__salt")), "left")
    name = lambda row, page: F.concat(F.lit("<urn:page:"), row.cast("string"), F.lit(":"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))
    revisit = F.coalesce(F.col("first.__row") != F.col("__row"), F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("n").cast("string"), F.lit("\r\n\r\n"))
    url = F.regexp_replace(F.coalesce("url", F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")))), r"[\x00-\x20\x7F]", "%20")
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), name(F.col("__row"), F.col("page_id")),
        F.lit(f"\r\nWARC-Date: {date}\r\nWARC-Target-URI: "), url,
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(revisit, F.concat(
            F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: "),
            name(F.col("first.__row"), F.col("first.page_id")),
        )).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        (F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("n"))).cast("string"), F.lit("\r\n\r\n"),
    )
    return found.select(F.concat(head, http, F.when(revisit, "").otherwise(F.col("html"))).alias("record"))


def write_streams(records: DataFrame, path: str) -> None:
    """Write records to archives that are one gzip stream each, one for each partition, in the new folder ``path``."""
    records.select("record").write.option("compression", "gzip").option("lineSep", BLANK).text(path)


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(path).select("path", "content")


def _inflate(data: memoryview) -> Iterator[tuple[bytes, int]]:
    """Inflated bytes, in steps, of all members in a row; with each, where the next member begins, or 0 inside one."""
    at = 0
    while at < len(data):
        stream = zlib.decompressobj(_GZIP)
        while not stream.eof:
            step = data[at : at + STEP]
            out = stream.decompress(step, STEP)
            if not step and not out and not stream.eof:
                raise EOFError("the archive ends inside a gzip member")
            at += len(step) - len(stream.unused_data if stream.eof else stream.unconsumed_tail)
            yield out, at if stream.eof else 0


def split_records(data: memoryview) -> Iterator[bytes]:
    """The records of a compressed archive, each with its closing blank lines."""
    return cut_records(out for out, _ in _inflate(data))


def cut_records(inflated: Iterator[bytes]) -> Iterator[bytes]:
    """The records of an archive whose inflated bytes come in steps of any size."""
    held = bytearray()
    need = 0
    for out in inflated:
        held += out
        while len(held) >= need:
            if not need:
                head = held.find(b"\r\n\r\n")
                if head < 0:
                    break
                length = _LENGTH.search(held, 0, head)
                if not length:
                    raise ValueError("a record has no Content-Length")
                need = head + 4 + int(length[1]) + 4
                continue
            yield bytes(held[:need])
            del held[:need]
            need = 0
    if held.strip():
        raise EOFError("the archive ends inside a record")


def as_member(record: bytes) -> bytes:
    """The record as one gzip member whose last byte is zero, as it is for every record below 16 MB.

    The last byte states the top of the record's length; a longer record gets an empty member behind it.
    """
    deflate = zlib.compressobj(6, zlib.DEFLATED, _GZIP)
    out = deflate.compress(record) + deflate.flush()
    return out if out[-1] == 0 else out + _EMPTY_MEMBER


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int) -> Iterator[pa.RecordBatch]:
    """Rows in batches of about BATCH bytes, where column ``size`` says how long a row is."""
    some: list[tuple] = []
    held = 0
    for row in rows:
        some.append(row)
        held += 200 + (row[size] if isinstance(row[size], int) else len(row[size]))
        if held > BATCH:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), schema.types)], schema=schema)
            some, held = [], 0
    if some:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), schema.types)], schema=schema)


def _as_rows(records: Iterator[bytes], size: int) -> Iterator[pa.RecordBatch]:
    """Members of the records, gathered in rows of ``size`` bytes; each row lacks its last byte, a zero."""
    row = lambda: pa.RecordBatch.from_arrays([pa.array([b"".join(some)[:-1]], pa.binary())], names=["member"])
    some, held = [], 0
    for record in records:
        some.append(as_member(record))
        held += len(some[-1])
        if held >= size:
            yield row()
            some, held = [], 0
    if some:
        yield row()


def normalise(spark: SparkSession, source: str, target: str, archive_bytes: int = 128 << 20) -> None:
    """Rewrite the gzip archives in ``source`` to the new folder ``target``, every record as a member of its own.

    Files named ``*.gz`` may have any size: Spark's text reader inflates each once, as a stream, and no task holds more
    than a few records of it.  Files with other names, such as archives that this function wrote, are read whole and
    must be below 2 GB.  Records keep their order.  A long archive continues in further files of about ``archive_bytes``, which can
    be read side by side; already split archives of that size come out the same.  A damaged archive raises an error.
    """
    size = archive_bytes // ROWS_PER_ARCHIVE

    def from_streams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (piece for some in batches for piece in zip(*(c.to_pylist() for c in some.columns)))
        archives = (cut_records(text + BLANK.encode() for _, text in one) for _, one in groupby(pieces, itemgetter(0)))
        return _as_rows((record for archive in archives for record in archive), size)

    def from_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        contents = (content for some in batches for content in some.column("content"))
        return _as_rows((record for content in contents for record in split_records(memoryview(content.as_buffer()))), size)

    streams = spark.read.option("lineSep", BLANK).option("pathGlobFilter", "*.gz").text(source)
    streams = streams.select("_metadata.file_path", F.col("value").cast("binary")).mapInArrow(from_streams, "member binary")
    files = _files(spark, source).where("path not like '%.gz'").mapInArrow(from_files, "member binary")
    # Spark's text writer puts the bytes as they are and a separator behind each row: here, a member's last byte.
    rows = streams.union(files).select(F.col("member").cast("string"))
    rows.write.options(compression="none", lineSep="\0", maxRecordsPerFile=ROWS_PER_ARCHIVE).text(target)


def _describe(path: str, data: memoryview) -> Iterator[tuple]:
    held, start = bytearray(), 0
    for out, end in _inflate(data):
        held += out
        if not end:
            continue
        if held:
            head, _, block = bytes(held[:-4]).partition(b"\r\n\r\n")
            field = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            http, _, payload = block.partition(b"\r\n\r\n")
            stated = field.get("WARC-Payload-Digest", "").removeprefix("sha1:")
            kind, digest, n_bytes = field["WARC-Type"], stated, len(payload)
            if kind == "revisit":
                length = _LENGTH.search(http)
                n_bytes = int(length[1]) if length else 0
            else:
                digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
            yield (
                path, start, end - start, field["WARC-Record-ID"], kind, field.get("WARC-Target-URI"),
                field.get("WARC-Refers-To"), digest, n_bytes, digest == stated,
            )
            held.clear()
        start = end


def read_index(spark: SparkSession, archives: str) -> DataFrame:
    """Read normalised archives and describe each record: file, offset and length of its member, and its headers.

    ``payload_digest`` and ``payload_bytes`` are taken from the payload itself; a revisit has none, so they are those its
    headers state.  ``intact`` says whether the digest is the one in the record's header.
    """
    kinds = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in INDEX.split(", "))])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in batches:
            for path, content in zip(some.column("path").to_pylist(), some.column("content")):
                yield from _batches(_describe(path, memoryview(content.as_buffer())), schema, 2)

    return _files(spark, archives).mapInArrow(describe, INDEX)


def write_index(spark: SparkSession, archives: str, path: str) -> DataFrame:
    """Write the index of normalised archives beside them, to the new folder ``path``, and return it."""
    read_index(spark, archives).write.parquet(path)
    return spark.read.schema(INDEX).parquet(path)


def read_record(archive: bytes, offset: int, length: int) -> bytes:
    """One record, from its place in the index."""
    return zlib.decompress(archive[offset : offset + length], _GZIP)
