"""Compressed web archives (WARC 1.1) with a shared Zstandard dictionary.

An archive starts with a skippable frame that holds a dictionary built from the
archive's own first records; every record is then a compressed frame of its
own.  Archives are written with Spark's text writer, so they go to any store
that Spark can write to and a lost executor costs one archive, not the job.
That writer puts a separator after each row; here it is an empty skippable
frame, which Zstandard readers pass over.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import io
import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Start of the frame that holds the dictionary.
DICTIONARY_MAGIC = (0x184D2A5D).to_bytes(4, "little")
#: An empty skippable frame; all of its bytes are ASCII, as a separator must be.
SEPARATOR = "P*M\x18\x00\x00\x00\x00"
#: Bytes of records that a dictionary is built from, and its size.
SAMPLE_BYTES = 4 << 20
DICTIONARY_BYTES = 64 << 10
#: Bytes of pages aimed at for one archive.
ARCHIVE_BYTES = 32 << 20

PAGE_TYPE = "page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string, url string, payload binary"


def with_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Per page its ``digest`` and, in ``refers_to``, the smallest ``page_id``
    with an equal payload, null for that page itself.

    Payloads of fewer than ``min_bytes`` bytes never refer to another page.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    marks = pages.select("page_id", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("size")).checkpoint()
    first = (
        marks.filter(F.col("size") >= min_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
        .filter("n > 1")
        .select("digest", "first_id")
        .checkpoint()
    )
    return marks.join(first, "digest", "left").select(
        "page_id", "digest", F.when(F.col("first_id") < F.col("page_id"), F.col("first_id")).alias("refers_to")
    )


def record(
    page_id: int, url: str | None, payload: bytes | None, size: int, sha1_hex: str, refers_to: int | None, written: str
) -> bytes:
    """One WARC record, ``written`` at that time.  A revisit holds the response's HTTP header alone."""
    digest = base64.b32encode(bytes.fromhex(sha1_hex)).decode()
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    named = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {written}",
        # A line break in an address would end the header early.
        "WARC-Target-URI: " + re.sub(r"[\r\n]+", " ", url or ""),
        "WARC-Payload-Digest: sha1:" + digest,
    ]
    if refers_to is None:
        block += payload or b""
    else:
        named += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: <urn:page:{refers_to}>",
        ]
    named += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(named).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def build_dictionary(samples: list[bytes], size: int = DICTIONARY_BYTES) -> zstandard.ZstdCompressionDict:
    """A dictionary from records; too few or too uniform ones serve as they are."""
    try:
        return zstandard.train_dictionary(min(size, max(1024, sum(map(len, samples)) // 8)), samples)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(samples)[:size], dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def compressed(records: Iterator[bytes]) -> Iterator[bytes]:
    """The frames of one archive, the dictionary's first."""
    samples, held = [], 0
    for r in records:
        samples.append(r)
        held += len(r)
        if held >= SAMPLE_BYTES:
            break
    if not samples:
        return
    dictionary = build_dictionary(samples)
    content = dictionary.as_bytes()
    yield DICTIONARY_MAGIC + len(content).to_bytes(4, "little") + content
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    for r in samples:
        yield compressor.compress(r)
    samples.clear()
    for r in records:
        yield compressor.compress(r)


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write a record per row of ``pages (page_id, url, html)`` to archives under ``path``.

    The payload is the HTML in UTF-8, null as empty; a null address is written
    as empty.  Of equal payloads the smallest ``page_id`` is a response and the
    others are revisits.  Rows without ``page_id`` are left out; an empty table
    gives a folder without records.  All records bear the time of this call.
    """
    written = f"{dt.datetime.now(dt.UTC):%Y-%m-%dT%H:%M:%SZ}"
    pages = pages.select("page_id", "url", "html")
    total = pages.agg(F.sum(F.octet_length("html"))).first()[0] or 0
    # Dealt out before the join, so that no page is moved a second time after it.
    archives = 1 + total // archive_bytes
    roles = with_revisits(pages, min_bytes).repartition(archives, "page_id")
    rows = (
        pages.repartition(archives, "page_id")
        .join(roles, "page_id")
        .select(
            "page_id",
            "url",
            "digest",
            "refers_to",
            F.coalesce(F.octet_length("html"), F.lit(0)).alias("size"),
            F.when(F.col("refers_to").isNull(), F.col("html")).alias("html"),
        )
        .coalesce(archives)
    )

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[bytes]:
            for b in batches:
                for i in range(b.num_rows):
                    r = {name: b.column(k)[i].as_py() for k, name in enumerate(b.schema.names)}
                    body = (r["html"] or "").encode()
                    yield record(r["page_id"], r["url"], body, r["size"], r["digest"], r["refers_to"], written)

        for f in compressed(records()):
            yield pa.RecordBatch.from_arrays([pa.array([f], pa.binary())], ["frame"])

    rows.mapInArrow(frames, "frame binary").select(F.col("frame").cast("string")).write.option("lineSep", SEPARATOR).text(path)


def _header(stream: io.BufferedReader) -> dict[str, str]:
    """The named fields up to the next empty line; none at the end of the archive."""
    fields = {}
    for line in iter(stream.readline, b""):
        if line == b"\r\n":
            break
        name, _, value = line.decode().partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


def parsed(archive: bytes) -> Iterator[dict]:
    """The records of one archive, in order, as rows of ``PAGE_TYPE``."""
    view = memoryview(archive)
    size = int.from_bytes(view[4:8], "little")
    dictionary = zstandard.ZstdCompressionDict(view[8 : 8 + size])
    source = zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(view[8 + size :], read_across_frames=True)
    stream = io.BufferedReader(source, 1 << 16)
    number = re.compile(r"<urn:page:(-?\d+)>").fullmatch
    while fields := _header(stream):
        block = io.BytesIO(stream.read(int(fields["content-length"])))
        stream.read(4)
        http = _header(block)
        payload = block.read()
        revisit = fields["warc-type"] == "revisit"
        yield {
            "page_id": int(number(fields["warc-record-id"])[1]),
            "record_type": fields["warc-type"],
            "refers_to": int(number(fields["warc-refers-to"])[1]) if revisit else None,
            "payload_bytes": int(http["content-length"]),
            "payload_digest": fields["warc-payload-digest"].removeprefix("sha1:")
            if revisit
            else base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            "url": fields["warc-target-uri"],
            "payload": None if revisit else payload,
        }


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives under ``path``, columns as in ``PAGE_TYPE``.

    The payload of a revisit is null; its size and digest are those that the
    record states.  A response's size is stated too, its digest is taken from
    the payload read.
    """
    schema = pa.schema(
        [
            ("page_id", pa.int64()),
            ("record_type", pa.string()),
            ("refers_to", pa.int64()),
            ("payload_bytes", pa.int64()),
            ("payload_digest", pa.string()),
            ("url", pa.string()),
            ("payload", pa.binary()),
        ]
    )

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for content in b.column(0):
                rows, held = [], 0
                for r in parsed(content.as_buffer()):
                    rows.append(r)
                    held += len(r["payload"] or b"") + 200
                    if held > 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.filter("length > 0").select("content").mapInArrow(records, PAGE_TYPE)
