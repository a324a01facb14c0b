"""Web archives (WARC) compressed with Zstandard: a writer, and a reader that checks every record.

An archive file starts with a skippable frame that holds the compression dictionary; every record
is a frame of its own. Files are written with Spark's text writer, so they reach any file system
that Spark knows and only committed tasks leave any. The line end it puts after each record is an
empty skippable frame, which Zstandard readers pass over.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Magic numbers of the dictionary frame, of other skippable frames (16 of them) and of data frames.
DICTIONARY_MAGIC, SKIPPABLE_MAGIC, DATA_MAGIC = 0x184D2A5D, 0x184D2A50, 0xFD2FB528
RECORD_END = struct.pack("<II", SKIPPABLE_MAGIC, 0).decode("ascii")
PAGE_URN = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH = 64

READ_SCHEMA = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
               "payload_digest string, payload binary")


def digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as archives state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_record(page_id: int | None, url: str | None, payload: bytes, revisits: str | None, date: str) -> bytes:
    """One record: a response with its payload, or a revisit that holds the response's headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisits is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if revisits is None else 'revisit'}",
            f"WARC-Record-ID: <{PAGE_URN}{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha1:{digest(payload)}", "Content-Type: application/http; msgtype=response",
            f"Content-Length: {len(block)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f%]", lambda m: f"%{ord(m[0]):02X}", url))
    if revisits is not None:
        head += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <{PAGE_URN}{revisits}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _headers(data: bytes, first: bytes) -> tuple[dict[str, str], bytes]:
    head, gap, rest = data.partition(b"\r\n\r\n")
    lines = head.split(b"\r\n")
    if not gap or not lines[0].startswith(first):
        raise ValueError(f"not a {first.decode()} header: {lines[0][:60]!r}")
    fields = dict(line.decode().split(": ", 1) for line in lines[1:])
    return {k.lower(): v for k, v in fields.items()}, rest


def _page(urn: str | None) -> int | None:
    number = (urn or "").removeprefix(f"<{PAGE_URN}").removesuffix(">")
    return int(number) if number else None


def parse_record(record: bytes) -> tuple:
    """The fields of ``READ_SCHEMA``; raises ValueError if a header, length or digest is wrong."""
    fields, rest = _headers(record, b"WARC/1.")
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - fields.keys()
    if missing:
        raise ValueError(f"record without {', '.join(sorted(missing))}")
    length = int(fields["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"record of {len(rest) - 4} bytes states {length}")
    http, payload = _headers(rest[:length], b"HTTP/")
    kind, size, stated = fields["warc-type"], int(http["content-length"]), fields["warc-payload-digest"].removeprefix("sha1:")
    if kind == "response" and (len(payload) != size or digest(payload) != stated):
        raise ValueError("the payload differs from its stated length or digest")
    url = fields.get("warc-target-uri")
    url = None if url is None else re.sub("%([0-9A-F]{2})", lambda m: chr(int(m[1], 16)), url)
    return (_page(fields["warc-record-id"]), url, kind, _page(fields.get("warc-refers-to")), size, stated,
            payload if kind == "response" else None)


def _frame_end(data: memoryview, start: int) -> int:
    """Where the data frame that begins at ``start`` ends, from the sizes of its blocks."""
    flags = zstandard.get_frame_parameters(data[start:start + 18])
    at = start + zstandard.frame_header_size(data[start:start + 18])
    last = False
    while not last:
        head = int.from_bytes(data[at:at + 3], "little")
        last, kind, size = head & 1, head >> 1 & 3, head >> 3
        at += 3 + (1 if kind == 1 else size)
    return at + 4 * flags.has_checksum


def read_frames(archive: bytes) -> Iterator[bytes]:
    """The records of an archive: its dictionary comes first, then one frame for each record."""
    data, at, reader = memoryview(archive), 0, zstandard.ZstdDecompressor()
    while at < len(data):
        magic = int.from_bytes(data[at:at + 4], "little")
        if magic & ~15 == SKIPPABLE_MAGIC:
            size = int.from_bytes(data[at + 4:at + 8], "little")
            content = bytes(data[at + 8:at + 8 + size])
            if magic == DICTIONARY_MAGIC and not at:
                if content[:4] == DATA_MAGIC.to_bytes(4, "little"):  # dictionaries may be compressed themselves
                    content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
                reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
            at += 8 + size
        elif magic == DATA_MAGIC:
            end = _frame_end(data, at)
            if end > len(data):
                raise ValueError("the last record is cut off")
            yield reader.decompressobj().decompress(data[at:end])
            at = end
        else:
            raise ValueError(f"no frame at byte {at}")


def train_dictionary(samples: list[bytes], size: int = 32_768) -> bytes:
    """A dictionary from sample records; too few samples serve as the dictionary themselves."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:size] or b"WARC/1.1\r\n"


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, sample: int = 300) -> None:
    """Write one record for each row of ``pages`` (page_id, url, html) to new archives below ``path``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, that with the smallest page_id
    is stored, and the others revisit it; rows that repeat that page_id are stored again. A null
    html is an empty payload. A page without an id is stored if no page with an id has its payload.
    The dictionary comes from the ``sample`` pages with the smallest hashes. The smallest ids are
    found by digest before pages are moved, and Spark splits a digest that very many pages share.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    chosen = rows.orderBy(F.xxhash64("page_id")).limit(sample).collect()  # a fixed number of pages
    dictionary = train_dictionary([build_record(r.page_id, r.url, bytes(r.payload), None, date)[:100_000] for r in chosen])
    rows = rows.withColumn("digest", F.sha1("payload"))
    first = rows.groupBy("digest").agg(F.min("page_id").alias("first_id"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary), write_checksum=True)
        frames = [struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary]
        for batch in batches:
            for start in range(0, batch.num_rows, _BATCH):
                for r in batch.slice(start, _BATCH).to_pylist():
                    revisits = None if r["stored"] else str(r["first_id"])
                    frames.append(writer.compress(build_record(r["page_id"], r["url"], r["payload"], revisits, date)))
                yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["frame"])
                frames = []

    stored = ((F.octet_length("payload") < least_bytes) | F.col("first_id").isNull()
              | F.coalesce(F.col("page_id") == F.col("first_id"), F.lit(False)))
    frames = rows.join(first, "digest").select("page_id", "url", "payload", "first_id", stored.alias("stored")) \
        .mapInArrow(write, "frame binary")
    frames.select(F.col("frame").cast("string")).write.option("lineSep", RECORD_END).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives below ``path``, with the columns of ``READ_SCHEMA``.

    A revisit has the length and digest of the full payload, but no payload. A damaged archive
    fails the job.
    """
    names = [f.split()[0] for f in READ_SCHEMA.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0):
                records = []
                for frame in read_frames(archive.as_buffer()):
                    records.append(parse_record(frame))
                    if len(records) == _BATCH:
                        yield _record_batch(records, names)
                        records = []
                if records:
                    yield _record_batch(records, names)

    files = spark.read.format("binaryFile").load(path)
    return files.select("content").mapInArrow(read, READ_SCHEMA)


def _record_batch(records: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*records), kinds)], names)
