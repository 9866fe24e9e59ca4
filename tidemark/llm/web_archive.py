"""Web archives (WARC) whose records are compressed one by one with a shared dictionary.

A Zstandard dictionary is built from some of the records to be archived. Every file starts with it,
in a skippable frame, and each record follows in a frame of its own, so a record can be read
without the ones before it and small pages still compress well. Empty skippable frames stand
between the records; readers of the format pass over them.
"""

from __future__ import annotations

import base64
import hashlib
import io
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.framed_files import read_files, write_frames
from tidemark.session import new_work_dir

DICTIONARY_MAGIC = b"\x5d\x2a\x4d\x18"  # skippable frame 0x184D2A5D, for the dictionary
EMPTY_FRAME = "\x50\x2a\x4d\x18\x00\x00\x00\x00"  # skippable frame 0x184D2A50 of no bytes
LEVEL = 3
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def pack_record(archive: str, date: str, page_id: int | None, url: str | None, payload: bytes, first: int | None) -> bytes:
    """A response record, or with ``first``, the page that has the same payload, a revisit record without it."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first is not None else http + payload
    target = "".join(c for c in url or "" if c.isprintable() and c != " ")
    headers = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": f"<urn:x-page:{archive}:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": target or "about:blank",
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
    }
    if first is not None:
        headers |= {"WARC-Refers-To": f"<urn:x-page:{archive}:{first}>", "WARC-Profile": SAME_PAYLOAD}
    headers |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def read_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, block) of each record of one archive file; header names are in lower case."""
    if not content:
        return
    if content[:4] != DICTIONARY_MAGIC:
        raise ValueError("the archive does not start with its dictionary")
    size = int.from_bytes(content[4:8], "little")
    dictionary = zstandard.ZstdCompressionDict(content[8:8 + size]) if size else None
    frames = zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(
        memoryview(content)[8 + size:], read_across_frames=True)
    stream = io.BufferedReader(frames, 1 << 20)
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError("a record does not start with its version")
        headers = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        block = stream.read(int(headers["content-length"]))
        stream.read(4)
        yield headers, block


def build_record_dictionary(pages: DataFrame, key: str, html: str, records: int = 2000, size: int = 112_640,
                            most_chars: int = 100_000) -> bytes:
    """A dictionary from the first 8,000 characters of at most ``records`` payloads, drawn by a hash of the key.

    Payloads of over ``most_chars`` characters are no examples. Only the dictionary is learned from parts of pages.
    Empty where they are too few to train on; records are then compressed without one.
    """
    total = pages.count()
    draw = F.pmod(F.xxhash64(F.col(key), F.lit("dictionary")), F.lit(1 << 40))
    share = min(1.0, records / max(total, 1))
    rows = (pages.where((draw < int(share * (1 << 40))) & (F.length(html) <= most_chars))
            .select(F.substring(html, 1, 8000).alias("html"), draw.alias("draw")).orderBy("draw", "html").limit(records).collect())
    example = lambda row: pack_record("0", "2000-01-01T00:00:00Z", 0, None, row["html"].encode("utf-8", "replace"), None)
    try:
        return zstandard.train_dictionary(size, [example(row) for row in rows]).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_archive(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", html: str = "html",
                  least_bytes: int = 0, file_bytes: int = 32_000_000) -> None:
    """Write one record per page under ``path``, in files of about ``file_bytes`` bytes that each have the dictionary.

    Of pages with equal payloads of at least ``least_bytes`` bytes the one with the largest key is
    written in full, and the others refer to it. A null page has an empty payload. Rows that
    repeat a key are one page: all of them are written in full if any is. A page without a key is
    written in full unless a page with a key has its payload.
    """
    archive, date = uuid.uuid4().hex, datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    dictionary = build_record_dictionary(pages, key, html)
    rows = pages.select(F.col(key).cast("long").alias("key"), F.col(url).alias("url"),
                        F.coalesce(html, F.lit("")).alias("html")).withColumn("digest", F.sha1("html"))
    # Only payloads that occur more than once are looked up, so this side stays small where pages differ.
    repeated = (rows.where(F.octet_length("html") >= least_bytes).groupBy("digest")
                .agg(F.max("key").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first"))
    planned = rows.join(repeated, "digest", "left").select(
        "key", "url", "html", F.when(~F.col("key").eqNullSafe(F.col("first")), F.col("first")).alias("first"))

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=data)
        start = DICTIONARY_MAGIC + len(dictionary).to_bytes(4, "little") + dictionary
        frames, size = [start], 0
        whole = lambda: pa.RecordBatch.from_arrays([pa.array([EMPTY_FRAME.encode("latin-1").join(frames)], pa.binary())], ["file"])
        for batch in batches:
            for row in zip(*(batch.column(name).to_pylist() for name in ("key", "url", "html", "first"))):
                payload = row[2].encode("utf-8", "replace")
                frames.append(compressor.compress(pack_record(archive, date, row[0], row[1], payload, row[3])))
                size += len(frames[-1])
                if size >= file_bytes:
                    yield whole()
                    frames, size = [start], 0
        if len(frames) > 1:
            yield whole()

    write_frames(planned.mapInArrow(compress, "file binary"), "file", path, EMPTY_FRAME, frames_per_file=1)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    page = lambda name: int(name.strip("<>").rpartition(":")[2]) if name and not name.endswith(":>") else None
    for batch in batches:
        for content in batch.column("content"):
            rows = []
            for headers, block in read_records(content.as_buffer().to_pybytes()):
                http, _, payload = block.partition(b"\r\n\r\n")
                size = int(http.rpartition(b"Content-Length:")[2])
                digest = headers["warc-payload-digest"].partition(":")[2]
                if headers["warc-type"] == "response" and (len(payload), payload_digest(payload)) != (size, digest):
                    raise ValueError(f"the payload of {headers['warc-record-id']} is damaged")
                rows.append((page(headers["warc-record-id"]), size, digest, headers["warc-type"],
                             page(headers.get("warc-refers-to"))))
            if rows:
                kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)],
                    ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])


def read_archive_index(spark, path: str) -> DataFrame:
    """What the archives under ``path`` hold, one row per record; payloads are checked against their digests."""
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    return read_files(spark, path).mapInArrow(_describe, schema)


def page_archive(spark, tables_dir: str) -> DataFrame:
    """Archive every page and describe what the archives give back."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    path = new_work_dir(spark, "web-archive")
    write_archive(pages, path)
    return read_archive_index(spark, path)
