"""Reading compressed web archives in parallel, several tasks to a file.

An archive is a chain of gzip members, one for each record, and has no list of where
they start. Each task gets a range of bytes, looks for the gzip magic in it and takes
the first candidate that decodes to a record header; from there on, every member
follows the one before. A task owns the records that start inside its range, even if
they end beyond it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAGIC = b"\x1f\x8b\x08"
VERSION = b"WARC/1."
READ_BYTES = 1 << 20
RANGE_BYTES = 64 << 20
BATCH_BYTES = 16 << 20
RECORD_TYPE = ("file string, start bigint, type string, headers map<string,string>, "
               "http_headers map<string,string>, payload binary")


class _Window:
    """A file read forwards in blocks; bytes before ``keep`` are let go."""

    def __init__(self, source, at: int):
        self.source, self.start, self.data = source, at, b""
        source.seek(at)

    def more(self) -> bool:
        block = self.source.read(READ_BYTES)
        self.data += block
        return bool(block)

    def keep(self, at: int) -> None:
        self.data, self.start = self.data[at - self.start:], at


def _member(window: _Window, at: int) -> tuple[bytes, int] | None:
    """The record in the gzip member at ``at`` and where the member ends, or None if there is none.

    The header is checked as soon as its first bytes are decoded, so that chance
    matches of the magic are given up early.
    """
    inflate = zlib.decompressobj(31)
    parts, known, fed = [], b"", at
    while not inflate.eof:
        if fed - window.start >= len(window.data) and not window.more():
            return None
        block = window.data[fed - window.start:fed - window.start + READ_BYTES]
        try:
            part = inflate.decompress(block)
        except zlib.error:
            return None
        fed += len(block)
        parts.append(part)
        if len(known) < len(VERSION):
            known += part
            if not known.startswith(VERSION[:len(known)]):
                return None
    return (b"".join(parts), fed - len(inflate.unused_data)) if known.startswith(VERSION) else None


def records_in_range(source, start: int, end: int) -> Iterator[tuple[int, bytes]]:
    """All records whose members start at ``start`` or later and before ``end``, with their places.

    Bytes that belong to no record are skipped.
    """
    window, at = _Window(source, start), start
    while at < end:
        found = window.data.find(MAGIC, at - window.start)
        if found < 0:
            at = max(at, window.start + len(window.data) - len(MAGIC) + 1)
            window.keep(min(at, window.start + len(window.data)))
            if not window.more():
                return
            continue
        at = window.start + found
        if at >= end:
            return
        member = _member(window, at)
        if member:
            yield at, member[0]
            at = member[1]
            window.keep(at)
        else:
            at += 1


def _fields(lines: list[bytes]) -> list[tuple[str, str]]:
    pairs = (line.decode("utf-8", "replace").partition(":") for line in lines if b":" in line)
    return list({name.strip().lower(): value.strip() for name, _, value in pairs}.items())


def parse_record(record: bytes) -> dict:
    """Headers by lower-cased name, and the payload: an HTTP message without its own headers."""
    head, _, body = record.partition(b"\r\n\r\n")
    headers = _fields(head.split(b"\r\n")[1:])
    named = dict(headers)
    length = named.get("content-length", "")
    block = body[:int(length)] if length.isdigit() else body.removesuffix(b"\r\n\r\n")
    http: list[tuple[str, str]] = []
    if named.get("content-type", "").startswith("application/http"):
        top, _, block = block.partition(b"\r\n\r\n")
        http = _fields(top.split(b"\r\n")[1:])
    return {"type": named.get("warc-type"), "headers": headers, "http_headers": http, "payload": block}


def read_archives(spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """All records of the archives under ``path``.

    Returns (file, start, type, headers, http_headers, payload), one row per record;
    header names are in lower case, the last of equal ones counts. Files without a
    record give none. A record needs memory for itself only, whatever the archive's size.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
             .where("length > 0").select("path", "length"))
    ranges = files.select("path", F.explode(F.sequence(
        F.lit(0).cast("long"), F.col("length") - 1, F.lit(range_bytes).cast("long"))).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text = pa.map_(pa.string(), pa.string())
        kind = pa.schema([("file", pa.string()), ("start", pa.int64()), ("type", pa.string()),
                          ("headers", text), ("http_headers", text), ("payload", pa.binary())])
        for batch in batches:
            for row in batch.to_pylist():
                uri = row["path"].replace("file:/", "file:///", 1) if "://" not in row["path"] else row["path"]
                store, name = fs.FileSystem.from_uri(uri)
                held, size = [], 0
                with store.open_input_file(name) as source:
                    for at, record in records_in_range(source, row["start"], row["start"] + range_bytes):
                        held.append({"file": row["path"], "start": at, **parse_record(record)})
                        size += len(record)
                        if size >= BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(held, kind)
                            held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_pylist(held, kind)

    return ranges.repartition("path", "start").mapInArrow(read, RECORD_TYPE)
