"""The archive reader on small archives built here, cut at every kind of place."""

import gzip
import io
import os
import random

from tagflow.llm import warc


def member(payload, kind="resource"):
    head = f"WARC/1.0\r\nWARC-Type: {kind}\r\nX-Id: {len(payload)}\r\nContent-Length: {len(payload)}\r\n\r\n"
    return gzip.compress(head.encode() + payload + b"\r\n\r\n", random.Random(len(payload)).randint(0, 9))


def test_ranges_cover_each_record_once(monkeypatch):
    monkeypatch.setattr(warc, "READ_BYTES", 97)
    rng = random.Random(2)
    # Random bytes with the gzip magic strewn in stay uncompressed inside their members.
    payloads = [b"", b"x" * 3000, *(rng.randbytes(n) + warc.MAGIC + rng.randbytes(n) for n in range(1, 40, 3))]
    archive = b"".join(map(member, payloads)) + b"trailing bytes \x1f\x8b\x08 of no record"
    for step in (1, 7, 64, 501, len(archive)):
        found = [r for s in range(0, len(archive), step)
                 for r in warc.records_in_range(io.BytesIO(archive), s, s + step)]
        assert [warc.parse_record(r)["payload"] for _, r in found] == payloads


def test_reading_a_folder(spark, tmp_path):
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n"
    head = b"WARC/1.1\r\nWARC-Type: response\r\nContent-Type: application/http\r\nContent-Length: %d\r\n\r\n"
    page = http + "<p>é</p>\r\n\r\n".encode()
    (tmp_path / "a.warc.gz").write_bytes(member(b"one") + gzip.compress(head % len(page) + page + b"\r\n\r\n"))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(member(b"r" * k) for k in range(50)))
    (tmp_path / "empty.warc.gz").write_bytes(b"")
    rows = warc.read_archives(spark, f"file://{tmp_path}", range_bytes=300).collect()
    assert sorted(len(r.payload) for r in rows if r.file.endswith("b.warc.gz")) == list(range(50))
    (response,) = [r for r in rows if r.type == "response"]
    assert bytes(response.payload).decode() == "<p>é</p>\r\n\r\n"
    assert response.http_headers == {"content-type": "text/html"}
    os.makedirs(tmp_path / "none")
    (tmp_path / "none" / "empty.warc.gz").write_bytes(b"")
    assert warc.read_archives(spark, f"file://{tmp_path}/none").count() == 0
