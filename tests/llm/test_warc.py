"""WARC archives: exact round trip, revisits, and damage that the reader reports."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io

import pytest

from shelfscan.llm import warc
from shelfscan.workspace import shared_dir


def test_pages_come_back_as_written(spark, scratch):
    shared_dir(spark)
    same = "<p>é</p>" * 20
    pages = [(5, "http://a/ü b\r\nX: y", same), (3, None, same), (9, "http://c", same), (1, "u", None), (2, "u", ""),
             (4, "s", "short"), (6, "s", "short"), (7, "big", "x\r\n\r\nWARC/1.1\r\n" * 200_000), (None, "n", same)]
    df = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string").repartition(3)
    paths = warc.write_archives(df, f"file://{scratch}/out")
    got = {r.page_id: r for r in warc.read_archives(paths).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 6, 7, 9]
    for i, _, html in pages[:-1]:
        payload = (html or "").encode()
        revisit = i in (5, 9)
        assert got[i].record_type == ("revisit" if revisit else "response")
        assert got[i].refers_to == (3 if revisit else None)
        assert got[i].payload == (None if revisit else payload)
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
    assert warc.read_archives(warc.write_archives(df.limit(0), f"{scratch}/none")).count() == 0


def test_members_are_whole_records_and_damage_is_reported():
    digest = hashlib.sha256(b"page").hexdigest()
    one = warc.record_bytes(1, "http://a", b"page", digest, None, "2026-01-01T00:00:00Z")
    assert gzip.decompress(one).startswith(b"WARC/1.1\r\n")
    assert [r.payload for r in warc.read_records(io.BytesIO(one * 3))] == [b"page"] * 3
    with pytest.raises(ValueError, match="ends inside"):
        list(warc.read_records(io.BytesIO(one + one[:-9])))
    with pytest.raises(ValueError, match="digest"):
        list(warc.read_records(io.BytesIO(gzip.compress(gzip.decompress(one).replace(b"page\r\n", b"gape\r\n")))))


def member(headers, block):
    """A record as other tools write it (made up for the test)."""
    lines = "".join(f"{k}: {v}\r\n" for k, v in [*headers, ("Content-Length", len(block))])
    return gzip.compress(b"WARC/1.0\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n")


def test_archives_of_other_tools_are_read(spark, scratch):
    page = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n<p>page</p>"
    sha1 = base64.b32encode(hashlib.sha1(b"<p>page</p>").digest()).decode()
    http = ("Content-Type", "application/http; msgtype=response")
    archive = (member([("WARC-Type", "warcinfo"), ("WARC-Record-ID", "<urn:uuid:1>"), ("Content-Type", "application/warc-fields")], b"software: x")
               + member([("WARC-Type", "response"), ("WARC-Record-ID", "<urn:uuid:2>"), ("WARC-Payload-Digest", f"sha1:{sha1}"), http], page)
               + member([("WARC-Type", "revisit"), ("WARC-Record-ID", "<urn:uuid:3>"), ("WARC-Payload-Digest", f"sha1:{sha1}"), http], page[:30])
               + member([("WARC-Type", "response"), http], page))
    with open(f"{scratch}/other.warc.gz", "wb") as out:
        out.write(archive)
    rows = warc.read_archives(spark.createDataFrame([(f"{scratch}/other.warc.gz",)], "path string")).collect()
    assert [(r.record_type, r.record_id, r.page_id, r.payload and bytes(r.payload)) for r in rows] == [
        ("warcinfo", "<urn:uuid:1>", None, b"software: x"), ("response", "<urn:uuid:2>", None, b"<p>page</p>"),
        ("revisit", "<urn:uuid:3>", None, None), ("response", None, None, b"<p>page</p>")]
    with pytest.raises(ValueError, match="digest"):
        list(warc.read_records(io.BytesIO(member([("WARC-Type", "response"), ("WARC-Payload-Digest", f"sha1:{sha1}"), http], page + b"!"))))


def test_repeated_rows_are_written_once_each(spark, scratch):
    df = spark.createDataFrame([(i, "u", "long text " * 20) for i in (1, 2, 2, 2)], "page_id long, url string, html string")
    got = warc.read_archives(warc.write_archives(df, f"file://{scratch}/out")).collect()
    assert sorted((r.page_id, r.refers_to or 0) for r in got) == [(1, 0), (2, 1), (2, 1), (2, 1)]
