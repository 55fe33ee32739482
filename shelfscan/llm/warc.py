"""Web pages as WARC archives: written by Spark tasks, read back record by record.

Each record is a gzip member of its own, so a reader can start at any record.  Pages
with the same payload are stored once; the others become revisit records that refer
to the first.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from base64 import b32encode
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Payloads of fewer bytes are always stored: a revisit record would be no smaller.
LEAST_REVISIT = 100
READ_BYTES = 1 << 20
_END = b"\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


@dataclass
class Record:
    """A record's own headers, the HTTP headers inside it (if any), and its payload (None for a revisit)."""

    headers: dict[str, str]
    http: dict[str, str]
    payload: bytes | None


def _lines(pairs: dict[str, str]) -> bytes:
    return "".join(f"{k}: {v}\r\n" for k, v in pairs.items()).encode()


def _parsed(lines: bytes) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines.decode(errors="replace").split("\r\n")[1:])}


def _check(headers: dict[str, str], name: str, content: bytes) -> None:
    """Compare content with the digest that a header states, in hexadecimal or base 32.  Without one there is nothing to compare."""
    algorithm, _, stated = headers.get(name, "").partition(":")
    if algorithm.lower() in hashlib.algorithms_guaranteed:
        digest = hashlib.new(algorithm.lower(), content).digest()
        if stated.lower() != digest.hex() and stated.upper() != b32encode(digest).decode():
            raise ValueError(f"{headers.get('warc-record-id')} doesn't have its stated digest ({name})")


def record_bytes(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One page as a compressed record."""
    block = b"HTTP/1.1 200 OK\r\n" + _lines({"Content-Type": "text/html; charset=utf-8", "Content-Length": str(len(payload))}) + b"\r\n"
    headers = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{page_id}>", "WARC-Date": date}
    if url:
        headers["WARC-Target-URI"] = quote(url, safe="%/:=&?~#+!$,;'@()*[]")
    if refers_to is None:
        block += payload
    else:
        headers |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": _PROFILE}
    headers |= {"WARC-Payload-Digest": f"sha256:{digest}", "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
                "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    packer = zlib.compressobj(wbits=31)
    return packer.compress(b"WARC/1.1\r\n" + _lines(headers) + b"\r\n" + block + _END) + packer.flush()


def read_records(stream) -> Iterator[Record]:
    """Records of an archive in order, with at most one record and one read in memory.

    Any archive with one gzip member a record will do, whatever wrote it and whatever its record types.
    Raises ValueError where the archive is cut off or a length or digest doesn't match.
    """
    unread = stream.read(READ_BYTES)
    while unread:
        member, content = zlib.decompressobj(wbits=31), bytearray()
        while not member.eof:
            if not unread:
                raise ValueError("the archive ends inside a record")
            content += member.decompress(unread)
            unread = member.unused_data or stream.read(READ_BYTES)
        head, _, rest = bytes(content).partition(_END)
        headers = _parsed(head)
        length = int(headers["content-length"])
        block = rest[:length]
        if rest[length:] != _END:
            raise ValueError(f"{headers.get('warc-record-id')} doesn't have its stated length")
        _check(headers, "warc-block-digest", block)
        http, payload = {}, block
        if headers.get("content-type", "").startswith("application/http"):
            lines, _, payload = block.partition(_END)
            http = _parsed(lines)
        if headers.get("warc-type") == "revisit":
            payload = None
        else:
            _check(headers, "warc-payload-digest", payload)
        yield Record(headers, http, payload)


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url",
                   html_column: str = "html") -> DataFrame:
    """Write every page to archives in ``folder`` and return their paths (column ``path``).

    ``folder`` must be one that all executors and the driver share.  Of the pages with
    equal payloads of at least 100 bytes, the one with the smallest id is a response
    and the others revisit it.  A null page has an empty payload; a null URL is left
    out.  Ids must be whole numbers; pages without an id are left out, as nothing could
    refer to them, and rows that repeat an id are written once each.  Each attempt of a task writes a file of its own, and
    only the files of finished tasks are returned.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col(id_column).cast("long").alias("id"), F.col(url_column).alias("url"),
                        F.coalesce(F.col(html_column), F.lit("")).cast("binary").alias("payload")).where("id is not null")
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    long = rows.where(F.octet_length("payload") >= LEAST_REVISIT).select("id", "digest")
    shared = long.groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    revisits = long.join(shared, "digest").where("id > first").select("id", "first").distinct()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch = next(batches, None)
        if batch is None:
            return
        system, inner = _open(folder)
        name = f"pages-{uuid4().hex}.warc.gz"
        system.create_dir(inner, recursive=True)
        with system.open_output_stream(f"{inner}/{name}", compression=None) as out:
            while batch is not None:
                for row in zip(*(batch[c] for c in ("id", "url", "payload", "digest", "first")), strict=True):
                    out.write(record_bytes(*(x.as_py() for x in row), date))
                batch = next(batches, None)
        yield pa.record_batch({"path": [f"{folder}/{name}"]})

    return rows.join(revisits, "id", "left").select("id", "url", "payload", "digest", "first").mapInArrow(write, "path string").checkpoint()


def read_archives(paths: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of the archives in the column ``path``, each archive read by one task from start to end.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_bytes``,
    ``payload_digest`` (SHA-256), ``record_id`` and, on request, ``payload`` (null for revisits).
    Page ids are null in archives that this module didn't write.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch["path"].to_pylist()):
            folder, _, name = path.rpartition("/")
            system, inner = _open(folder)
            with system.open_input_stream(f"{inner}/{name}", compression=None) as stream:
                rows: list[dict] = []
                for record in read_records(stream):
                    rows.append(_row(record) | ({"payload": record.payload} if payloads else {}))
                    if len(rows) == 200:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    fields = [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
              ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_id", pa.string())] + [("payload", pa.binary())] * payloads
    schema = pa.schema(fields)
    return paths.select("path").mapInArrow(
        read, "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, record_id string"
        + ", payload binary" * payloads)


def _page(record_id: str | None) -> int | None:
    own = re.fullmatch(r"<urn:page:(-?\d+)>", record_id or "")
    return int(own[1]) if own else None


def _row(record: Record) -> dict:
    algorithm, _, digest = record.headers.get("warc-payload-digest", "").partition(":")
    if algorithm != "sha256":
        digest = hashlib.sha256(record.payload).hexdigest() if record.payload is not None else None
    length = record.http.get("content-length", "") if record.payload is None else len(record.payload)
    return {"page_id": _page(record.headers.get("warc-record-id")), "url": record.headers.get("warc-target-uri"),
            "record_type": record.headers.get("warc-type"), "refers_to": _page(record.headers.get("warc-refers-to")),
            "payload_bytes": int(length) if str(length).isdigit() else None, "payload_digest": digest, "record_id": record.headers.get("warc-record-id")}
