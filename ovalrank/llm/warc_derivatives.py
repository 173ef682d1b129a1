"""Metadata and plain-text records for the responses of a web archive (WARC 1.0)."""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame

_HIDDEN = re.compile(r"<!--.*?-->|<(script|style|head|noscript)\b.*?</\1\s*>", re.S | re.I)
_BREAK = re.compile(r"</?(?:p|div|br|li|ul|ol|h[1-6]|tr|table|article|section|nav|header|footer|title)\b[^>]*>", re.I)
_TAG = re.compile(r"<[^>]*>")
_CHARSET = re.compile(rb"charset=[\"']?([\w-]+)", re.I)

SCHEMA = ("record_type string, record_id string, refers_to string, target_uri string, warc_date string, "
          "source_digest string, block_digest string, content string, record binary")


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def page_text(page: str) -> str:
    """Visible text of an HTML page, one line per block, without blank lines."""
    text = html.unescape(_TAG.sub("", _BREAK.sub("\n", _HIDDEN.sub(" ", page))))
    return "\n".join(line for line in (" ".join(x.split()) for x in text.split("\n")) if line)


def headers(block: bytes) -> list[tuple[str, str]]:
    """Fields of a header block in their order, names in lower case; the first line is no field.

    Repeated fields all stay. A line that starts with white space continues the one before.
    """
    try:
        text = block.decode()
    except UnicodeDecodeError:
        text = block.decode("latin-1")
    lines = re.sub(r"\r\n[ \t]+", " ", text).split("\r\n")[1:]
    return [(name.strip().lower(), value.strip()) for name, colon, value in (line.partition(":") for line in lines) if colon]


def unchunked(body: bytes) -> bytes:
    """A body without the marks of chunked transfer; as it is if it has none. A body cut short gives what is there."""
    parts, at = [], 0
    while at < len(body):
        end = body.find(b"\r\n", at)
        size = re.fullmatch(rb"([0-9a-fA-F]+)[ \t]*(?:;.*)?", body[at:end] if end >= 0 else b"", re.S)
        if not size:
            return b"".join(parts) if parts else body
        length = int(size[1], 16)
        if not length:
            break
        parts.append(body[end + 2:end + 2 + length])
        at = end + 2 + length + 2
    return b"".join(parts)


def _inflated(data: bytes, kind: int) -> bytes:
    """Content of zlib data of a kind (``wbits``), also of several members in a row or cut short."""
    parts = []
    while data:
        stream = zlib.decompressobj(kind)
        try:
            for at in range(0, len(data), 1 << 16):
                parts.append(stream.decompress(data[at:at + (1 << 16)]))
                if stream.eof:
                    break
        except zlib.error:
            break
        data = stream.unused_data + data[at + (1 << 16):] if stream.eof else b""
    return b"".join(parts)


def uncompressed(body: bytes, coding: str) -> bytes:
    """A body without one content coding; as it is if it does not have that coding after all."""
    if coding in ("gzip", "x-gzip"):
        return _inflated(body, 31) if body.startswith(b"\x1f\x8b") else body
    if coding == "deflate":
        return _inflated(body, 15) or _inflated(body, -15) or body
    if coding in ("br", "zstd"):
        parts = []
        try:
            with pa.CompressedInputStream(pa.BufferReader(body), "brotli" if coding == "br" else coding) as stream:
                while part := stream.read(1 << 16):
                    parts.append(part)
        except OSError:
            pass
        return b"".join(parts) or body
    return body


def _codings(fields: list[tuple[str, str]], name: str) -> list[str]:
    return [c.strip().lower() for k, v in fields if k == name for c in v.split(",")]


def _record(kind: str, source: dict[str, str], content_type: str, content: str, payload_digest: str) -> tuple:
    refers_to, uri, date = source.get("warc-record-id", ""), source.get("warc-target-uri", ""), source.get("warc-date", "")
    block = content.encode("utf-8", "replace")
    name = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, kind + ' ' + refers_to)}>"
    fields = [("WARC-Type", kind), ("WARC-Record-ID", name), ("WARC-Refers-To", refers_to), ("WARC-Target-URI", uri), ("WARC-Date", date),
              ("WARC-Block-Digest", digest(block)), ("Content-Type", content_type), ("Content-Length", str(len(block)))]
    head = "WARC/1.0\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields if v) + "\r\n"
    return kind, name, refers_to, uri, date, payload_digest, digest(block), content, head.encode() + block + b"\r\n\r\n"


def derive(record: bytes) -> list[tuple]:
    """The metadata and conversion record of a response record; none for other types or broken records."""
    head, _, body = record.partition(b"\r\n\r\n")
    fields = headers(head)
    source = dict(reversed(fields))
    if not head.startswith(b"WARC/") or source.get("warc-type") != "response" or not source.get("content-length", "").isdigit():
        return []
    block = body[:int(source["content-length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    http_fields = headers(http)
    if "chunked" in _codings(http_fields, "transfer-encoding"):
        payload = unchunked(payload)
    plain = payload
    for coding in reversed(_codings(http_fields, "content-encoding")):
        plain = uncompressed(plain, coding)
    charset = _CHARSET.search(http) or _CHARSET.search(plain[:1024])
    try:
        page = plain.decode(charset[1].decode() if charset else "utf-8", "replace")
    except LookupError:
        page = plain.decode("utf-8", "replace")
    payload_digest = source.get("warc-payload-digest") or digest(payload)
    known = [("payload-digest", payload_digest), ("block-digest", source.get("warc-block-digest") or digest(block)),
             *((k if k.startswith("warc-") else "warc-" + k, v) for k, v in fields),
             ("status-line", http.partition(b"\r\n")[0].decode("latin-1")), *http_fields]
    about = "".join(f"source-{k}: {v}\r\n" for k, v in known)
    return [_record("metadata", source, "application/warc-fields", about, payload_digest),
            _record("conversion", source, "text/plain; charset=utf-8", page_text(page), payload_digest)]


def build_derivatives(responses: DataFrame, record_col: str = "record") -> DataFrame:
    """Two linked WARC records for every response record of a column of whole records.

    The metadata record keeps both digests of the source, all of its WARC fields (as
    ``source-warc-...``), its status line and all of its HTTP headers. A digest that the source
    lacks is computed. The conversion record has the visible text, with chunked transfer and the
    content codings gzip, deflate, br and zstd undone. Both refer to the source's record id, and their own
    ids follow from it, so a rerun gives the same records. Null and empty records, records of
    other types and records without a length give none. Other columns are ignored.
    """
    names = [field.split()[0] for field in SCHEMA.split(", ")]

    def run(batches):
        for batch in batches:
            for start in range(0, len(batch), 500):
                rows = [row for record in batch.column(0).slice(start, 500).to_pylist() for row in derive(record or b"")]
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.binary() if name == "record" else pa.string())
                                                  for i, name in enumerate(names)], names)

    return responses.select(record_col).mapInArrow(run, SCHEMA)
