"""Derived web-archive records: metadata and plain text from HTTP responses.

Each response record gives a metadata record, with the response's own header
fields and what was learned about the page, and a conversion record, with its
plain text. Both name the response in
WARC-Refers-To and repeat its target, date and payload digest; their own blocks
carry digests of their own.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

SCRIPTS = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
BREAKS = re.compile(r"<(?:/?(?:p|div|br|li|ul|ol|tr|table|h[1-6]|article|section|nav|header|footer|blockquote|pre)\b)[^>]*>", re.I)
TAGS = re.compile(r"</?[A-Za-z!][^>]*>")
BLANKS = re.compile(r"[^\S\n]+")
LINES = re.compile(r" ?\n[ \n]*")
TITLE = re.compile(r"<title\b[^>]*>(.*?)</title\s*>", re.S | re.I)
LANGUAGE = re.compile(r"<html\b[^>]*\blang\s*=\s*[\"']?([\w-]+)", re.I)
FOLDS = re.compile(r"\r\n[ \t]+")  # a header field that goes on in the next line
CHUNK = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
PIECE = 1 << 16  # bytes decompressed at a time
CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w-]+)", re.I)

SCHEMA = ("record_id string, type string, refers_to string, target_uri string, date string, "
          "headers map<string,string>, block binary")


def digest(data: bytes) -> str:
    """SHA-1 in Base32, as web archives label it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def plain_text(page: str) -> str:
    """The readable text of an HTML page: one line per block, entities resolved.

    The title is left out. Nothing else in a head is readable, and where a head
    has no end tag, or text of the body in it, that text stays.
    """
    text = TITLE.sub(" ", SCRIPTS.sub(" ", page), count=1)
    text = TAGS.sub("", BREAKS.sub("\n", text))
    return LINES.sub("\n", BLANKS.sub(" ", html.unescape(text))).strip()


def split_message(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, header fields (lower-case names, repeated ones too) and body
    of an HTTP message. A block without a blank line is all header."""
    head, _, body = block.partition(b"\r\n\r\n")
    status, *lines = FOLDS.sub(" ", head.decode("latin-1")).split("\r\n")
    fields = (line.partition(":") for line in lines if ":" in line)
    return status, [(name.strip().lower(), value.strip()) for name, _, value in fields], body


def unchunked(body: bytes) -> bytes:
    """A body without the marks of chunked transfer. One cut short gives what is
    there; one that was stored without chunks stays as it is."""
    parts, at = [], 0
    while size := CHUNK.match(body, at):
        length = int(size.group(1), 16)
        if not length:
            return b"".join(parts)
        parts.append(body[size.end():size.end() + length])
        at = size.end() + length
        at += 2 * (body[at:at + 2] == b"\r\n")
    return b"".join([*parts, body[at:]])


def _inflated(body: bytes, bits: int) -> bytes:
    parts = []
    while body:  # a gzip body may have several members
        member = zlib.decompressobj(bits)
        try:
            for start in range(0, len(body), PIECE):
                parts.append(member.decompress(body[start:start + PIECE]))
                if member.eof:
                    break
        except zlib.error:
            break
        if not member.eof:
            break
        body = member.unused_data + body[start + PIECE:]
    return b"".join(parts)


def _streamed(body: bytes, codec: str) -> bytes:
    parts = []
    try:
        with pa.input_stream(pa.BufferReader(body), compression=codec) as stream:
            while part := stream.read(PIECE):
                parts.append(part)
    except OSError:  # cut short or damaged: what came before it counts
        pass
    return b"".join(parts)


def uncoded(body: bytes, fields: list[tuple[str, str]]) -> bytes:
    """A body without the transfer and content codings that its header names, the
    last applied first. A coding that is unknown or was undone before storing
    changes nothing."""
    codings = [coding.strip().lower() for wanted in ("content-encoding", "transfer-encoding")
               for name, value in fields if name == wanted for coding in value.split(",")]
    for coding in reversed(codings):
        if coding == "chunked":
            body = unchunked(body)
        elif coding in ("gzip", "x-gzip"):
            body = _inflated(body, 31) or body
        elif coding == "deflate":  # with or without the zlib header
            body = _inflated(body, 15) or _inflated(body, -15) or body
        elif coding in ("br", "zstd"):
            body = _streamed(body, {"br": "brotli"}.get(coding, coding)) or body
    return body


def decoded(body: bytes, content_type: str) -> str:
    """A body as text, by the charset of its header or else of its first bytes."""
    found = CHARSET.search(content_type) or CHARSET.search(body[:1024].decode("latin-1"))
    try:
        return body.decode(found.group(1) if found else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def derive(record_id: str, uri: str | None, date: str | None, headers: dict[str, str], block: bytes) -> Iterator[tuple]:
    """The metadata and the conversion record of one response."""
    status, fields, body = split_message(block)
    page = decoded(uncoded(body, fields), dict(reversed(fields)).get("content-type", ""))
    title, language = TITLE.search(SCRIPTS.sub(" ", page)), LANGUAGE.search(page)
    text = plain_text(page)
    facts = [
        ("http-status", (status.split(" ") + [""])[1]), ("source-length", str(len(body))), ("text-length", str(len(text))),
        ("title", plain_text(title.group(1)) if title else ""), ("language", language.group(1) if language else "")]
    kept = [*((f"source-{k}", v) for k, v in fields), *((f"record-{k.lower()}", v or "") for k, v in headers.items())]
    about = "".join(f"{k}: {' '.join(v.split())}\r\n" for k, v in [*(fact for fact in facts if fact[1]), *kept])
    source = headers.get("WARC-Payload-Digest") or digest(body)
    for kind, mime, content in (("metadata", "application/warc-fields", about), ("conversion", "text/plain", text)):
        data = content.encode("utf-8", "replace")
        own = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_id} {kind}')}>"
        named = {"WARC-Type": kind, "WARC-Record-ID": own, "WARC-Refers-To": record_id, "WARC-Target-URI": uri,
                 "WARC-Date": date, "WARC-Source-Payload-Digest": source, "WARC-Block-Digest": digest(data),
                 "Content-Type": mime, "Content-Length": str(len(data))}
        if "WARC-Warcinfo-ID" in headers:
            named["WARC-Warcinfo-ID"] = headers["WARC-Warcinfo-ID"]
        yield own, kind, record_id, uri, date, [(k, v) for k, v in named.items() if v is not None], data


def derived_records(responses: DataFrame) -> DataFrame:
    """Two records for each row of ``responses``: record_id, target_uri, date,
    headers (map) and block (the HTTP message as bytes).

    Identifiers follow from the response's own, so a repeated run gives equal
    records. Rows without an identifier cannot be referred to and give none; a
    null block counts as empty. Repeated rows repeat their records.
    """
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text = pa.string()
        types = (text, text, text, text, text, pa.map_(text, text), pa.binary())
        names = ["record_id", "type", "refers_to", "target_uri", "date", "headers", "block"]
        for batch in batches:
            for start in range(0, batch.num_rows, 256):  # a part of the batch at a time bounds the memory
                rows = [out for row in batch.slice(start, 256).to_pylist()
                        for out in derive(row["record_id"], row["target_uri"], row["date"], dict(row["headers"] or ()), row["block"] or b"")]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    whole = responses.where("record_id is not null").select("record_id", "target_uri", "date", "headers", "block")
    return whole.mapInArrow(convert, SCHEMA)


def record_bytes(headers: dict[str, str], block: bytes) -> bytes:
    """A record as it stands in a WARC file."""
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"
