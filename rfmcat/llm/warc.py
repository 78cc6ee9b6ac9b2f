"""Metadata and plain-text records derived from web-archive responses.

For each response, a ``metadata`` record keeps what was said about the page (its
HTTP headers, its title and links) and a ``conversion`` record its plain text.
Both name the response in WARC-Refers-To and repeat its target, date and payload
digest, so they can be stored apart from it.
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

OUTPUT = (
    "refers_to string, record_id string, warc_type string, target_uri string, warc_date string, "
    "content_type string, block_digest string, source_digest string, content string, record binary"
)

_HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|title)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
#: A head may lack its end tag; then the body ends it.
_HEAD = re.compile(r"<head\b(?:(?!<head\b).)*?(?:</head\s*>|(?=<body\b))", re.S | re.I)
_BREAK = re.compile(r"</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|footer|form|h[1-6]|header|hr|li|main|nav|ol|p|pre|section|table|td|th|tr|ul)\b[^>]*>", re.I)
_TAG = re.compile(r"</?[a-zA-Z!?][^>]*>")
_TITLE = re.compile(r"<title\b[^>]*>(.*?)</title\s*>", re.S | re.I)
_LINK = re.compile(r"""<a\b[^>]*?\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)

_CHUNK = re.compile(rb"([0-9a-fA-F]{1,8})[^\r\n]{0,200}\r\n")
_TEXT = re.compile(r"text/|application/(?:[\w.-]+\+)?(?:xml|json|xhtml)")


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def plain_text(page: str) -> str:
    """The visible text of an HTML page, one block a line."""
    page = _BREAK.sub("\n", _HEAD.sub(" ", _HIDDEN.sub(" ", page)))
    lines = (" ".join(line.split()) for line in html.unescape(_TAG.sub("", page)).split("\n"))
    return "\n".join(line for line in lines if line)


def one_line(value: str) -> str:
    """A header value without line breaks, which would end the header."""
    return " ".join(value.split())


def build_record(headers: list[tuple[str, str | None]], block: bytes) -> bytes:
    """A WARC/1.0 record; headers without a value are left out."""
    lines = [f"{name}: {one_line(value)}" for name, value in [*headers, ("Content-Length", str(len(block)))] if value]
    return "\r\n".join(["WARC/1.0", *lines, "", ""]).encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and block of one record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return headers, rest[: int(headers["Content-Length"])]


def split_response(block: bytes) -> tuple[list[tuple[str, str]], bytes]:
    """HTTP headers and payload of a response block; a block without a status line is all payload."""
    if not block.startswith(b"HTTP/"):
        return [], block
    head, _, payload = block.partition(b"\r\n\r\n")
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return [(name.strip(), value.strip()) for name, colon, value in (line.partition(":") for line in lines) if colon], payload


def _header(headers: list[tuple[str, str]], wanted: str) -> str:
    return next((value for name, value in headers if name.lower() == wanted), "")


def unchunked(payload: bytes) -> bytes:
    """The body of a chunked transfer, as far as it is sound; other payloads as they are."""
    parts, at = [], 0
    while found := _CHUNK.match(payload, at):
        size = int(found[1], 16)
        parts.append(payload[found.end() : found.end() + size])
        at = found.end() + size + 2
        if not size:
            break
    return b"".join(parts) if parts else payload


def body(headers: list[tuple[str, str]], payload: bytes) -> bytes | None:
    """The payload without its transfer and content encodings; None if one is unknown.

    A damaged body is taken as far as it can be read.  Some archives store bodies
    decoded, but keep the headers; those are taken as they are.
    """
    if "chunked" in _header(headers, "transfer-encoding").lower():
        payload = unchunked(payload)
    for coding in reversed(_header(headers, "content-encoding").lower().replace(" ", "").split(",")):
        if coding in ("", "identity"):
            continue
        if coding not in ("gzip", "x-gzip", "deflate"):
            return None
        zipped = payload[:2] == b"\x1f\x8b" or payload[:1] == b"\x78"
        if not zipped and coding != "deflate":
            continue
        reader, parts = zlib.decompressobj(47 if zipped else -15), []
        try:
            for at in range(0, len(payload), 1 << 16):
                parts.append(reader.decompress(payload[at : at + (1 << 16)]))
        except zlib.error:
            if not parts:
                continue
        payload = b"".join(parts)
    return payload


def readable(headers: list[tuple[str, str]], payload: bytes) -> tuple[str, bool] | None:
    """Text of a response and whether it is marked up; None for images, documents
    and other content that is no text."""
    content = body(headers, payload)
    kind = _header(headers, "content-type").partition(";")[0].strip().lower()
    if content is None or (kind and not _TEXT.match(kind)) or (not kind and b"\0" in content[:1024]):
        return None
    charset = re.search(r"charset=[\"']?([\w-]+)", _header(headers, "content-type"), re.I)
    try:
        page = content.decode(charset[1] if charset else "utf-8", "replace")
    except (LookupError, ValueError):  # an unknown character set, or one that is no text encoding
        page = content.decode("utf-8", "replace")
    return page, "html" in kind or "xml" in kind or not kind


def _derive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        [(name, pa.binary() if name == "record" else pa.string()) for name in re.findall(r"(\w+) (?:string|binary)", OUTPUT)]
    )
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            rows = []
            for response in batch.slice(start, 500).to_pylist():
                http, payload = split_response(response["block"] or b"")
                text = readable(http, payload)
                page = text[0] if text and text[1] else ""
                title = _TITLE.search(page)
                links = ["".join(found) for found in _LINK.findall(page)]
                fields = [f"http-header-{one_line(n).lower()}: {one_line(v)}" for n, v in http]
                fields += [f"title: {one_line(html.unescape(title[1]))}"] if title else []
                fields += [f"outlink: {one_line(html.unescape(link))}" for link in links]
                source = response["payload_digest"] or digest(payload)
                derived = [("metadata", "application/warc-fields", "".join(f"{line}\r\n" for line in fields))]
                if text:
                    derived.append(("conversion", "text/plain; charset=UTF-8", plain_text(page) if text[1] else text[0]))
                for kind, content_type, content in derived:
                    block = content.encode("utf-8", "replace")
                    # The same response always gives the same ids, so a repeated task repeats its records.
                    name = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {response["record_id"]} {response["target_uri"]}')}>"
                    record = build_record(
                        [
                            ("WARC-Type", kind),
                            ("WARC-Record-ID", name),
                            ("WARC-Refers-To", response["record_id"]),
                            ("WARC-Refers-To-Payload-Digest", source),
                            ("WARC-Target-URI", response["target_uri"]),
                            ("WARC-Date", response["warc_date"]),
                            ("WARC-Block-Digest", digest(block)),
                            ("Content-Type", content_type),
                        ],
                        block,
                    )
                    rows.append(
                        (response["record_id"], name, kind, response["target_uri"], response["warc_date"], content_type, digest(block), source, block.decode(), record)
                    )
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def derived_records(responses: DataFrame) -> DataFrame:
    """The ``metadata`` record of each response, and the ``conversion`` record of those with text.

    ``responses`` has ``record_id``, ``target_uri``, ``warc_date``,
    ``payload_digest`` (strings) and ``block`` (the HTTP response, binary).  NULL
    headers are left out of the records, a NULL block is an empty page, and a
    missing payload digest is computed.  Chunked and compressed bodies are decoded.
    An unknown character set counts as UTF-8, and bytes that the character set does
    not allow become U+FFFD.  Images and other content that is no text have no
    conversion record.  Repeated responses give repeated records with
    the same ids; other columns are ignored.  An empty table
    gives no rows.
    """
    columns = ["record_id", "target_uri", "warc_date", "payload_digest", "block"]
    return responses.select(*columns).mapInArrow(_derive, OUTPUT)
