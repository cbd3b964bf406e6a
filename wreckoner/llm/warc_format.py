"""Serialize and parse individual records in the WARC 1.1 format (ISO 28500)."""

from __future__ import annotations

import gzip
import hashlib
import io
import re
from collections.abc import Iterator, Mapping
from urllib.parse import quote

RESPONSE = "response"
REVISIT = "revisit"

# Maps record fields to WARC headers. Page-ID is this library's own extension.
_HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "captured_at": "WARC-Date",
    "url": "WARC-Target-URI",
    "page_id": "Page-ID",
    "original_id": "WARC-Refers-To",
    "original_url": "WARC-Refers-To-Target-URI",
    "original_captured_at": "WARC-Refers-To-Date",
}
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:blank"
_UNSAFE_HEADER_PATTERN = re.compile(r"[\x00-\x20\x7f]")
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"


def format_record(record: Mapping) -> bytes:
    """Serialize a record with newly generated headers.

    A revisit includes the HTTP headers of its response but no payload.
    """
    block = _HTTP_HEADER_TEMPLATE.format(record["payload_bytes"]).encode() + (
        record["payload"] or b""
    )
    fields = {**record, "url": record["url"] or _PLACEHOLDER_URL}
    headers = {
        **{header: fields[field] for field, header in _HEADERS.items()},
        "WARC-Profile": _REVISIT_PROFILE if record["record_type"] == REVISIT else None,
        "WARC-Payload-Digest": f"sha256:{record['payload_digest']}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        f"{header}: {_UNSAFE_HEADER_PATTERN.sub(lambda match: quote(match[0]), str(value))}\r\n"
        for header, value in headers.items()
        if value is not None
    ]
    return f"WARC/1.1\r\n{''.join(lines)}\r\n".encode() + block + b"\r\n\r\n"


def parse_archive(content: bytes) -> Iterator[dict]:
    """Yield the responses and revisits in a plain or gzipped archive, skipping other record types.

    A response's size and digest are computed from its payload, while ``stated_digest`` is the
    lowercased digest header, regardless of algorithm. Raises ``ValueError`` if the archive is
    truncated or a payload doesn't match its SHA-256 header.
    """
    for headers, block in _split_records(content):
        record = {
            field: headers.get(header.lower()) for field, header in _HEADERS.items()
        }
        if record["record_type"] not in (RESPONSE, REVISIT):
            continue
        record["stated_digest"] = headers.get("warc-payload-digest", "").lower() or None
        sha256_match = re.fullmatch(
            "sha256:([0-9a-f]{64})", record["stated_digest"] or ""
        )
        record["payload_digest"] = sha256_match and sha256_match[1]
        record["page_id"] = int(record["page_id"]) if record["page_id"] else None
        record["url"] = None if record["url"] == _PLACEHOLDER_URL else record["url"]
        if record["record_type"] == RESPONSE:
            is_http = headers.get("content-type", "").startswith("application/http")
            payload = (
                _HEADER_END_PATTERN.split(block, maxsplit=1)[-1] if is_http else block
            )
            digest = hashlib.sha256(payload).hexdigest()
            if record["payload_digest"] not in (None, digest):
                raise ValueError(
                    f"the payload of {record['record_id']} contradicts its digest"
                )
            record |= {
                "payload": payload,
                "payload_bytes": len(payload),
                "payload_digest": digest,
            }
        yield record


def _split_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    stream = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    for version_line in filter(bytes.strip, stream):
        if not version_line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {version_line[:40]!r}")
        headers = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.partition(b":")
            headers[name.decode().lower()] = value.strip().decode(errors="replace")
        length = int(headers.get("content-length", -1))
        block = stream.read(max(length, 0))
        if len(block) != length:
            raise ValueError("the archive ends inside a record")
        yield headers, block
