"""Serialize and parse individual WARC records (ISO 28500)."""

import base64
import hashlib
import string
import uuid
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:blank"


class Record(NamedTuple):
    """A parsed WARC record. A revisit has no ``payload``; its size and digest describe the original payload."""

    record_id: str | None
    record_type: str | None
    url: str | None
    date: str | None
    page_id: int | None
    refers_to: int | None
    payload_bytes: int | None
    payload_digest: str | None
    payload: bytes | None


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def target_uri(url: str | None) -> str:
    """Percent-encode any characters in the URL that could break a header line."""
    return quote(url, safe=string.punctuation) if url else _PLACEHOLDER_URL


def _record_id(page_id: int | None, digest: str) -> str:
    record_uuid = (
        uuid.uuid4()
        if page_id is None
        else uuid.uuid5(uuid.NAMESPACE_OID, f"{page_id} {digest}")
    )
    return f"<urn:uuid:{record_uuid}>"


def format_record(
    page_id: int | None,
    uri: str,
    date: str,
    payload: bytes,
    digest: str,
    refers_to: int | None,
) -> bytes:
    """Serialize a response record, or a revisit of page ``refers_to``. Page IDs are stored in extension fields."""
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http_head.encode() + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        original_id = _record_id(refers_to, digest)
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original_id,
            "Refers-To-Page-ID": refers_to,
        }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n"


def _parse_headers(lines: list[bytes]) -> dict[str, str]:
    pairs = (line.decode(errors="replace").partition(":") for line in lines)
    return {name.lower(): value.strip() for name, _, value in pairs}


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None


def _build_record(fields: dict[str, str], block: bytes) -> Record:
    http_head, payload = b"", block
    if fields.get("content-type", "").startswith("application/http"):
        http_head, _, payload = block.partition(b"\r\n\r\n")
    if fields.get("warc-type") == "revisit":
        size = _parse_int(_parse_headers(http_head.splitlines()).get("content-length"))
        content = (
            size,
            fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
            None,
        )
    else:
        content = len(payload), payload_digest(payload), payload
    metadata = (
        fields.get(name)
        for name in ("warc-record-id", "warc-type", "warc-target-uri", "warc-date")
    )
    return Record(
        *metadata,
        _parse_int(fields.get("page-id")),
        _parse_int(fields.get("refers-to-page-id")),
        *content,
    )


def parse_records(stream: BinaryIO) -> Iterator[Record]:
    """Lazily parse records from an uncompressed stream. Payloads are returned as stored, with recomputed digests."""
    for line in stream:
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {line[:40]!r}")
        fields = _parse_headers(
            list(iter(lambda: stream.readline().rstrip(b"\r\n"), b""))
        )
        length = _parse_int(fields.get("content-length"))
        if length is None or len(block := stream.read(max(length, 0))) != length:
            raise ValueError(f"the record {fields.get('warc-record-id')} is cut off")
        yield _build_record(fields, block)
