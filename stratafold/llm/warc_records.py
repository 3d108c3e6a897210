"""Serialization and parsing of WARC 1.1 (ISO 28500) records, one gzip member per record."""

from __future__ import annotations

import base64
import gzip
import hashlib
import string
import uuid
from collections.abc import Mapping
from typing import NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BLANK_LINE = b"\r\n\r\n"

# Compresses nearly as well as the highest level in a fraction of the time.
_GZIP_LEVEL = 3


class WarcRecord(NamedTuple):
    """A captured page. A revisit has an empty payload but keeps the full payload's digest."""

    page_id: int | None
    record_type: str
    refers_to: int | None
    payload_digest: str
    payload: bytes


def digest(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest conventionally used in web archives."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def build_warcinfo_member(file_name: str, date: str) -> bytes:
    """Build the ``warcinfo`` record that starts an archive file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        headers, b"software: stratafold\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_member(
    record: WarcRecord, url: str | None, date: str, archive_id: uuid.UUID
) -> bytes:
    """Serialize a response with the full payload, or a revisit with only the HTTP headers.

    Record ids are derived from the archive id, page id and digest, so a revisit can reference a
    response written by another task. Two extension headers store the page ids themselves.
    """

    def make_record_id(page_id: int | None) -> str:
        name = f"{page_id} {record.payload_digest}"
        return f"<{(uuid.uuid4() if page_id is None else uuid.uuid5(archive_id, name)).urn}>"

    headers = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": make_record_id(record.page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{record.payload_digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": record.page_id,
    }
    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(record.payload)}\r\n\r\n"
    ).encode()
    if record.record_type == RESPONSE:
        return _build_gzip_member(headers, http_headers + record.payload)
    headers["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
    headers["WARC-Truncated"] = "length"
    headers["WARC-Refers-To"] = make_record_id(record.refers_to)
    headers["Refers-To-Page-ID"] = record.refers_to
    return _build_gzip_member(headers, http_headers)


def parse_member(member: bytes) -> WarcRecord:
    """Parse a gzip member from :func:`build_page_member`. Raises an error if it is corrupt."""
    header_bytes, _, body = gzip.decompress(member).partition(_BLANK_LINE)
    headers = dict(
        line.split(": ", 1) for line in header_bytes.decode().split("\r\n")[1:]
    )
    payload = body[: int(headers["Content-Length"])].partition(_BLANK_LINE)[2]
    expected_digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    if headers["WARC-Type"] == RESPONSE and digest(payload) != expected_digest:
        raise ValueError(
            f"the payload of {headers['WARC-Record-ID']} does not match its digest"
        )
    page_id, refers_to = (
        int(headers[name]) if name in headers else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return WarcRecord(
        page_id, headers["WARC-Type"], refers_to, expected_digest, payload
    )


def _build_gzip_member(headers: Mapping[str, object], block: bytes) -> bytes:
    headers = {
        **headers,
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Length": len(block),
    }
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    header_bytes = "\r\n".join(["WARC/1.1", *lines]).encode()
    return gzip.compress(
        b"".join([header_bytes, _BLANK_LINE, block, _BLANK_LINE]), _GZIP_LEVEL, mtime=0
    )
