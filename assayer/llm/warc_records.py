"""Serialize and parse WARC 1.1 response and revisit records (ISO 28500)."""

import base64
import hashlib
import uuid
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

_VERSION = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"
# The standard WARC profile for revisits whose payload is identical to another record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Reserved URI characters (RFC 3986), plus "%" to avoid double-encoding.
_URI_SAFE_CHARS = ":/?#[]@!$&'()*+,;=%"


class CorruptArchiveError(ValueError):
    """Raised when an archive does not match its declared lengths, digests or manifest."""


class Page(NamedTuple):
    """The ID and URL that identify a page in an archive."""

    page_id: int | None
    url: str | None


class Record(NamedTuple):
    """A parsed WARC record. The length and digest describe the full payload, even for a revisit."""

    page_id: int | None
    url: str
    record_id: str
    record_type: str
    refers_to: int | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


def serialize_record(
    page: Page, payload: bytes, original: Page | None, duplicate_index: int, date: str
) -> bytes:
    """Serialize a response record, or a revisit of ``original``, generating all headers and digests.

    ``duplicate_index`` is the number of earlier records with the same page and payload, and keeps
    record IDs unique.
    """
    digest = _digest(payload)
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = (
        b"HTTP/1.1 200 OK\r\n"
        + _serialize_headers(http_headers)
        + (b"" if original else payload)
    )
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest, duplicate_index),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Block-Digest": _digest(block),
        "WARC-Payload-Digest": digest,
        "Page-ID": page.page_id,
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest, 0),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original.page_id,
        }
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _VERSION + _serialize_headers(headers) + block + _BLANK_LINE


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Lazily parse records produced by :func:`serialize_record` and validate their digests."""
    while version := stream.readline():
        if version != _VERSION:
            raise CorruptArchiveError(f"A record starts with {version[:40]!r}")
        header_lines = []
        while line := stream.readline().rstrip(b"\r\n"):
            header_lines.append(line)
        headers = _parse_headers(header_lines)
        block = stream.read(int(headers["Content-Length"]))
        http_headers, _, payload = block.partition(_BLANK_LINE)
        is_response = headers["WARC-Type"] == "response"
        digest = headers["WARC-Payload-Digest"]
        if (
            stream.read(len(_BLANK_LINE)) != _BLANK_LINE
            or _digest(block) != headers["WARC-Block-Digest"]
            or (is_response and _digest(payload) != digest)
        ):
            raise CorruptArchiveError(
                f"Record {headers['WARC-Record-ID']} fails its checks"
            )
        page_id, refers_to = (
            int(headers[name]) if name in headers else None
            for name in ("Page-ID", "Refers-To-Page-ID")
        )
        yield Record(
            page_id,
            headers["WARC-Target-URI"],
            headers["WARC-Record-ID"],
            headers["WARC-Type"],
            refers_to,
            int(_parse_headers(http_headers.split(b"\r\n")[1:])["Content-Length"]),
            base64.b32decode(digest.removeprefix("sha1:")).hex(),
            payload if is_response else None,
        )


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record_id(page: Page, digest: str, duplicate_index: int) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page.page_id} {digest} {duplicate_index}').urn}>"


def _target_uri(page: Page) -> str:
    return quote(page.url, _URI_SAFE_CHARS) if page.url else "about:blank"


def _serialize_headers(headers: dict[str, object]) -> bytes:
    lines = (
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return ("".join(lines) + "\r\n").encode()


def _parse_headers(lines: list[bytes]) -> dict[str, str]:
    return dict(line.decode().split(": ", 1) for line in lines)
