"""Encode and decode WARC 1.1 (ISO 28500) records for pages, one gzip member per record."""

from __future__ import annotations

import base64
import gzip
import hashlib
import string
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_VERSION = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"


class CorruptArchiveError(ValueError):
    """Raised when an archive's contents do not match its headers or manifest."""


def digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def record_id(*parts: object) -> str:
    """Build a deterministic ID from ``parts``, so rewriting a record produces identical bytes."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, '/'.join(map(str, parts)))}>"


def target_uri(url: str | None) -> str:
    """Percent-encode whitespace and non-ASCII in the URL; return ``about:blank`` if missing."""
    return quote(url, safe=string.punctuation) if url else "about:blank"


def http_head(payload: bytes) -> bytes:
    headers = (
        f"Content-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    )
    return f"HTTP/1.1 200 OK\r\n{headers}".encode() + _BLANK_LINE


def http_payload(block: bytes) -> bytes:
    return block.partition(_BLANK_LINE)[2]


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Encode a gzipped record with its block digest and length, omitting headers set to None."""
    fields = {
        **headers,
        "WARC-Block-Digest": digest(block),
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    record = b"".join([_VERSION, header.encode(), _BLANK_LINE, block, _BLANK_LINE])
    return gzip.compress(record, compresslevel=6, mtime=0)


def decode_records(archive: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the headers and block of each record, validating the block digest."""
    with gzip.GzipFile(fileobj=archive, mode="rb") as stream:
        while version := stream.readline():
            if version != _VERSION:
                raise CorruptArchiveError(f"a record starts with {version[:20]!r}")
            headers = {}
            while line := stream.readline().rstrip(b"\r\n"):
                name, _, value = line.decode().partition(": ")
                headers[name] = value
            block = stream.read(int(headers["Content-Length"]))
            if (
                digest(block) != headers["WARC-Block-Digest"]
                or stream.read(4) != _BLANK_LINE
            ):
                raise CorruptArchiveError(
                    f"record {headers['WARC-Record-ID']} fails its digest"
                )
            yield headers, block
