"""Encode and decode individual WARC 1.1 records (ISO 28500)."""

from __future__ import annotations

import gzip
from collections.abc import Iterator, Mapping
from typing import BinaryIO

IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_BLANK_LINE = b"\r\n\r\n"

# Header values cannot contain line breaks, so these are percent-encoded, as in a URI.
_LINE_BREAK_ESCAPES = str.maketrans({"\r": "%0D", "\n": "%0A"})


def encode_record(fields: Mapping[str, object], block: bytes, gzip_level: int) -> bytes:
    """Encode a record as a separate gzip member to allow random access by offset."""
    lines = [
        f"{name}: {str(value).translate(_LINE_BREAK_ESCAPES)}"
        for name, value in {**fields, "Content-Length": len(block)}.items()
        if value is not None
    ]
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return gzip.compress(
        b"".join([header, _BLANK_LINE, block, _BLANK_LINE]), gzip_level, mtime=0
    )


def decode_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's fields (keys lowercased) and content block from an uncompressed stream."""
    while line := stream.readline():
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record, found {line[:40]!r}.")
        fields = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode(errors="replace").partition(":")
            fields[name.lower()] = value.strip(" \t")
        length = int(fields.get("content-length", -1))
        if length < 0 or len(block := stream.read(length)) < length:
            raise ValueError("A WARC record is cut short.")
        yield fields, block


def build_http_head(payload_bytes: int) -> bytes:
    """Build the HTTP status line and headers for an HTML payload of the given size."""
    lines = (
        "HTTP/1.1 200 OK",
        "Content-Type: text/html; charset=utf-8",
        "Content-Length: ",
    )
    return ("\r\n".join(lines) + str(payload_bytes)).encode() + _BLANK_LINE


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP message into its head, including the trailing blank line, and its payload."""
    head, separator, payload = block.partition(_BLANK_LINE)
    return head + separator, payload
