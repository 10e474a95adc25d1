"""Serialize and parse WARC 1.1 records and the HTTP responses they contain."""

import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_CRLF = b"\r\n"
_CHUNK_SIZE_RE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_CHUNKED_ENCODING_RE = re.compile(
    rb"^transfer-encoding:[^\r\n]*\bchunked\b", re.IGNORECASE | re.MULTILINE
)


def _serialize_headers(start_line: str, headers: Mapping[str, object]) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in headers.items()),
        "",
        "",
    ]
    return "\r\n".join(lines).encode()


HTTP_RESPONSE_HEADERS = _serialize_headers(
    "HTTP/1.1 200 OK",
    {"Content-Type": "text/html; charset=utf-8", "Transfer-Encoding": "chunked"},
)


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode the payload with HTTP chunked transfer encoding."""
    chunks = [
        payload[offset : offset + chunk_bytes]
        for offset in range(0, len(payload), chunk_bytes)
    ]
    return b"".join(b"%X\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def extract_http_payload(block: bytes) -> bytes:
    """Return an HTTP response body without its chunk framing, chunk extensions and trailers."""
    headers, separator, body = block.partition(2 * _CRLF)
    if not separator:
        raise ValueError("HTTP head without an end")
    if not _CHUNKED_ENCODING_RE.search(headers):
        return body
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE_RE.match(body, offset):
        end = size_match.end() + int(size_match[1], 16)
        if end == size_match.end():
            return b"".join(chunks)
        if body[end : end + 2] != _CRLF:
            break
        chunks.append(body[size_match.end() : end])
        offset = end + 2
    raise ValueError("broken chunk framing")


def serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize headers and a content block as a complete WARC record."""
    return (
        _serialize_headers("WARC/1.1", {**headers, "Content-Length": len(block)})
        + block
        + 2 * _CRLF
    )


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers, keyed by lowercase name, and its content block."""
    for line in stream:
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("no record where one should begin")
        headers, name = {}, ""
        while (header_line := stream.readline().decode(errors="replace")).strip():
            if header_line[0] in " \t" and name:
                headers[name] = f"{headers[name]} {header_line.strip()}".lstrip()
            else:
                name, _, value = header_line.partition(":")
                headers[name := name.strip().lower()] = value.strip()
        if not headers.get("content-length", "").isdecimal():
            raise ValueError("record without a length")
        length = int(headers["content-length"])
        if len(block := stream.read(length)) < length:
            raise ValueError("record cut short")
        yield headers, block
