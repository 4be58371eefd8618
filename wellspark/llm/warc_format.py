"""Serialize and parse individual WARC 1.1 records (ISO 28500) and their HTTP messages."""

import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

CRLF = b"\r\n"
_MAX_LINE_BYTES = 1 << 24
_READ_BYTES = 1 << 24
_CHUNK_SIZE_LINE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r?\n")
_LINE_END = re.compile(rb"\r?\n")
_HEADER_END = re.compile(rb"\r?\n\r?\n")
_CHUNKED_ENCODING_HEADER = re.compile(
    rb"^transfer-encoding:.*\bchunked[ \t\r]*$", re.IGNORECASE | re.MULTILINE
)


class WarcFormatError(ValueError):
    """Raised for malformed WARC or HTTP data. The message describes the problem."""


def serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize one WARC record, omitting headers whose value is None."""
    fields = {**headers, "Content-Length": len(block)}
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"".join([b"WARC/1.1\r\n", lines.encode(), CRLF, block, CRLF, CRLF])


def escape_header_uri(url: str | None) -> str | None:
    """Percent-encode whitespace and control characters so the URL is valid in a header."""
    return url and re.sub(r"[\s\x00-\x1f\x7f]", lambda match: quote(match[0]), url)


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the headers and content block of each record. Header names are lowercased."""
    while line := stream.readline(_MAX_LINE_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise WarcFormatError("no record starts here")
        headers, name = {}, ""
        while (
            line := stream.readline(_MAX_LINE_BYTES)
            .decode(errors="replace")
            .rstrip("\r\n")
        ):
            if line[0] in " \t" and name:
                headers[name] += " " + line.strip()
            else:
                name, _, value = line.partition(":")
                headers[name := name.lower()] = value.strip()
        length = parse_int64(headers.get("content-length"))
        if length is None or length < 0:
            raise WarcFormatError("a record has no length")
        yield headers, _read_exactly(stream, length)


def parse_int64(text: str | None) -> int | None:
    """Parse a header value as a signed 64-bit integer, or return None if it is not one."""
    if text is None or not re.fullmatch("-?[0-9]{1,19}", text):
        return None
    return int(text) if -(1 << 63) <= int(text) < 1 << 63 else None


def build_http_header() -> bytes:
    return (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Transfer-Encoding: chunked\r\n\r\n"
    )


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in (*chunks, b""))


def extract_http_payload(message: bytes) -> bytes:
    """Return the HTTP body, decoding chunked transfer encoding but not any content encoding."""
    header_end = _HEADER_END.search(message)
    if header_end is None:
        raise WarcFormatError("the HTTP head does not end")
    if not _CHUNKED_ENCODING_HEADER.search(message, 0, header_end.start()):
        return message[header_end.end() :]
    chunks, offset = [], header_end.end()
    while size_line := _CHUNK_SIZE_LINE.match(message, offset):
        size = int(size_line[1], 16)
        if size == 0:
            return b"".join(chunks)
        chunk_end = min(size_line.end() + size, len(message))
        if not (line_end := _LINE_END.match(message, chunk_end)):
            break
        chunks.append(message[size_line.end() : chunk_end])
        offset = line_end.end()
    raise WarcFormatError("the chunked framing is broken")


def _read_exactly(stream: BinaryIO, length: int) -> bytes:
    """Read ``length`` bytes in chunks, so a corrupt length cannot allocate beyond the file size."""
    chunks = []
    while length:
        chunks.append(stream.read(min(length, _READ_BYTES)))
        if not chunks[-1]:
            raise WarcFormatError("the file ends within a record")
        length -= len(chunks[-1])
    return b"".join(chunks)
