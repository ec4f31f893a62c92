"""Serialise and parse WARC 1.1 records (ISO 28500) and HTTP/1.1 responses with chunked framing (RFC 9112)."""

import gzip
import io
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

CRLF = b"\r\n"
GZIP_MAGIC = b"\x1f\x8b"
HTML_RESPONSE_HEADERS = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
CHUNK_HEADER_PATTERN = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\r\n]*)?\r?\n")


class FramingError(ValueError):
    """Raised when WARC or HTTP data is malformed or truncated."""


def build_warc_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise one WARC record, omitting fields whose value is None."""
    lines = [
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    ]
    return (
        f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + CRLF
        + CRLF
    )


def build_http_response(payload: bytes, chunk_bytes: int) -> bytes:
    """Build an HTTP response for an HTML payload, using chunked transfer encoding if it exceeds ``chunk_bytes``."""
    if len(payload) <= chunk_bytes:
        return (
            HTML_RESPONSE_HEADERS
            + b"Content-Length: %d\r\n\r\n" % len(payload)
            + payload
        )
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    body = b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks)
    return (
        HTML_RESPONSE_HEADERS
        + b"Transfer-Encoding: chunked\r\n\r\n"
        + body
        + b"0\r\n\r\n"
    )


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    """Parse header fields up to the blank line, lower-casing names and joining folded lines."""
    fields, name = {}, None
    for line in stream:
        text = line.decode(errors="replace").rstrip("\r\n")
        if not text:
            return fields
        if text[0] in " \t" and name:
            fields[name] = f"{fields[name]} {text.strip()}".lstrip()
        else:
            name, _, value = text.partition(":")
            name = name.lower()
            fields[name] = value.strip(" \t")
    raise FramingError("the header does not end")


def _read_exactly(stream: BinaryIO, length: str) -> bytes:
    if not re.fullmatch("[0-9]{1,10}", length) or len(
        content := stream.read(int(length))
    ) < int(length):
        raise FramingError(f"there are not the {length!r} bytes that were announced")
    return content


def read_warc(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields and content block of each record in a plain or gzipped WARC file."""
    stream = io.BytesIO(content)
    if content.startswith(GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    for line in stream:
        if line.startswith(b"WARC/"):
            fields = _read_fields(stream)
            yield fields, _read_exactly(stream, fields.get("content-length", ""))
        elif line.strip():
            raise FramingError("a record does not start with a WARC version")


def _read_chunks(stream: BinaryIO) -> Iterator[bytes]:
    """Yield chunks until the terminating zero-length chunk. Chunk extensions and trailer fields are skipped."""
    while header := CHUNK_HEADER_PATTERN.fullmatch(stream.readline()):
        if not (size := int(header[1], 16)):
            return
        yield stream.read(size)
        if stream.readline() not in (CRLF, b"\n"):
            break
    raise FramingError("the chunks are cut off or malformed")


def extract_http_payload(message: bytes) -> bytes:
    """Return an HTTP message's body without transfer framing. Content encodings such as gzip are not decoded."""
    stream = io.BytesIO(message)
    stream.readline()
    fields = _read_fields(stream)
    if fields.get("transfer-encoding", "").lower().endswith("chunked"):
        return b"".join(_read_chunks(stream))
    return (
        _read_exactly(stream, fields["content-length"])
        if "content-length" in fields
        else stream.read()
    )
