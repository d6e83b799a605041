"""Serialisation and parsing of WARC 1.1 records (ISO 28500) and HTTP chunked transfer encoding (RFC 9112)."""

import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_HTTP_RESPONSE_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_CHUNKED_ENCODING_PATTERN = re.compile(
    rb"^transfer-encoding:[^\n]*chunked\s*$", re.IGNORECASE | re.MULTILINE
)
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\n]*)?\r?\n")


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a WARC record, omitting header fields that are ``None``."""
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"".join(
        [
            f"WARC/1.1\r\n{header_lines}Content-Length: {len(block)}\r\n\r\n".encode(),
            block,
            b"\r\n\r\n",
        ]
    )


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields (keyed by lower-case name) and block. Raises ``ValueError`` on bad framing."""
    for version_line in stream:
        if not version_line.strip():
            continue
        if not version_line.startswith(b"WARC/"):
            raise ValueError("no record begins where one should")
        fields, name = {}, ""
        while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
            if line[0] in " \t" and name:
                fields[name] += " " + line.strip(" \t")
            else:
                name, _, value = line.partition(":")
                name = name.lower()
                fields[name] = value.strip(" \t")
        if not fields.get("content-length", "").isdecimal():
            raise ValueError("a record has no length")
        block = stream.read(int(fields["content-length"]))
        if len(block) < int(fields["content-length"]):
            raise ValueError("the archive is cut short")
        yield fields, block


def build_http_response(payload: bytes | None, chunk_bytes: int) -> bytes:
    """Build a chunked HTTP response for ``payload``, or only the headers if it is ``None``."""
    if payload is None:
        return _HTTP_RESPONSE_HEADER
    chunks = (
        payload[offset : offset + chunk_bytes]
        for offset in range(0, len(payload), chunk_bytes)
    )
    return b"".join(
        [
            _HTTP_RESPONSE_HEADER,
            *(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks),
            b"0\r\n\r\n",
        ]
    )


def extract_http_payload(message: bytes) -> bytes:
    """Return the HTTP body without chunk sizes, extensions and trailers. Raises ``ValueError`` on bad framing."""
    header_end = _HEADER_END_PATTERN.search(message)
    if not header_end:
        raise ValueError("the HTTP head has no end")
    offset = header_end.end()
    if not _CHUNKED_ENCODING_PATTERN.search(message, 0, offset):
        return message[offset:]
    chunks = []
    while size_match := _CHUNK_SIZE_PATTERN.match(message, offset):
        start = size_match.end()
        end = start + int(size_match[1], 16)
        if start == end:
            return b"".join(chunks)
        if message[end : end + 2] != b"\r\n":
            break
        chunks.append(message[start:end])
        offset = end + 2
    raise ValueError("the chunked framing is broken")
