"""Serialize and parse WARC 1.1 records (ISO 28500), with one gzip member per record."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

VERSION = "WARC/1.1"
BLANK_LINE = b"\r\n\r\n"
HEADER_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")
GZIP_WBITS = 16 + zlib.MAX_WBITS
CHUNKED_ENCODING_PATTERN = re.compile(rb"\ntransfer-encoding:.*chunked", re.IGNORECASE)
CHUNK_HEADER_PATTERN = re.compile(rb"([0-9A-Fa-f]{1,16})[ \t]*(?:;[^\r\n]*)?\r\n")

# Compressed bytes per read, and the header size above which a record is considered corrupt.
READ_BYTES = 16 << 10
MAX_HEADER_BYTES = 16 << 20


class WarcError(ValueError):
    """Raised when an archive is truncated, is malformed or fails digest verification."""


class Record(NamedTuple):
    """A WARC record: its byte range in the archive, headers keyed by lowercase name, and block."""

    offset: int
    length: int
    headers: dict[str, str]
    block: bytes

    def head_and_body(self) -> tuple[bytes, bytes]:
        """Split the block into its HTTP header (empty if not an HTTP message) and raw body."""
        if self.headers.get("content-type", "").lower().startswith("application/http"):
            http_header, _, body = self.block.partition(BLANK_LINE)
            return http_header, body
        return b"", self.block

    def payload(self) -> bytes:
        """Return the block with any HTTP header and chunked transfer encoding removed."""
        http_header, body = self.head_and_body()
        return (
            _decode_chunked(body)
            if CHUNKED_ENCODING_PATTERN.search(http_header)
            else body
        )


def _decode_chunked(body: bytes) -> bytes:
    """Decode as much of a chunked body as possible, or return it unchanged if it has no chunks.

    Some crawlers decode the body but keep the Transfer-Encoding header.
    """
    chunks, offset, size = [], 0, None
    while (
        size != 0
        and offset < len(body)
        and (header := CHUNK_HEADER_PATTERN.match(body, offset))
    ):
        size = int(header[1], 16)
        chunks.append(body[header.end() : header.end() + size])
        offset = header.end() + size + len(b"\r\n")
    return b"".join(chunks) if chunks else body


def labelled_digest(content: bytes) -> str:
    """Return a digest in the conventional WARC format: Base32 SHA-1 prefixed with ``sha1:``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def gzip_member(
    headers: Mapping[str, object], block: bytes, compression_level: int
) -> bytes:
    """Serialize and gzip a record, adding its length and block digest. Null headers are omitted."""
    fields = {
        **headers,
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join([VERSION, *lines]).encode()
    return zlib.compress(
        header + BLANK_LINE + block + BLANK_LINE, compression_level, GZIP_WBITS
    )


def _parse_headers(header: bytes) -> dict[str, str]:
    version, *lines = HEADER_FOLD_PATTERN.sub(
        " ", header.decode(errors="replace")
    ).split("\r\n")
    fields = (line.partition(":") for line in lines)
    headers = {name.lower(): value.strip() for name, _, value in fields}
    if (
        not version.startswith("WARC/")
        or not headers.get("content-length", "").isdecimal()
    ):
        raise WarcError("no WARC header with a Content-Length")
    return headers


def _digest_matches(expected: str | None, content: bytes) -> bool:
    if expected is None:
        return True
    algorithm, _, value = expected.upper().rstrip("=").partition(":")
    digest = hashlib.new(algorithm.lower().replace("-", ""), content).digest()
    return value in (
        base64.b32encode(digest).decode().rstrip("="),
        digest.hex().upper(),
    )


def _verify_digests(record: Record) -> None:
    headers = record.headers
    if not _digest_matches(headers.get("warc-block-digest"), record.block):
        raise WarcError("the block does not match its digest")
    # Revisit, truncated and segmented records do not contain the full payload their digest covers.
    is_partial = "warc-truncated" in headers or "warc-segment-number" in headers
    if headers.get("warc-type") == "revisit" or is_partial:
        return
    # The spec excludes chunk framing from the payload digest, but many crawlers include it.
    expected = headers.get("warc-payload-digest")
    if not (
        _digest_matches(expected, record.payload())
        or _digest_matches(expected, record.head_and_body()[1])
    ):
        raise WarcError("the payload does not match its digest")


def _next_record(stream: BinaryIO, buffer: bytes, offset: int) -> tuple[Record, bytes]:
    """Decompress the gzip member starting in ``buffer``; return its record and unused bytes."""
    decompressor = zlib.decompressobj(GZIP_WBITS)
    content, length, headers = bytearray(), 0, None
    start, end = 0, MAX_HEADER_BYTES
    while not decompressor.eof and len(content) <= end + len(BLANK_LINE):
        chunk = buffer or stream.read(READ_BYTES)
        buffer = b""
        if not chunk:
            raise WarcError("the archive is cut short")
        content += decompressor.decompress(chunk)
        length += len(chunk) - len(decompressor.unused_data)
        if headers is None and (header_end := content.find(BLANK_LINE)) >= 0:
            headers = _parse_headers(content[:header_end])
            start = header_end + len(BLANK_LINE)
            end = start + int(headers["content-length"])
    if headers is None or content[end:] != BLANK_LINE:
        raise WarcError(
            "the gzip member does not hold one record of its Content-Length"
        )
    return (
        Record(offset, length, headers, bytes(content[start:end])),
        decompressor.unused_data,
    )


def read_records(stream: BinaryIO, archive_name: str) -> Iterator[Record]:
    """Yield an archive's verified records in order, holding one in memory at a time."""
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(READ_BYTES):
        try:
            record, buffer = _next_record(stream, buffer, offset)
            _verify_digests(record)
        except (ValueError, zlib.error) as error:
            raise WarcError(
                f"{archive_name}, record at byte {offset}: {error}"
            ) from error
        yield record
        offset += record.length
