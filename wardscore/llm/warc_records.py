"""Encode and stream records in the WARC format (ISO 28500).

Each record is written as a separate gzip member with its length in the extra field `sl`, so a
reader can skip it without decompressing it. Uncompressed files and other gzip files can also be read.
"""

import gzip
import io
import re
import struct
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

from wardscore.errors import WardscoreError

# Gzip header with one 8-byte extra field, `sl`, holding the member length and the uncompressed length.
_GZIP_MEMBER_HEADER = b"\x1f\x8b\x08\x04\x00\x00\x00\x00\x00\xff\x0c\x00sl\x08\x00"
_UINT32_PAIR = struct.Struct("<II")

_CONTROL_CHARACTER = re.compile(r"[\x00-\x1f\x7f]")
_MAX_LINE_BYTES = 1 << 24


class CorruptArchiveError(WardscoreError):
    """Raised when a WARC archive is malformed or truncated."""


def encode_header_block(first_line: str, headers: Mapping[str, object]) -> bytes:
    """Serialize headers, omitting nulls and percent-encoding control characters to prevent header injection."""
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
        "",
        "",
    ]
    return "\r\n".join(
        _CONTROL_CHARACTER.sub(lambda match: f"%{ord(match[0]):02X}", line)
        for line in lines
    ).encode()


def encode_record(
    headers: Mapping[str, object], block: bytes, compression_level: int
) -> bytes:
    """Encode one WARC record as a gzip member."""
    content = (
        encode_header_block("WARC/1.1", {**headers, "Content-Length": len(block)})
        + block
        + b"\r\n\r\n"
    )
    compressed = zlib.compress(content, compression_level, -zlib.MAX_WBITS)
    lengths = _UINT32_PAIR.pack(
        len(_GZIP_MEMBER_HEADER) + len(compressed) + 2 * _UINT32_PAIR.size, len(content)
    )
    return (
        _GZIP_MEMBER_HEADER
        + lengths
        + compressed
        + _UINT32_PAIR.pack(zlib.crc32(content), len(content))
    )


def _decode_chunked_body(body: bytes) -> bytes:
    stream, chunks = io.BytesIO(body), []
    while (size := int(stream.readline().partition(b";")[0], 16)) > 0:
        chunks.append(stream.read(min(size, len(body))))
        stream.readline()
    return b"".join(chunks)


class Record:
    """A WARC record with a lazily read payload. WARC and HTTP headers are parsed eagerly, with lowercase names."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self._unread = _MAX_LINE_BYTES
        self.headers = self._read_headers()
        if not self.headers.get("content-length", "").isdecimal():
            raise CorruptArchiveError("a record has no length")
        self._unread = int(self.headers["content-length"])
        self.http_status, self.http_headers = None, {}
        if self.headers.get("content-type", "").startswith("application/http"):
            status = re.match(rb"HTTP/\S+ +([0-9]{3})", self._read_line())
            self.http_status, self.http_headers = (
                int(status[1]) if status else None
            ), self._read_headers()

    @property
    def is_read(self) -> bool:
        return self._unread == 0

    def payload(self) -> bytes:
        """Read the body and decode HTTP chunking and compression. If a decoding step fails, return its input."""
        body = self._stream.read(self._unread)
        if len(body) < self._unread:
            raise CorruptArchiveError("a record is cut short")
        self._unread = 0
        try:
            if "chunked" in self.http_headers.get("transfer-encoding", "").lower():
                body = _decode_chunked_body(body)
            if self.http_headers.get("content-encoding", "").lower() in (
                "gzip",
                "x-gzip",
                "deflate",
            ):
                body = zlib.decompress(body, 32 + zlib.MAX_WBITS)
        except (ValueError, zlib.error):
            return body
        return body

    def finish(self) -> None:
        """Skip any unread bytes and check that a line break follows the record."""
        self._stream.seek(self._unread, io.SEEK_CUR)
        if self._stream.read(1) not in (b"\r", b"\n"):
            raise CorruptArchiveError("a record is not as long as it says")

    def _read_line(self) -> bytes:
        line = self._stream.readline(self._unread)
        self._unread -= len(line)
        return line.rstrip(b"\r\n")

    def _read_headers(self) -> dict[str, str]:
        headers, name = {}, None
        while line := self._read_line().decode(errors="replace"):
            if line[0] in " \t" and name:
                headers[name] += f" {line.strip()}"
            else:
                name, _, value = line.partition(":")
                name, value = name.strip().lower(), value.strip()
                headers[name] = (
                    f"{headers[name]}, {value}" if name in headers else value
                )
        return headers


def _parse_records(stream: BinaryIO) -> Iterator[Record]:
    while line := stream.readline(_MAX_LINE_BYTES):
        if line.startswith(b"WARC/"):
            record = Record(stream)
            yield record
            record.finish()
        elif line.strip():
            raise CorruptArchiveError("a record does not start with a WARC version")


def read_records(file: BinaryIO) -> Iterator[Record]:
    """Yield records from a seekable file. Each payload is readable only until the iterator advances."""
    offset = 0
    while (header := file.read(len(_GZIP_MEMBER_HEADER) + _UINT32_PAIR.size))[
        : -_UINT32_PAIR.size
    ] == _GZIP_MEMBER_HEADER:
        length, _ = _UINT32_PAIR.unpack_from(header, len(_GZIP_MEMBER_HEADER))
        member = header + file.read(max(length - len(header), 0))
        if len(member) != length:
            raise CorruptArchiveError("a record is cut short")
        for record in _parse_records(gzip.GzipFile(fileobj=io.BytesIO(member))):
            yield record
            # Reading to the end of the member verifies its CRC, which is only worthwhile if the payload was read.
            if not record.is_read:
                break
        offset += length
    file.seek(offset)
    yield from _parse_records(
        gzip.GzipFile(fileobj=file, mode="rb")
        if header.startswith(b"\x1f\x8b")
        else file
    )
