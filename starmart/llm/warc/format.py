"""Read WARC records with lazily loaded content, and encode them so that readers can seek past the content."""

import re
import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

END_OF_HEADER = END_OF_RECORD = b"\r\n\r\n"
HEADER_READ, LARGEST_READ = 512, 1 << 20

# A gzip header with the `sl` extra field (the member's compressed and uncompressed sizes), as written by crawlers.
SIZED_GZIP_HEADER = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff\x0c\0sl\x08\0"
UINT32_PAIR_FORMAT = "<II"

FOLDED_LINE_PATTERN = re.compile(r"\r\n[ \t]+")
CONTROL_CHAR_PATTERN = re.compile(r"[\x00-\x1f\x7f]")
CHUNKED_ENCODING_PATTERN = re.compile(rb"(?im)^transfer-encoding:\s*chunked")
CHUNK_SIZE_PATTERN = re.compile(rb"([0-9a-fA-F]+)(?:;[^\r]*)?\r\n")


class CorruptArchiveError(ValueError):
    """Raised when a file is truncated or is not a valid WARC file."""


def encode_record(fields: Iterable[tuple[str, str]], block: bytes) -> bytes:
    """Serialize a WARC record. Control characters in fields are percent-encoded to prevent header injection."""
    lines = [
        f"{name}: {value}" for name, value in [*fields, ("Content-Length", len(block))]
    ]
    lines = [
        CONTROL_CHAR_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", line)
        for line in lines
    ]
    return b"".join(
        [
            "\r\n".join(["WARC/1.1", *lines]).encode(),
            END_OF_HEADER,
            block,
            END_OF_RECORD,
        ]
    )


def encode_gzip_member(record: bytes, level: int) -> bytes:
    """Compress a record into a gzip member whose header stores its size."""
    compressed = zlib.compress(record, level, wbits=-zlib.MAX_WBITS)
    sizes = struct.pack(
        UINT32_PAIR_FORMAT, len(SIZED_GZIP_HEADER) + len(compressed) + 16, len(record)
    )
    return b"".join(
        [
            SIZED_GZIP_HEADER,
            sizes,
            compressed,
            struct.pack(UINT32_PAIR_FORMAT, zlib.crc32(record), len(record)),
        ]
    )


def split_http_message(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP message into header and de-chunked payload. A body that is not validly chunked is returned as is."""
    header, _, body = block.partition(END_OF_HEADER)
    chunks, offset = [], 0
    while CHUNKED_ENCODING_PATTERN.search(header) and (
        size_line := CHUNK_SIZE_PATTERN.match(body, offset)
    ):
        size = int(size_line[1], 16)
        if not size:
            return header, b"".join(chunks)
        chunks.append(body[size_line.end() : size_line.end() + size])
        offset = min(size_line.end() + size + 2, len(body))
    return header, body


class RecordReader:
    """Iterate over the records in a byte range of a plain or gzipped file, yielding header fields by lowercase name.

    The content of the current record is read only when `block` is called.
    """

    def __init__(self, file: BinaryIO, start: int, end: int):
        file.seek(start)
        self._source = (
            _GzipStream if file.read(2) == SIZED_GZIP_HEADER[:2] else _PlainStream
        )(file, start, end)
        self._ahead = b""
        self._unread = 0
        self._header_bytes = 0

    def __iter__(self) -> Iterator[dict[str, str]]:
        while header := self._next_header():
            lines = FOLDED_LINE_PATTERN.sub(" ", header.decode(errors="replace")).split(
                "\r\n"
            )[1:]
            fields = {
                name.lower(): value.strip(" \t")
                for name, _, value in (line.partition(":") for line in lines)
            }
            if not fields.get("content-length", "").isdecimal():
                raise CorruptArchiveError("a record has no length")
            self._unread = int(fields["content-length"]) + len(END_OF_RECORD)
            yield fields
            self._source.skip(max(self._unread - len(self._ahead), 0))
            self._ahead = self._ahead[self._unread :]

    def starts(self) -> Iterator[int]:
        """Return the file offsets of the records that are valid split points."""
        offsets = (
            self._source.offset_of_last(self._header_bytes + len(self._ahead))
            for _ in self
        )
        return (offset for offset in offsets if offset is not None)

    def block(self) -> bytes:
        """Read the content block of the current record. It can be read only once."""
        chunks, self._ahead = [self._ahead[: self._unread]], self._ahead[self._unread :]
        self._unread -= len(chunks[0])
        while self._unread:
            chunks.append(self._source.read(min(self._unread, LARGEST_READ)))
            if not chunks[-1]:
                raise CorruptArchiveError("the last record is cut short")
            self._unread -= len(chunks[-1])
        return b"".join(chunks)[: -len(END_OF_RECORD)]

    def _next_header(self) -> bytes:
        buffer = self._ahead.lstrip(b"\r\n")
        while (
            END_OF_HEADER not in buffer
            and b"WARC/".startswith(buffer[:5])
            and (chunk := self._source.read(HEADER_READ))
        ):
            buffer = (buffer + chunk).lstrip(b"\r\n")
        header, terminator, self._ahead = buffer.partition(END_OF_HEADER)
        if header and not (terminator and header.startswith(b"WARC/")):
            raise CorruptArchiveError("a whole record header was expected")
        self._header_bytes = len(header) + len(terminator)
        return header


class _PlainStream:
    def __init__(self, file: BinaryIO, start: int, end: int):
        self._file, self._left = file, end - start
        file.seek(start)

    def read(self, size: int) -> bytes:
        data = self._file.read(min(size, self._left))
        self._left -= len(data)
        return data

    def skip(self, size: int) -> None:
        if size > self._left:
            raise CorruptArchiveError("the last record is cut short")
        self._file.seek(size, 1)
        self._left -= size

    def offset_of_last(self, size: int) -> int:
        return self._file.tell() - size


class _GzipStream:
    """A gzip stream that skips the rest of a member by seeking if its size is stored, and by decompressing otherwise."""

    def __init__(self, file: BinaryIO, start: int, end: int):
        self._file, self._at, self._end = file, start, end
        self._inflater = None
        self._member_end = 0
        self._member_left = -1
        self._member_start, self._member_read = start, 0

    def read(self, size: int) -> bytes:
        while self._inflater or self._at < self._end:
            self._file.seek(self._at)
            compressed = self._file.read(max(size, HEADER_READ))
            if not compressed:
                raise CorruptArchiveError("the last gzip member is cut short")
            inflater = self._inflater or self._begin_member(compressed)
            data = inflater.decompress(compressed, size)
            self._at += len(compressed) - len(
                inflater.unused_data if inflater.eof else inflater.unconsumed_tail
            )
            self._inflater, self._member_left = (
                None if inflater.eof else inflater
            ), self._member_left - len(data)
            self._member_read += len(data)
            if data:
                return data
        return b""

    def skip(self, size: int) -> None:
        if (
            size
            and size == self._member_left
            and self._at <= self._member_end <= self._end
        ):
            self._inflater, self._at, size = None, self._member_end, 0
        while size:
            if not (data := self.read(min(size, LARGEST_READ))):
                raise CorruptArchiveError("the last record is cut short")
            size -= len(data)

    def offset_of_last(self, size: int) -> int | None:
        """Return the file offset of the last `size` bytes read if they start a gzip member, otherwise None."""
        return self._member_start if size == self._member_read else None

    def _begin_member(self, compressed: bytes):
        has_size_field = (
            len(compressed) >= 24
            and compressed[3] == SIZED_GZIP_HEADER[3]
            and compressed[12:16] == SIZED_GZIP_HEADER[12:]
        )
        compressed_size, self._member_left = (
            struct.unpack(UINT32_PAIR_FORMAT, compressed[16:24])
            if has_size_field
            else (0, -1)
        )
        self._member_start, self._member_end, self._member_read = (
            self._at,
            self._at + compressed_size,
            0,
        )
        return zlib.decompressobj(wbits=zlib.MAX_WBITS | 16)
