"""Low-level WARC (ISO 28500) support: iterate over records without reading content blocks, and serialize records."""

import io
import re
import struct
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

MAX_HEADER_BYTES = 16 << 20

_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_PEEK_BYTES = 1024
_CHUNK_BYTES = 1 << 14
# Gzip header with the "sl" extra field written by crawlers: the compressed member size and uncompressed record size.
_GZIP_START = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff"
_SKIP_FIELD = b"\x0c\0sl\x08\0"
_SKIP_HEADER = "<10s6sII"
_SKIP_BYTES = struct.calcsize(_SKIP_HEADER)


class CorruptArchiveError(ValueError):
    """Raised when a file is truncated or is not a valid WARC file."""


def column_name(header: str) -> str:
    """Convert a header name to a column name: `WARC-Target-URI` to `target_uri`, `WARC-Type` to `record_type`."""
    name = header.lower().removeprefix("warc-").replace("-", "_")
    return "record_type" if name == "type" else name


def header_name(column: str) -> str:
    """Convert a column name to its WARC header name."""
    words = ["type"] if column == "record_type" else column.split("_")
    name = "-".join(
        word.upper() if word in ("id", "ip", "uri") else word.title() for word in words
    )
    return name if words[0] == "content" else f"WARC-{name}"


def serialize_record(
    headers: Mapping[str, str], block: bytes, compression_level: int | None
) -> bytes:
    """Serialize a record as its own gzip member, or uncompressed if `compression_level` is None.

    Line breaks in header values are percent-encoded.
    """
    lines = (
        f"{name}: {value}".replace("\r", "%0D").replace("\n", "%0A")
        for name, value in headers.items()
    )
    header_text = "\r\n".join(
        ["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]
    )
    record = b"".join([header_text.encode(), block, b"\r\n\r\n"])
    if compression_level is None:
        return record
    compressed = zlib.compress(record, compression_level, wbits=-15)
    gzip_header = struct.pack(
        _SKIP_HEADER,
        _GZIP_START,
        _SKIP_FIELD,
        _SKIP_BYTES + len(compressed) + 8,
        len(record),
    )
    return b"".join(
        [gzip_header, compressed, struct.pack("<II", zlib.crc32(record), len(record))]
    )


def split_http(block: bytes) -> tuple[str, bytes]:
    """Split an HTTP message into its head and body, decoding chunked transfer encoding."""
    head, *rest = _BLANK_LINE.split(block, 1)
    body = b"".join(rest)
    if re.search(rb"(?im)^transfer-encoding:.*chunked", head):
        stream, chunks = io.BytesIO(body), []
        while size_match := re.fullmatch(
            rb"([0-9a-fA-F]{1,8})[ \t]*(;.*)?\r?\n", stream.readline()
        ):
            chunks.append(stream.read(int(size_match[1], 16)))
            stream.readline()
        # Some crawlers store the decoded body but keep the Transfer-Encoding header.
        body = b"".join(chunks) if chunks else body
    return head.decode(errors="replace"), body


class Archive:
    """Iterates over the record headers of an uncompressed WARC file.

    A record's content block is skipped unless `block` is called before advancing to the next record.
    """

    def __init__(self, file: BinaryIO, size: int):
        self._file = file
        self._size = size
        self._buffer = b""
        self._unread = 0

    @staticmethod
    def open(file: io.BufferedReader, size: int) -> "Archive":
        """Open an archive of `size` bytes, detecting gzip compression automatically."""
        return (_GzipArchive if file.peek(2)[:2] == _GZIP_START[:2] else Archive)(
            file, size
        )

    def __iter__(self) -> Iterator[dict[str, str]]:
        """Yield each record's headers, keyed by `column_name`. Values of a repeated header are joined with commas."""
        while raw_headers := self._next_head():
            version, *lines = re.sub(
                r"\r?\n[ \t]+", " ", raw_headers.decode(errors="replace")
            ).split("\n")
            headers: dict[str, str] = {}
            for line in lines:
                name, _, value = line.partition(":")
                name = column_name(name)
                value = value.strip(" \t\r")
                headers[name] = (
                    f"{headers[name]}, {value}" if name in headers else value
                )
            if not (
                version.startswith("WARC/")
                and re.fullmatch("[0-9]{1,18}", headers.get("content_length", ""))
            ):
                raise CorruptArchiveError(f"no record starts with {raw_headers[:40]!r}")
            self._unread = int(headers["content_length"])
            yield headers
            self._buffer, bytes_to_skip = self._buffer[
                self._unread :
            ], self._unread - len(self._buffer)
            if bytes_to_skip > 0:
                self._skip(bytes_to_skip)

    def block(self) -> bytes:
        """Read the content block of the current record."""
        parts = [self._buffer]
        buffered_bytes = len(self._buffer)
        while buffered_bytes < self._unread:
            parts.append(self._required(self._unread - buffered_bytes))
            buffered_bytes += len(parts[-1])
        data, length, self._unread = b"".join(parts), self._unread, 0
        self._buffer = data[length:]
        return data[:length]

    def _next_head(self) -> bytes:
        while not (
            delimiter := _BLANK_LINE.search(pending := self._buffer.lstrip(b"\r\n"))
        ):
            chunk = self._more(max(_PEEK_BYTES, len(pending)))
            if not (chunk or pending):
                return b""
            if not chunk or len(pending) > MAX_HEADER_BYTES:
                raise CorruptArchiveError("a record's headers do not end")
            self._buffer = pending + chunk
        self._buffer = pending[delimiter.end() :]
        return pending[: delimiter.start()]

    def _required(self, size: int) -> bytes:
        if not (data := self._more(min(size, 1 << 20))):
            raise CorruptArchiveError("the last record is cut off")
        return data

    def _more(self, size: int) -> bytes:
        return self._file.read(size)

    def _skip(self, size: int) -> None:
        self._jump(self._file.tell() + size)

    def _jump(self, position: int) -> None:
        if position > self._size:
            raise CorruptArchiveError("the last record is cut off")
        self._file.seek(position)


class _GzipArchive(Archive):
    """Reads concatenated gzip members. Skips a member by seeking if it declares its size, or else by decompressing."""

    def __init__(self, file: BinaryIO, size: int):
        super().__init__(file, size)
        self._inflater = None
        self._member_end = 0
        self._member_left = 0

    def _more(self, size: int) -> bytes:
        while self._inflater or self._start_member():
            compressed = self._inflater.unconsumed_tail or self._file.read(_CHUNK_BYTES)
            try:
                data = self._inflater.decompress(compressed, size)
            except zlib.error as error:
                raise CorruptArchiveError(str(error)) from error
            self._member_left -= len(data)
            if self._inflater.eof:
                self._file.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
                self._inflater = None
            elif not (compressed or data):
                raise CorruptArchiveError("the last gzip member is cut off")
            if data:
                return data
        return b""

    def _start_member(self) -> bool:
        start = self._file.tell()
        gzip_header = self._file.read(_SKIP_BYTES)
        self._file.seek(start)
        magic, extra_field, member_size, record_size = struct.unpack(
            _SKIP_HEADER, gzip_header.ljust(_SKIP_BYTES)
        )
        has_sizes = (
            magic[:4] == _GZIP_START[:4]
            and extra_field == _SKIP_FIELD
            and member_size > _SKIP_BYTES
        )
        self._member_end, self._member_left = start + member_size, (
            record_size if has_sizes else 0
        )
        self._inflater = zlib.decompressobj(31) if gzip_header else None
        return bool(gzip_header)

    def _skip(self, size: int) -> None:
        if self._inflater and self._member_left == size + len(b"\r\n\r\n"):
            self._jump(self._member_end)
            self._inflater, size = None, 0
        while size:
            size -= len(self._required(size))
