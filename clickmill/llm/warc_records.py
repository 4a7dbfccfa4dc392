"""Read, write and verify WARC 1.1 records and the HTTP responses they contain."""

from __future__ import annotations

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

RECORD_END = b"\r\n\r\n"

_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_CHUNK_SIZE = re.compile(rb"\s*([0-9a-fA-F]{1,15})[ \t]*(?:;[^\n]*|\r)?\n")
_GZIP_MEMBER = re.compile(rb"\x1f\x8b\x08")
_PADDING = re.compile(rb"\x00*")
_BATCH_BYTES = 8 << 20
_READ_CHUNK_BYTES = 16 << 10

# zlib `wbits` values: auto-detect a gzip or zlib header, or expect a raw stream. Servers send `deflate` both ways.
_ANY_HEADER, _NO_HEADER = 47, -15
_CONTENT_CODINGS = {
    "gzip": [_ANY_HEADER],
    "x-gzip": [_ANY_HEADER],
    "deflate": [_ANY_HEADER, _NO_HEADER],
}


class Message(NamedTuple):
    """A parsed WARC record or HTTP response: the first line, the ordered headers and the body."""

    first_line: str
    headers: list[tuple[str, str]]
    body: bytes

    def get(self, name: str) -> str | None:
        """Return the value of the first header matching `name` (case-insensitive), or None."""
        name = name.lower()
        return next((value for key, value in self.headers if key.lower() == name), None)


def parse_message(data: bytes) -> Message:
    head, *body = _BLANK_LINE.split(data, maxsplit=1)
    first_line, *lines = head.decode(errors="replace").split("\n")
    headers: list[tuple[str, str]] = []
    for line in lines:
        if headers and line[:1] in (" ", "\t"):
            headers[-1] = headers[-1][0], f"{headers[-1][1]} {line.strip()}"
        elif ":" in line:
            name, _, value = line.partition(":")
            headers.append((name.strip(), value.strip()))
    return Message(first_line.strip(), headers, b"".join(body))


def parse_record(data: bytes) -> Message:
    """Parse a WARC record, with its content block as the body.

    Raises `ValueError` with a reason code if the data is not a WARC record or is truncated.
    """
    record = parse_message(data)
    length = _parse_content_length(record)
    if length is None:
        raise ValueError("not_a_record")
    if len(record.body) < length:
        raise ValueError("cut_short")
    return record._replace(body=record.body[:length])


def format_record(headers: dict[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record, omitting empty headers and replacing line breaks in header values with spaces."""
    lines = [
        f"{name}: {value}".replace("\r", " ").replace("\n", " ")
        for name, value in headers.items()
        if value
    ]
    return (
        "\r\n".join(
            ["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
        + RECORD_END
    )


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def verify_digest(expected: str | None, data: bytes) -> bool | None:
    """Check an `algorithm:value` digest (Base32 or hex) against `data`; return None if it is missing or unsupported."""
    algorithm, _, value = (expected or "").lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, data).digest()
    return value == actual.hex() or value.rstrip("=") == base64.b32encode(
        actual
    ).decode().lower().rstrip("=")


def dechunk_body(response: Message) -> bytes:
    """Decode the body's chunked transfer encoding.

    Data that is not chunked is left unchanged, since some crawlers dechunk the body but keep the header.
    """
    if "chunked" not in (response.get("Transfer-Encoding") or "").lower():
        return response.body
    chunks, pos = [], 0
    while size_match := _CHUNK_SIZE.match(response.body, pos):
        if not (size := int(size_match[1], 16)):
            return b"".join(chunks)
        chunks.append(
            response.body[size_match.end() : (pos := size_match.end() + size)]
        )
    return (
        b"".join([*chunks, response.body[pos:].removeprefix(b"\r\n")])
        if chunks
        else response.body
    )


def decompress_body(
    response: Message, body: bytes, max_bytes: int
) -> tuple[bytes, bool]:
    """Return the body decoded according to its Content-Encoding, and whether it was truncated.

    Raises `ValueError` with a reason code if decoding fails or the output exceeds `max_bytes`.
    """
    any_truncated = False
    for coding in reversed(
        (response.get("Content-Encoding") or "").lower().replace(",", " ").split()
    ):
        if body and coding != "identity":
            body, is_truncated = _inflated(body, coding, max_bytes)
            any_truncated |= is_truncated
    return body, any_truncated


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into one row per `record`, with its `file` and uncompressed `offset`.

    Each task holds one compressed file in memory at a time. After corrupt data, reading resumes at the next
    record, and the start of the corrupt section is emitted as a row so that nothing is dropped silently. A corrupt
    gzip member is marked by an empty record, and later offsets count only the bytes that could be decompressed.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(_split_files, "file string, offset bigint, record binary")


def write_warc(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write the `record` column as one WARC file per partition. `path` must not already exist."""
    # The text writer copies bytes verbatim and appends a line separator, so use the record terminator as the separator.
    unterminated = expr(
        f"CAST(substring(record, 1, length(record) - {len(RECORD_END)}) AS STRING)"
    )
    records.filter("record IS NOT NULL").select(unterminated).write.text(
        path, compression, RECORD_END.decode()
    )


def _parse_content_length(record: Message) -> int | None:
    length = record.get("Content-Length") or ""
    return (
        int(length)
        if record.first_line.startswith("WARC/") and re.fullmatch("[0-9]{1,10}", length)
        else None
    )


def _split_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for file, content in zip(batch["path"].to_pylist(), batch["content"]):
            for offset, record in _split_archive(content.as_buffer()):
                rows.append({"file": file, "offset": offset, "record": record})
                if (buffered_bytes := buffered_bytes + len(record)) > _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows)
                    rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _split_archive(content: pa.Buffer) -> Iterator[tuple[int, bytes]]:
    data, base_offset = memoryview(content), 0
    if not (member_match := _GZIP_MEMBER.match(data)):
        yield from _split_records(io.BufferedReader(pa.BufferReader(content)))
    while member_match:
        reader = _GzipMemberReader(data, member_match.start())
        yield from (
            (base_offset + offset, record)
            for offset, record in _split_records(io.BufferedReader(reader))
        )
        if reader.damaged_at is None:
            return
        base_offset += reader.tell()
        yield base_offset, b""
        member_match = _GZIP_MEMBER.search(data, reader.damaged_at + 1)


def _split_records(stream: io.BufferedReader) -> Iterator[tuple[int, bytes]]:
    offset, in_corrupt_section = 0, False
    while line := stream.readline():
        if line.startswith(b"WARC/"):
            lines, in_corrupt_section = [line], False
            while lines[-1].strip():
                lines.append(stream.readline())
            head = b"".join(lines)
            length = _parse_content_length(parse_message(head)) or 0
            block = stream.read(length)
            yield offset, head + block + RECORD_END * (len(block) == length)
        elif line.strip() and not in_corrupt_section:
            in_corrupt_section = True
            yield offset, line
        offset = stream.tell()


def _inflated(body: bytes, coding: str, max_bytes: int) -> tuple[bytes, bool]:
    for window_bits in _CONTENT_CODINGS.get(coding, []):
        reader = _GzipMemberReader(memoryview(body), 0, window_bits)
        chunks = []
        while chunk := reader.read(4 * _READ_CHUNK_BYTES):
            chunks.append(chunk)
            if reader.tell() > max_bytes:
                raise ValueError("inflates_too_far")
        error_offset = reader.damaged_at
        if chunks or error_offset != 0:
            # Trailing garbage after the last member is common and holds no content, so it is not truncation.
            return b"".join(chunks), error_offset == 0 or bool(
                error_offset and _GZIP_MEMBER.match(body, error_offset)
            )
    raise ValueError("unreadable_content_encoding")


class _GzipMemberReader(io.RawIOBase):
    """A stream that decompresses consecutive gzip members from offset `start`.

    It stops at the first corrupt or truncated member and stores that member's offset in `damaged_at`.
    """

    def __init__(
        self, compressed: memoryview, start: int, window_bits: int = _ANY_HEADER
    ):
        self.damaged_at: int | None = None
        self._packed = compressed
        self._window_bits = window_bits
        self._member = start
        self._place = start
        self._unpacked = 0
        self._inflater = zlib.decompressobj(window_bits)

    def readable(self) -> bool:
        return True

    def tell(self) -> int:
        return self._unpacked

    def readinto(self, buffer: memoryview) -> int:
        decompressed = b""
        while (
            not decompressed
            and self.damaged_at is None
            and self._member < len(self._packed)
        ):
            try:
                decompressed = self._inflate(len(buffer))
            except (zlib.error, EOFError):
                self.damaged_at = self._member
        buffer[: len(decompressed)] = decompressed
        self._unpacked += len(decompressed)
        return len(decompressed)

    def _inflate(self, max_length: int) -> bytes:
        chunk = self._packed[self._place : self._place + _READ_CHUNK_BYTES]
        inflater = self._inflater
        decompressed = inflater.decompress(chunk, max_length)
        self._place += len(chunk) - len(
            inflater.unused_data if inflater.eof else inflater.unconsumed_tail
        )
        if inflater.eof:
            self._member = self._place = _PADDING.match(self._packed, self._place).end()
            self._inflater = zlib.decompressobj(self._window_bits)
        elif not chunk and not decompressed:
            raise EOFError
        return decompressed
