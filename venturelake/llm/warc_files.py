"""Task-level I/O for a single WARC file (ISO 28500): per-record recompression and range reads of gzip members."""

from __future__ import annotations

import gzip
import io
import json
import re
import zlib
from collections.abc import Iterator, Sequence
from typing import BinaryIO

from venturelake.sources.task_files import locate, whole_or_absent

INDEX_SUFFIX = ".idx"

_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_CHUNK_BYTES = 1 << 20
_MAX_HEADER_BYTES = 16 << 20
_RECORD_END = b"\r\n\r\n"
_BLANK_LINES = (b"\r\n", b"\n")
_INDEXED_FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "target_uri": "warc-target-uri",
}


class CorruptArchiveError(Exception):
    """Raised when the decompressed data is not a sequence of complete WARC records."""


def normalise_file(
    source_path: str, archive_path: str, level: int
) -> tuple[int, str | None]:
    """Decompress `source_path` in one pass, writing each record as a gzip member of `archive_path` and an index line.

    Returns the record count and, if the source is corrupt, an error message. Records before the corruption are kept.
    Only one compressed record is buffered at a time. The index is committed last, and retries write identical bytes.
    """
    fs, path = locate(source_path)
    record_count = offset = 0
    with (
        fs.open_input_stream(
            path, compression=None, buffer_size=_CHUNK_BYTES
        ) as source_file,
        whole_or_absent(archive_path + INDEX_SUFFIX) as index_file,
        whole_or_absent(archive_path) as archive_file,
    ):
        try:
            for fields, member in _iter_gzip_members(
                gzip.GzipFile(fileobj=source_file), level
            ):
                entry = {
                    name: fields.get(field) for name, field in _INDEXED_FIELDS.items()
                }
                archive_file.write(member)
                index_file.write(
                    json.dumps(
                        {"offset": offset, "length": len(member), **entry}
                    ).encode()
                    + b"\n"
                )
                record_count, offset = record_count + 1, offset + len(member)
        except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            return record_count, str(error)
    return record_count, None


def read_members(
    archive_path: str, byte_ranges: Sequence[tuple[int, int]]
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields and payload of the record at each (offset, length), using a single range read.

    For HTTP messages the payload is the raw body as sent. For other records it is the entire content block.
    """
    fs, path = locate(archive_path)
    start = min(byte_ranges)[0]
    end = sum(max(byte_ranges))
    with fs.open_input_file(path) as file:
        compressed = memoryview(file.read_at(end - start, start))
    for offset, length in byte_ranges:
        record = io.BytesIO(
            zlib.decompress(
                compressed[offset - start : offset - start + length], _GZIP_FORMAT
            )
        )
        fields = _parse_header_fields(_read_header(record))
        block = record.read(_parse_content_length(fields))
        is_http = fields.get("content-type", "").startswith("application/http")
        yield fields, block.partition(b"\r\n\r\n")[2] if is_http else block


def _iter_gzip_members(
    stream: BinaryIO, level: int
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Records are framed by their `Content-Length`, so a payload may hold anything, even another archive."""
    while header := _read_header(stream):
        fields = _parse_header_fields(header)
        compressor = zlib.compressobj(level, wbits=_GZIP_FORMAT)
        parts = [compressor.compress(header)]
        remaining_bytes = _parse_content_length(fields)
        while remaining_bytes:
            if not (chunk := stream.read(min(remaining_bytes, _CHUNK_BYTES))):
                raise CorruptArchiveError("The last record is cut short.")
            parts.append(compressor.compress(chunk))
            remaining_bytes -= len(chunk)
        yield fields, b"".join(
            [*parts, compressor.compress(_RECORD_END), compressor.flush()]
        )


def _read_header(stream: BinaryIO) -> bytes:
    """Read the next header, including its terminating blank line. Returns empty bytes at EOF."""
    while (line := stream.readline(_MAX_HEADER_BYTES)) in _BLANK_LINES:
        continue
    if not line:
        return b""
    if not line.startswith(b"WARC/"):
        raise CorruptArchiveError("A record does not start with a WARC version.")
    header = bytearray(line)
    while line not in _BLANK_LINES:
        if not (line := stream.readline(_MAX_HEADER_BYTES - len(header))):
            raise CorruptArchiveError("A record's header does not end.")
        header += line
    return bytes(header)


def _parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse header fields into a dict keyed by lowercase name, unfolding continuation lines."""
    lines = re.sub(r"\r?\n[ \t]+", " ", header.decode(errors="replace")).split("\n")
    split_lines = (line.partition(":") for line in lines)
    return {
        name.lower(): value.strip(" \t\r")
        for name, colon, value in split_lines
        if colon
    }


def _parse_content_length(fields: dict[str, str]) -> int:
    if not re.fullmatch("[0-9]{1,18}", length := fields.get("content-length", "")):
        raise CorruptArchiveError("A record has no readable Content-Length.")
    return int(length)
