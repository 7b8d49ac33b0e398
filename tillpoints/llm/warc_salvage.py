"""Serialize WARC records (ISO 28500) and parse them from potentially corrupt archives.

A record is valid only if its gzip member decompresses with the correct checksum, its version line
and mandatory headers are present, it ends at its declared length, and its block matches its digest.
After a validation failure, the reader scans ahead to the next gzip member or version line that
starts a valid record, and reports the skipped bytes as a single gap.

A gzip member may contain many records, or the entire archive. If it is corrupt, the records before
its last one are still recovered, provided their block digests can be verified.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
from collections.abc import Iterator, Mapping
from itertools import pairwise
from typing import BinaryIO, NamedTuple

from tillpoints.llm.gzip_member import GzipMember

BLANK_LINE = b"\r\n\r\n"

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_ANY_START = re.compile(_GZIP_MAGIC + b"|" + _VERSION_LINE.pattern)
_START_BYTES = len(b"WARC/1.1\r\n")
_MANDATORY_HEADERS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_HEADER_LINE = re.compile(r"([\w!#$%&'*+.^`|~-]+):(.*)\r\n")
_DIGESTS = ("md5", "sha1", "sha256", "sha512")

_CHUNK_BYTES = 16 * 1024
_MAX_LINE_BYTES = 16 * 1024 * 1024


class Record(NamedTuple):
    """A valid record and its byte range in the archive. Header names are lowercase."""

    start: int
    end: int
    headers: dict[str, str]
    block: bytes


class Gap(NamedTuple):
    """An unreadable byte range of an archive and the first validation failure within it."""

    start: int
    end: int
    reason: str


class _CorruptRecordError(Exception):
    """Raised when a record or gzip member fails validation."""


def sha1_base32(data: bytes) -> str:
    """Return the Base32 SHA-1 digest used in WARC headers, without the algorithm prefix."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding its length and block digest. Headers set to None are omitted."""
    fields = {**headers, "WARC-Block-Digest": f"sha1:{sha1_base32(block)}"}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header_text = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return header_text.encode() + BLANK_LINE + block + BLANK_LINE


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    headers, name = {}, None
    while (line := stream.readline(_MAX_LINE_BYTES).decode(errors="replace")) != "\r\n":
        if name and line.startswith((" ", "\t")):
            headers[name] += " " + line.strip()
        elif (field := _HEADER_LINE.fullmatch(line)) is None:
            raise _CorruptRecordError("malformed header")
        elif (name := field[1].lower()) in headers and name in _MANDATORY_HEADERS:
            raise _CorruptRecordError("headers of two records")
        else:
            headers[name] = field[2].strip()
    if not _MANDATORY_HEADERS <= headers.keys():
        raise _CorruptRecordError("mandatory header missing")
    return headers


def _matches_digest(block: bytes, digest_header: str) -> bool:
    algorithm, _, expected = digest_header.lower().partition(":")
    if algorithm not in _DIGESTS:
        return True
    digest = hashlib.new(algorithm, block).digest()
    base32_digest = base64.b32encode(digest).decode().lower()
    return expected.rstrip("=") in (base32_digest.rstrip("="), digest.hex())


def _read_record(stream: BinaryIO, start: int, stream_size: int) -> Record:
    if not _VERSION_LINE.fullmatch(stream.read(_START_BYTES)):
        raise _CorruptRecordError("no version line")
    headers = _read_headers(stream)
    length = headers["content-length"]
    if (
        not re.fullmatch("[0-9]{1,18}", length)
        or stream.tell() + int(length) > stream_size
    ):
        raise _CorruptRecordError("impossible length")
    # Check the terminator first so that a corrupt length cannot load the archive into memory.
    block_start = stream.tell()
    stream.seek(block_start + int(length))
    if stream.read(len(BLANK_LINE)) != BLANK_LINE:
        raise _CorruptRecordError("no record end at the stated length")
    end = stream.tell()
    stream.seek(block_start)
    block = stream.read(int(length))
    if not _matches_digest(block, headers.get("warc-block-digest", "")):
        raise _CorruptRecordError("block digest mismatch")
    return Record(start, end, headers, block)


def _has_digest(item: Record | Gap) -> bool:
    digest_header = (
        item.headers.get("warc-block-digest", "") if isinstance(item, Record) else ""
    )
    return digest_header.lower().partition(":")[0] in _DIGESTS


def _read_member(member: GzipMember) -> Iterator[Record | Gap]:
    """Yield the contents of a valid gzip member, or the recoverable records of a corrupt one."""
    items = salvage(io.BufferedReader(member), inflate=False)
    if member.damage:
        items = (item for item, _ in pairwise(items) if _has_digest(item))
    return (item._replace(start=member.start, end=member.end) for item in items)


def _find_next_start(stream: BinaryIO, offset: int, stream_size: int) -> int:
    for chunk_start in range(offset, stream_size, _CHUNK_BYTES):
        stream.seek(chunk_start)
        if match := _ANY_START.search(stream.read(_CHUNK_BYTES + _START_BYTES)):
            return chunk_start + match.start()
    return stream_size


def salvage(stream: BinaryIO, inflate: bool = True) -> Iterator[Record | Gap]:
    """Yield every valid record in a seekable plain or gzipped archive, and the gaps between them.

    Only one record is held in memory at a time. Items from a gzip member use that member's byte
    range. Records recovered from a corrupt member start within its gap, and their headers are not
    covered by any checksum.
    """
    stream_size = stream.seek(0, io.SEEK_END)
    offset = 0
    gap = None
    recovered_ids = set()
    while offset < stream_size:
        stream.seek(offset)
        is_gzip = inflate and stream.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
        stream.seek(offset)
        try:
            if is_gzip:
                member = GzipMember(stream)
                items, end = _read_member(member), member.end
                if member.damage:
                    for record in items:
                        recovered_ids.add(record.headers["warc-record-id"])
                        yield record
                    raise _CorruptRecordError(member.damage)
            else:
                record = _read_record(stream, offset, stream_size)
                items, end = [record], record.end
                # The scan finds records again if gzip stored them in uncompressed blocks.
                if record.headers["warc-record-id"] in recovered_ids:
                    raise _CorruptRecordError("record already rescued")
        except _CorruptRecordError as error:
            end = _find_next_start(stream, offset + 1, stream_size)
            gap = gap._replace(end=end) if gap else Gap(offset, end, str(error))
        else:
            if gap:
                yield gap
            yield from items
            gap = None
        offset = end
    if gap:
        yield gap
