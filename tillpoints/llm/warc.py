"""Write web pages to WARC archives and recover readable records from archives.

I/O goes through Spark's built-in file sources, so archives can live on any storage Spark supports,
and failed or retried tasks leave no partial files. Each archive is read by a single task and
validated by `tillpoints.llm.warc_salvage`.
"""

from __future__ import annotations

import gzip
import io
import logging
import string
import uuid
from collections.abc import Iterable, Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, sha2

from tillpoints.llm.anchoring import AnchoredTable
from tillpoints.llm.rows import BATCH_BYTES, arrow_schema, map_batches, or_empty
from tillpoints.llm.warc_salvage import (
    BLANK_LINE,
    Gap,
    Record,
    serialize_record,
    salvage,
    sha1_base32,
)
from tillpoints.operators.joins import lookup
from tillpoints.session import materialize
from tillpoints.sources.files import change_suffix

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}"
)
_GZIP_LEVEL = 4

# Target archive size. Spark rolls files by line count, so gzip members are batched into lines.
FILE_BYTES = 32 * 1024 * 1024
_LINES_PER_FILE = 32
_BUFFER_BYTES = 4 * 1024 * 1024

_ENTRY_SCHEMA = """
    path string, start long, end long, gap_reason string, record_type string, record_id string,
    refers_to_record string, page_id string, url string, date string, payload_digest string,
    payload binary"""
# Approximate in-memory size of an entry, excluding its payload.
_ENTRY_BYTES = 1024


def _record_id(page_id: int | None, content_key: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{content_key}').urn}>"


def _build_page_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    is_revisit = page["first_id"] not in (None, page["page_id"])
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["content_key"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if is_revisit:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(page["first_id"], page["content_key"])
    http_header = _HTTP_HEAD.format(len(payload)).encode() + BLANK_LINE
    return serialize_record(
        headers, http_header if is_revisit else http_header + payload
    )


def _gzip_record(record: bytes) -> bytes:
    """Gzip a record, ensuring that the output ends in a zero byte.

    The last byte is the most significant byte of the record's length, so it is zero below 16 MB.
    Larger records are followed by an empty member, which every gzip reader skips.
    """
    member = gzip.compress(record, _GZIP_LEVEL, mtime=0)
    return member + gzip.compress(b"", mtime=0) if member[-1] else member


def _as_lines(members: Iterable[bytes], line_bytes: int) -> Iterator[bytes]:
    """Batch members into lines, omitting the last byte, which the writer restores as the separator."""
    line = bytearray()
    for member in members:
        line += member
        if len(line) >= line_bytes:
            yield bytes(line[:-1])
            line.clear()
    if line:
        yield bytes(line[:-1])


def _with_first_ids(pages_df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``first_id``, the smallest page ID with the same payload, without shuffling the pages."""
    if pages_df.isEmpty():
        return pages_df
    anchored = AnchoredTable(pages_df, sha2("payload", 256))
    hashes_df = materialize(
        anchored.rows.select(
            "row.page_id", length("row.payload").alias("size"), "key", "home"
        )
    )
    by_payload = hashes_df.filter(col("size") >= min_revisit_bytes).groupBy("key")
    first_ids_df = lookup(
        hashes_df, by_payload.agg(F.min("page_id").alias("first_id")), ["key"]
    )
    joined_df = anchored.beside(anchored.sent_home(first_ids_df, "key"), "first_id")
    return joined_df.select("row.*", col("key").alias("content_key"), "first_id")


def write_archives(
    pages_df: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    date: str = "1970-01-01T00:00:00Z",
    file_bytes: int = FILE_BYTES,
) -> None:
    """Write pages (``page_id``, ``url``, ``html``) to a new directory of gzipped WARC files.

    Each page becomes one record in its own gzip member, with its ID in the ``Page-ID`` header.
    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest ID is
    written as a response record and the rest as revisits. Only hashes are shuffled to find them.

    Null HTML becomes an empty payload, and a null URL becomes ``about:blank``. Spaces, control and
    non-ASCII characters in URLs are percent-encoded. Null IDs sort last. Duplicate rows produce
    duplicate records, and empty input produces none. Other columns are ignored. Pages are never
    truncated, and each needs about five times its size in task memory.
    """

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _build_page_record(page, date)
            for batch in batches
            for page in batch.to_pylist()
        )
        for line in _as_lines(
            map(_gzip_record, records), file_bytes // _LINES_PER_FILE
        ):
            yield pa.record_batch({"line": pa.array([line], pa.binary())})

    payloads_df = pages_df.select(
        "page_id", "url", or_empty("html").cast("binary").alias("payload")
    )
    lines_df = map_batches(
        _with_first_ids(payloads_df, min_revisit_bytes), compress_batches, "line binary"
    )
    writer = lines_df.select(col("line").cast("string")).write
    writer.option("maxRecordsPerFile", _LINES_PER_FILE).text(
        output_dir, "none", lineSep="\0"
    )
    change_suffix(pages_df.sparkSession, output_dir, ".warc.gz")


def _open(path: str, content: bytes | None) -> BinaryIO:
    if content is not None:
        return io.BytesIO(content)
    filesystem, file_path = FileSystem.from_uri(
        quote(path.replace("s3a://", "s3://", 1), safe=":/@")
    )
    return io.BufferedReader(filesystem.open_input_file(file_path), _BUFFER_BYTES)


def _record_fields(record: Record) -> dict:
    headers, payload = record.headers, record.block
    if headers.get("content-type", "").startswith("application/http"):
        payload = payload.partition(BLANK_LINE)[2]
    is_revisit = headers["warc-type"] == "revisit"
    declared_digest = headers.get("warc-payload-digest", "").partition(":")[2] or None
    return {
        "record_type": headers["warc-type"],
        "record_id": headers["warc-record-id"],
        "refers_to_record": headers.get("warc-refers-to"),
        "page_id": headers.get("page-id"),
        "url": headers.get("warc-target-uri"),
        "date": headers["warc-date"],
        "payload_digest": declared_digest if is_revisit else sha1_base32(payload),
        "payload": None if is_revisit else payload,
    }


def _read_entries(path: str, content: bytes | None) -> Iterator[dict]:
    with _open(path, content) as stream:
        for item in salvage(stream):
            location = {"path": path, "start": item.start, "end": item.end}
            if isinstance(item, Gap):
                logging.getLogger(__name__).warning(
                    "%s: bytes %d to %d: %s", path, *item
                )
                yield location | {"gap_reason": item.reason}
            else:
                yield location | _record_fields(item)


def read_archives(
    spark: SparkSession, path: str, stream_files: bool = False
) -> DataFrame:
    """Read the archives under a path, returning one row per valid record or corrupt byte range.

    Every row has the ``path``, ``start`` and ``end`` of its bytes. A quarantined range adds only
    ``gap_reason``. A record adds ``record_type``, ``record_id``, ``refers_to_record``, ``page_id``,
    ``url``, ``date``, ``payload_digest`` and, unless it is a revisit, ``payload``.

    Records that start inside a quarantined range were recovered from a corrupt gzip member.

    Empty files and directories produce no rows. Spark loads each file into memory in full, which
    takes about four times its size and fails above 2 GB. Set ``stream_files`` to read larger
    third-party archives in bounded memory; this requires PyArrow to have access to their storage.
    """
    schema = arrow_schema(_ENTRY_SCHEMA)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            for file_path, content in zip(batch["path"], batch["content"]):
                for entry in _read_entries(file_path.as_py(), content.as_py()):
                    buffer.append(entry)
                    buffered_bytes += _ENTRY_BYTES + len(entry.get("payload") or b"")
                    if buffered_bytes >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(buffer, schema)
                        buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    content = lit(None).cast("binary").alias("content") if stream_files else "content"
    entries_df = map_batches(
        files_df.select("path", content), parse_batches, _ENTRY_SCHEMA
    )
    return entries_df.withColumn("page_id", col("page_id").try_cast("long"))


def build_page_index(entries_df: DataFrame) -> DataFrame:
    """Return the response and revisit records from `read_archives`, without their payloads.

    ``payload_bytes`` is the size of the full payload, and ``refers_to`` is the page ID of the
    response that a revisit references. Both are null for a revisit whose response is missing.
    """
    pages_df = materialize(
        entries_df.filter(col("record_type").isin("response", "revisit"))
        .withColumn("payload_bytes", length("payload").cast("long"))
        .drop("payload", "gap_reason")
    )
    responses_df = pages_df.filter("record_type = 'response'")
    originals_df = responses_df.groupBy(col("record_id").alias("refers_to_record")).agg(
        F.min("page_id").alias("refers_to"),
        F.min("payload_bytes").alias("payload_bytes"),
    )
    revisits_df = pages_df.filter("record_type = 'revisit'").drop("payload_bytes")
    resolved_df = lookup(revisits_df, originals_df, ["refers_to_record"])
    return responses_df.unionByName(resolved_df, allowMissingColumns=True)
