"""Test WARC round trips and record recovery from deliberately corrupted archives."""

from __future__ import annotations

import gzip
import io
import tracemalloc
from itertools import accumulate, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.building import to_sorted_tuples
from tests.comparing import assert_matches_sql
from tests.event_log import recorded
from tests.llm.corpus import (
    pages,
    generate_text,
    with_conflicting_columns,
    write_tables,
)
from tillpoints.check_sql import build_statement
from tillpoints.llm import gzip_member, queries, warc
from tillpoints.llm.warc_salvage import Gap, Record, serialize_record, salvage

EDGE_CASE_PAGES = [
    (5, "https://a.example/é x\r\nWARC-Type: forged", "<p>same</p>"),
    (3, None, "<p>same</p>"),
    (3, None, "<p>same</p>"),
    (None, "", "<p>same</p>"),
    (None, "https://a.example/", "only a null id has this"),
    (7, "https://a.example/7", None),
    (6, "https://a.example/6", ""),
    (8, "https://a.example/8", "\r\n\r\nWARC/1.1\r\n\x1f\x8b\x08 😀 \x00"),
]


def record(number: int, block: bytes | None = None) -> bytes:
    headers = {"WARC-Type": "resource", "WARC-Record-ID": number, "WARC-Date": "2024"}
    return serialize_record(
        headers, generate_text(number, 30).encode() if block is None else block
    )


def read(archive: bytes) -> list:
    items = list(salvage(io.BytesIO(archive)))
    return [
        int(item.headers["warc-record-id"]) if isinstance(item, Record) else item.reason
        for item in items
    ]


@pytest.mark.parametrize(
    "damaged, reason",
    [
        (b"noise", "no version line"),
        (record(1).replace(b"WARC-Date:", b"WARC Date"), "malformed header"),
        (record(1).replace(b"WARC-Date", b"Other"), "mandatory header missing"),
        (record(1).partition(b"2024")[0], "headers of two records"),
        (record(1).replace(b"Length: ", b"Length: 99999"), "impossible length"),
        (record(1)[:-20], "no record end at the stated length"),
        (record(1)[:-5] + b"#\r\n\r\n", "block digest mismatch"),
        (gzip.compress(record(1))[:-8] + bytes(8), "corrupt gzip member"),
        (gzip.compress(b"noise"), "no version line"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_validation_failure_skips_only_the_corrupt_record(damaged, reason):
    assert read(record(0) + damaged + record(2) + gzip.compress(record(3))) == [
        0,
        reason,
        2,
        3,
    ]


def test_reads_edge_case_archives():
    assert read(b"") == []
    assert read(gzip.compress(record(0) + record(1)) + gzip.compress(b"")) == [0, 1]
    assert read(record(0, block=record(1))) == [0]
    assert read(record(0).replace(b"resource", b"resource\r\n  folded")) == [0]
    assert read(record(0) + gzip.compress(record(1))[:40]) == [
        0,
        "truncated gzip member",
    ]


@pytest.mark.parametrize("page_bytes", [100, 4096, gzip_member.PAGE_BYTES])
@pytest.mark.parametrize("level", [0, 6])
def test_truncated_gzip_member_yields_earlier_records_once(
    monkeypatch, page_bytes, level
):
    monkeypatch.setattr(gzip_member, "PAGE_BYTES", page_bytes)
    member = gzip.compress(b"".join(map(record, range(300))), level)
    assert read(member + record(300)) == list(range(301))
    *recovered_ids, reason = read(member[: len(member) * 9 // 10])
    assert reason == "truncated gzip member"
    assert recovered_ids == list(range(len(recovered_ids))) and len(recovered_ids) > 260


def test_recovery_from_corrupt_gzip_member_requires_valid_digest():
    record_without_digest = record(1).replace(b"WARC-Block-Digest", b"Other")
    corrupt_record = record(2)[:-5] + b"#\r\n\r\n"
    member = gzip.compress(
        record(0) + record_without_digest + corrupt_record + record(3) + record(4)
    )
    assert read(member[:-8]) == [0, 3, "truncated gzip member"]


def test_reads_large_gzip_member_with_bounded_memory(monkeypatch):
    monkeypatch.setattr(gzip_member, "PAGE_BYTES", 2**18)
    archive = io.BytesIO(gzip.compress(record(0, block=bytes(50_000)) * 1000, 1))
    tracemalloc.start()
    record_count = sum(isinstance(item, Record) for item in salvage(archive))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert record_count == 1000 and peak_bytes < 15_000_000


@pytest.mark.parametrize("noise", range(16_375, 16_388))
def test_finds_record_start_across_chunk_boundary(noise):
    assert read(bytes(noise) + record(1)) == ["no version line", 1]


@settings(max_examples=300, deadline=None)
@given(st.booleans(), st.integers(0, 1500), st.integers(0, 500), st.binary(max_size=40))
def test_recovers_intact_records_and_accounts_for_every_byte(
    compressed, offset, deleted_bytes, noise
):
    parts = [
        gzip.compress(record(n), mtime=0) if compressed else record(n) for n in range(8)
    ]
    original = b"".join(parts)
    archive = original[:offset] + noise + original[offset + deleted_bytes :]
    items = list(salvage(io.BytesIO(archive)))

    ranges = pairwise(accumulate(map(len, parts), initial=0))
    intact_ids = {
        n
        for n, (start, end) in enumerate(ranges)
        if end <= offset or start >= offset + deleted_bytes
    }
    blocks = {item.block for item in items if isinstance(item, Record)}
    assert {generate_text(n, 30).encode() for n in intact_ids} <= blocks
    assert [0, *(item.end for item in items)] == [
        *(item.start for item in items),
        len(archive),
    ]
    assert not any(
        isinstance(a, Gap) and isinstance(b, Gap) for a, b in pairwise(items)
    )


@pytest.mark.parametrize("streamed", [False, True])
def test_corrupt_archive_returns_intact_pages_and_a_gap(spark, tmp_path, streamed):
    folder = tmp_path / "a folder"
    rows = [(n, f"https://a.example/{n}", generate_text(n)) for n in range(20)]
    warc.write_archives(pages(spark, rows, partitions=1), str(folder))
    entry_to_corrupt = (
        warc.read_archives(spark, str(folder)).filter("page_id = 9").first()
    )

    (archive,) = folder.glob("*.warc.gz")
    content = bytearray(archive.read_bytes())
    content[entry_to_corrupt.start + 60] ^= 0xFF
    (tmp_path / "a copy.warc.gz").write_bytes(content)
    entries = warc.read_archives(spark, str(tmp_path / "a copy.warc.gz"), streamed)
    gaps = entries.filter("gap_reason IS NOT NULL")
    assert to_sorted_tuples(gaps, "start", "end") == [
        (entry_to_corrupt.start, entry_to_corrupt.end)
    ]
    intact_rows = to_sorted_tuples(
        entries.filter("gap_reason IS NULL"), "page_id", "url", "payload"
    )
    assert intact_rows == [(n, url, html.encode()) for n, url, html in rows if n != 9]


def test_standard_gzip_reads_archives_with_a_large_page(spark, tmp_path):
    rows = [*EDGE_CASE_PAGES, (9, "https://a.example/9", "long " * 3_500_000)]
    warc.write_archives(
        with_conflicting_columns(pages(spark, rows)), str(tmp_path / "out")
    )
    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("out/*.warc.gz")
    )
    record_types = sorted(
        item.headers["warc-type"] for item in salvage(io.BytesIO(decompressed))
    )
    assert record_types == ["response"] * 6 + ["revisit"] * 3


def test_archives_roll_over_by_size_and_round_trip_on_hadoop_filesystem(
    spark, tmp_path, configure
):
    configure({"fs.viewfs.mounttable.crawl.link./archives": tmp_path.as_uri()})
    rows = [(n, f"https://a.example/{n}", generate_text(n)) for n in range(1000)]
    for file_bytes in (100_000, 10**9):
        folder = f"viewfs://crawl/archives/{file_bytes}"
        warc.write_archives(
            pages(spark, rows, partitions=1), folder, file_bytes=file_bytes
        )
        actual = to_sorted_tuples(
            warc.read_archives(spark, folder), "page_id", "url", "payload"
        )
        assert actual == [(n, url, html.encode()) for n, url, html in rows]
        *sizes, max_size = sorted(
            path.stat().st_size for path in tmp_path.glob(f"{file_bytes}/p*")
        )
        assert max_size < 1.25 * file_bytes and all(
            size >= file_bytes for size in sizes[1:]
        )


def test_payloads_are_not_shuffled_with_broadcast_disabled(spark, tmp_path, configure):
    rows = [(n, None, generate_text(n % 100, 2000)) for n in range(200)]
    pages_df = spark.read.parquet(write_tables(tmp_path, pages=pages(spark, rows)))
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with recorded(spark) as metrics:
        warc.write_archives(pages_df, str(tmp_path / "out"))
    assert 0 < metrics.bytes_shuffled < sum(len(html) for *_, html in rows) / 20


def test_small_payloads_can_be_exempt_from_revisits(spark, tmp_path):
    rows = [(n, None, html) for n, html in enumerate(["é", "é", "éa", "éa"])]
    warc.write_archives(pages(spark, rows), str(tmp_path / "out"), min_revisit_bytes=3)
    index = warc.build_page_index(warc.read_archives(spark, str(tmp_path / "out")))
    expected = [(0, 2, None), (1, 2, None), (2, 3, None), (3, 3, 2)]
    assert to_sorted_tuples(index, "page_id", "payload_bytes", "refers_to") == expected


@pytest.mark.parametrize(
    "rows", [None, EDGE_CASE_PAGES, []], ids=["sample", "odd", "empty"]
)
def test_round_trip_matches_reference_sql(spark, sample, tmp_path, rows):
    folder = (
        sample if rows is None else write_tables(tmp_path, pages=pages(spark, rows))
    )
    actual_df = queries.archive_round_trip(spark, folder)
    assert_matches_sql(actual_df, build_statement("archive_round_trip"), folder)
