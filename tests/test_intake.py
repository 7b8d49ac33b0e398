"""Tests for CSV and JSON ingestion. All records, including the corrupt ones, are synthetic."""

from __future__ import annotations

import csv
import gzip
import io
import json
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from tests.building import list_parquet_files, to_sorted_tuples
from tests.event_log import recorded
from tests.test_sources import EDGE_CASE_STRINGS
from tillpoints import Inputs, Intake, Source
from tillpoints.cli import main
from tillpoints.sources.inputs import MissingSourceError
from tillpoints.sources.intake import RejectedDeliveryError
from tillpoints.sources.schemas import SchemaError

HEADER = "store_key,store_code,chain_key"


@pytest.fixture
def intake(spark, tmp_path):
    return Intake(spark, str(tmp_path / "taken"), "dim_store")


@pytest.fixture
def deliver(spark, tmp_path_factory):
    """Return a function that writes files of one format to a new folder and reads their records."""

    def write_and_read_records(
        format_name: str, *contents: str | bytes, **source_kwargs
    ):
        folder = tmp_path_factory.mktemp("sent")
        for index, content in enumerate(contents):
            data = content if isinstance(content, bytes) else content.encode()
            (folder / f"{index}.{format_name}").write_bytes(data)
        return Source(str(folder), format_name, **source_kwargs).records(
            spark, "dim_store"
        )

    return write_and_read_records


def quarantined(intake) -> list[tuple]:
    rows = to_sorted_tuples(
        intake.quarantine(), "file", "record", "reason", "bad_columns"
    )
    return [(Path(file).name, *rest) for file, *rest in rows]


def test_quarantines_invalid_csv_records_with_file_raw_text_and_reason(intake, deliver):
    first_csv = f'{HEADER}\n1,"x\ny,z",1\n2,S2\nn/a,"a\n""b""",1.5\n\n4,,\n'
    second_csv = f'{HEADER}\n5,"",2\n6,S6,1,extra\n7, S7 ,99999999999\n8,"never closed,1\n9,S9,1\n'
    assert intake.take_in(deliver("csv", first_csv, second_csv), "day-1") == (3, 5)
    assert to_sorted_tuples(intake.accepted()) == [
        (1, "x\ny,z", 1),
        (4, None, None),
        (5, "", 2),
    ]
    assert quarantined(intake) == [
        ("0.csv", "2,S2", "malformed", None),
        ("0.csv", 'n/a,"a\n""b""",1.5', "bad_value", "store_key,chain_key"),
        ("1.csv", "6,S6,1,extra", "malformed", None),
        ("1.csv", "7, S7 ,99999999999", "bad_value", "chain_key"),
        ("1.csv", '8,"never closed,1\n9,S9,1', "malformed", None),
    ]


def test_json_line_must_be_exactly_one_object(intake, deliver):
    valid = '{"store_key": 1, "store_code": " é ", "chain_key": null, "other": [1]}'
    malformed = [
        valid[:-1],
        valid * 2,
        f"{valid},{valid}",
        valid + "]",
        f"[{valid}]",
        "null",
        "?",
    ]
    wrong_type = '{"store_key": "n/a", "chain_key": 2}'
    text = "\n".join([*malformed, valid, "  ", "{}", wrong_type])
    counts = intake.take_in(deliver("json", text, b'{"store_code": "\xff"}'), "day-1")
    assert counts == (2, len(malformed) + 2)
    assert to_sorted_tuples(intake.accepted()) == [(1, " é ", None), (None, None, None)]
    assert set(quarantined(intake)) == {
        *(("0.json", line, "malformed", None) for line in malformed),
        ("0.json", wrong_type, "bad_value", "store_key"),
        ("1.json", '{"store_code": "�"}', "malformed", None),
    }


def as_csv(row: tuple) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=csv.QUOTE_NONNUMERIC).writerow(row)
    return buffer.getvalue().removesuffix("\r\n")


def as_json(row: tuple) -> str:
    return json.dumps(dict(zip(HEADER.split(","), row)), ensure_ascii=False)


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
@pytest.mark.parametrize("format_name, spelled", [("csv", as_csv), ("json", as_json)])
def test_accepted_and_quarantined_records_reconcile_with_input(
    spark, intake, deliver, format_name, spelled, ending
):
    rng = Random(0)
    valid_rows = []
    invalid_lines = []
    lines = []
    for key in range(4000):
        row = (key, rng.choice(EDGE_CASE_STRINGS[1:]), key % 3)
        draw = rng.random()
        if draw < 0.1:
            invalid_lines.append(
                spelled((*row[:2], "n/a")) if draw < 0.05 else spelled(row)[:-2]
            )
        else:
            valid_rows.append(row)
        lines.append(invalid_lines[-1] if draw < 0.1 else spelled(row))
    header = [HEADER] * (format_name == "csv")
    records = deliver(
        format_name, *(ending.join(header + lines[i::3]) for i in range(3))
    )
    with recorded(spark) as metrics:
        assert intake.take_in(records, "all") == (len(valid_rows), len(invalid_lines))
    assert [
        (stage.rows_read, stage.rows_shuffled) for stage in metrics.stages.values()
    ] == [(4000, 0)]
    assert to_sorted_tuples(intake.accepted()) == valid_rows
    assert to_sorted_tuples(intake.quarantine(), "record") == sorted(zip(invalid_lines))


def test_read_options_apply_per_source(spark, intake, deliver, tmp_path):
    text = "note;chain_key;store_code;store_key\nx;1;a␛nb;1\nx;?;␛n;2\n"
    intake.take_in(deliver("csv", text, options={"sep": ";"}, escaped=True), "escaped")
    text_with_bom = f"\N{BYTE ORDER MARK}{HEADER}\n3,␛n,1\n"
    (tmp_path / "d.csv.gz").write_bytes(gzip.compress(text_with_bom.encode()))
    intake.take_in(
        Source(f"{tmp_path}/d.csv.gz", "csv").records(spark, "dim_store"), "packed"
    )
    assert to_sorted_tuples(intake.accepted()) == [(1, "a\nb", 1), (3, "␛n", 1)]
    assert quarantined(intake) == [("0.csv", "x;?;␛n;2", "bad_value", "chain_key")]


def test_delivery_is_overwritten_only_by_accepted_redelivery(
    spark, intake, deliver, tmp_path
):
    def read_keys() -> list[tuple]:
        inputs = Inputs(spark, {"dim_store": Source(str(tmp_path / "taken"), "intake")})
        return to_sorted_tuples(inputs.raw("dim_store"), "store_key")

    with pytest.raises(MissingSourceError, match="dim_store"):
        read_keys()
    intake.take_in(deliver("csv", f"{HEADER}\n"), "000")
    assert read_keys() == []
    intake.take_in(deliver("csv", f"{HEADER}\n1,S1,1\n2,S2"), "001", max_bad_share=0.5)
    intake.take_in(deliver("csv", f"{HEADER}\n3,S3,1"), "002")
    with pytest.raises(RejectedDeliveryError, match="2 of the 3 records of 001"):
        intake.take_in(
            deliver("csv", f"{HEADER}\n9,S9,1\n1\n2"), "001", max_bad_share=0.5
        )
    assert read_keys() == [(1,), (3,)] and to_sorted_tuples(
        intake.quarantine(), "delivery"
    ) == [("001",)]

    intake.take_in(deliver("csv", f"{HEADER}\n1,S1,1\n2,S2,1"), "001")
    assert read_keys() == [(1,), (2,), (3,)] and quarantined(intake) == []


def test_file_level_errors_fail_ingestion(spark, intake, deliver):
    with pytest.raises(SchemaError, match="lacks the columns chain_key"):
        deliver("csv", "store_key,store_code\n1,S1")
    with pytest.raises(SchemaError, match="lacks the columns chain_key"):
        deliver("json", '{"store_key": 1\n{"store_key": 1, "store_code": "S1"}')
    with pytest.raises(Exception, match="header does not conform"):
        intake.take_in(
            deliver("csv", f"{HEADER}\n1,S,2", "chain_key,store_code,store_key"), "two"
        )
    with pytest.raises(ValueError, match="name"):
        intake.take_in(deliver("csv", HEADER), "../elsewhere")
    with pytest.raises(ValueError, match="csv or json"):
        Source("/some/place").records(spark, "dim_store")
    assert intake.records().count() == 0


def test_cli_reports_record_counts_per_file(spark, tmp_path, capsys):
    (tmp_path / "stores.csv").write_text(f"{HEADER}\n1,S1,1\n2,S2,x\n")
    sources = {"dim_store": {"location": f"{tmp_path}/stores.csv", "format": "csv"}}
    (tmp_path / "sources.json").write_text(json.dumps(sources))
    command = (
        f"take-in dim_store --sources {tmp_path}/sources.json --folder {tmp_path}/taken"
    )
    main([*command.split(), "--delivery", "monday", "--out", f"{tmp_path}/out"])
    report = to_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/out").drop("delivery", "file")
    )
    assert report == [
        ("accepted", None, None, 1),
        ("quarantined", "bad_value", "chain_key", 1),
    ]
    with pytest.raises(SystemExit, match="2"):
        main([*command.split(), "--delivery", "tuesday", "--max-bad-share", "0.1"])
    assert "1 of the 2 records" in capsys.readouterr().err


def test_ingestion_limits_task_size_and_compresses_output(intake, deliver, configure):
    configure(
        {
            "spark.sql.files.minPartitionNum": "1",
            "spark.tillpoints.feedBytesPerTask": "64",
        }
    )
    records = deliver("csv", *(f"{HEADER}\n{key},S{key},1\n" for key in range(6)))
    with recorded(intake.spark) as metrics:
        assert intake.take_in(records, "first") == (6, 0)
    assert metrics.most_written == 1
    columns = (
        pq.read_metadata(file).row_group(0).column(0)
        for file in list_parquet_files(intake.path)
    )
    assert {column.compression for column in columns} == {"ZSTD"}
