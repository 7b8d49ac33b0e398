"""Tests for the CLI, run in the shared test Spark session."""

from __future__ import annotations

import json

import pytest

from tests import worked_day
from tests.building import build_dataframe, to_sorted_tuples, write_inputs
from tillpoints import Source
from tillpoints.cli import main


@pytest.fixture
def close_command(spark, tmp_path):
    """Return CLI arguments to close the example day with a JSON rules file and CSV products."""
    tables = worked_day.build_tables()
    products_source = {"location": str(tmp_path / "products"), "format": "csv"}
    Source(**products_source).create(
        build_dataframe(spark, "products", tables.pop("products"))
    )
    rules = {
        "campaign_promos": ["900"],
        "campaign_products": ["PM"],
        "excluded_stores": ["S004"],
    }
    (tmp_path / "sources.json").write_text(json.dumps({"products": products_source}))
    (tmp_path / "rules.json").write_text(json.dumps(rules))
    return (
        f"close --inputs {write_inputs(tmp_path / 'inputs', **tables)}"
        f" --sources {tmp_path}/sources.json --programme {tmp_path}/rules.json"
        f" --warehouse {tmp_path}/warehouse --from {worked_day.DAY} --to {worked_day.DAY}"
    ).split()


def test_close_prints_audit_totals(close_command, capsys):
    main([*close_command, "--chain", "ALPHA"])
    assert "|23.750" in capsys.readouterr().out


def test_invalid_arguments_exit_with_clear_error(close_command, tmp_path, capsys):
    (tmp_path / "typo.json").write_text('{"tax_factr": 1}')
    stream_command = [
        "stream",
        "balances",
        "--landing",
        str(tmp_path),
        "--folder",
        f"{tmp_path}/live",
    ]
    error_cases = {
        "unknown chain 'ALFA'": [*close_command, "--chain", "ALFA"],
        "no setting tax_factr": [
            *close_command,
            "--programme",
            f"{tmp_path}/typo.json",
        ],
        "No such file": [*close_command, "--sources", f"{tmp_path}/absent.json"],
        "there is no ledger": ["repair", "--warehouse", f"{tmp_path}/mistyped"],
        "has no folder ledger_history": stream_command,
    }
    for message, arguments in error_cases.items():
        with pytest.raises(SystemExit, match="2"):
            main(arguments)
        assert message in capsys.readouterr().err


def test_query_writes_to_output_folder(spark, odd_folder, tmp_path):
    main(
        [
            "query",
            "product_counts",
            "--inputs",
            odd_folder,
            "--out",
            f"{tmp_path}/counts",
        ]
    )
    scopes = to_sorted_tuples(spark.read.parquet(f"{tmp_path}/counts"), "scope")
    assert scopes == [("01",), ("02",), ("master",)]


def test_report_reads_ledger_written_by_close(spark, close_command, tmp_path):
    main([*close_command, "--chain", "ALPHA", "--fact-folder", f"{tmp_path}/facts"])
    assert spark.read.parquet(f"{tmp_path}/facts").count() == 11
    main(
        f"query monthly_statements --warehouse {tmp_path}/warehouse --out {tmp_path}/out".split()
    )
    balances = to_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/out"), "customer_id", "closing_balance"
    )
    assert balances == [("C1", "-586.000"), ("C2", "5.000")]


@pytest.mark.parametrize("name", ["ticket_points", "ticket_total_check"])
def test_query_accepts_chain_date_range_and_rules(spark, odd_folder, tmp_path, name):
    (tmp_path / "rules.json").write_text(
        '{"chains": [{"name": "ONLY", "code": "02", "key": 2}]}'
    )
    main(
        f"query {name} --inputs {odd_folder} --programme {tmp_path}/rules.json --chain ONLY"
        f" --from 20240229 --to 20240229 --out {tmp_path}/out".split()
    )
    chain_days = to_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/out"), "chain_code", "day"
    )
    assert set(chain_days) == {("02", 20240229)}
