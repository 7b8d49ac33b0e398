"""Tests for programme settings, scopes and the shared folder."""

from __future__ import annotations

from decimal import Decimal
from types import SimpleNamespace

import pytest

from tests.building import to_sorted_tuples
from tillpoints import Chain, Programme, Scope
from tillpoints.session import create_literal_df, new_temp_path, get_shared_folder


def test_loads_programme_from_settings():
    chains = [{"name": "NORTH", "code": "07", "key": 7}]
    programme = Programme.from_settings({"chains": chains, "tax_factor": 1.21})
    assert programme.chain("NORTH ") == Chain("NORTH", "07", 7)
    assert (programme.tax_factor, programme.amount_per_point) == (
        Decimal("1.21"),
        Decimal("7.5"),
    )


@pytest.mark.parametrize(
    "faulty", [{"chains": []}, {"amount_per_point": 0}, {"tax_factr": 1}]
)
def test_rejects_invalid_settings(faulty):
    with pytest.raises(ValueError):
        Programme.from_settings(faulty)


@pytest.mark.parametrize(
    "days", [(20240230, None), (20240302, 20240301), (None, 202403)]
)
def test_rejects_invalid_date_ranges(days):
    with pytest.raises(ValueError):
        Scope(("01",), *days)


@pytest.mark.parametrize(
    "scope",
    [
        Scope(("01",)),
        Scope(("01", "02"), 20240302, 20240303),
        Scope.of([("01", 20240301), ("02", 20240303)]),
        Scope.of([]),
    ],
)
def test_row_filter_keeps_only_rows_in_scope(spark, scope):
    pairs = [
        (chain, 20240301 + offset)
        for chain in ("01", "02", "03")
        for offset in range(4)
    ]
    filtered_df = create_literal_df(spark, pairs, "chain_code string, day int").filter(
        scope.row_filter()
    )
    assert to_sorted_tuples(filtered_df) == [
        pair for pair in pairs if scope.covers(*pair)
    ]


def test_temp_paths_are_under_checkpoint_dir(spark):
    assert new_temp_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir") + "/x-"
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
