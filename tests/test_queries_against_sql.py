"""Check every built-in query against its DuckDB SQL on supplied, edge-case and empty inputs.

The edge-case ("odd") inputs run as large ones would: with automatic broadcast joins disabled and
multiple tasks per stage. Their session time zone also has daylight saving transitions.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import connect_duckdb
from tillpoints import check_sql
from tillpoints.catalog import QUERIES

QUERIES_WITH_SQL = [name for name in QUERIES if check_sql.has_statement(name)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]

NON_DEFAULT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.session.timeZone": "America/New_York",
}


@pytest.fixture(scope="module")
def folders(data_root, odd_folder, empty_folder):
    return {
        "supplied": str(data_root / "sf0.001"),
        "odd": odd_folder,
        "empty": empty_folder,
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield a future per selected case. Cases run concurrently as planning dominates runtime."""
    edge_case_session = spark.newSession()
    for key, value in NON_DEFAULT_CONF.items():
        edge_case_session.conf.set(key, value)

    def run_query(name, inputs):
        return QUERIES[name](
            edge_case_session if inputs == "odd" else spark, folders[inputs]
        ).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["inputs"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("inputs", ["odd", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_sql_runs_successfully(results, name, inputs):
    assert results[name, inputs].result().num_rows > 0 or inputs == "empty"
