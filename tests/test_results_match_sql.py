"""Tests that each query with a reference SQL statement returns the same result as that SQL."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from flightmarts import plain_sql
from flightmarts.catalog import named_queries
from flightmarts.sources.schemas import RAW_TABLE_SCHEMAS
from tests.support import (
    SMALL_PARTITION_SETTINGS,
    assert_matches_sql,
    write_raw_file,
    raw_table,
    get_sample_dir,
)

QUERIES = named_queries()
QUERIES_WITH_SQL = sorted(QUERIES.keys() & plain_sql.list_statement_names())

# These queries scan ordered groups, so they have a second execution strategy.
ORDERED_QUERIES = (
    "aircraft_search",
    "airport_delay_percentiles",
    "delay_cascade_chains",
    "flight_delay_history",
    "flight_tracks",
    "flight_weather_nearest",
    "route_learning",
    "weather_impact_asof",
)

CASES = [
    *(
        (scenario, name)
        for scenario in ("sample", "awkward", "empty")
        for name in QUERIES_WITH_SQL
    ),
    *(("sliced", name) for name in ORDERED_QUERIES),
]


@pytest.fixture(scope="module")
def folders(
    awkward_dir: str, tmp_path_factory: pytest.TempPathFactory
) -> dict[str, str]:
    empty_dir = tmp_path_factory.mktemp("empty")
    for name in RAW_TABLE_SCHEMAS:
        write_raw_file(empty_dir, name, raw_table(name, []))
    return {
        "sample": get_sample_dir("sf0.01"),
        "awkward": awkward_dir,
        "sliced": awkward_dir,
        "empty": str(empty_dir),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently, since a single query leaves most cores idle."""

    def run_query(scenario: str, query_name: str) -> pa.Table:
        session = spark.newSession()
        for key, value in (
            SMALL_PARTITION_SETTINGS if scenario == "sliced" else {}
        ).items():
            session.conf.set(key, value)
        return QUERIES[query_name](session, folders[scenario]).toArrow()

    selected_tests = (
        item for item in request.session.items if "results" in item.fixturenames
    )
    cases = [
        (test.callspec.params["tables"], test.callspec.params["name"])
        for test in selected_tests
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_query_matches_reference_sql(results, folders, tables, name):
    assert_matches_sql(
        results[tables, name].result(), plain_sql.build_statement(name), folders[tables]
    )


def test_only_estimates_and_exports_lack_reference_sql():
    assert sorted(QUERIES.keys() - QUERIES_WITH_SQL) == [
        "approx_delay_percentiles",
        "approx_distinct_aircraft",
        "delay_risk_model",
        "position_source_coverage",
        "serving_static_publish",
        "warehouse_catalog",
        "web_bundle_export",
    ]
