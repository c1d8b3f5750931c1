"""End-to-end tests that compare jobs with their reference SQL on full-city, edge-case and empty datasets."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import suppress

import pytest

from tests.comparing import assert_same_rows, run_sql
from tripmart.definitions import has_sql, load_sql
from tripmart.jobs import JOBS


@pytest.fixture(scope="module")
def results(
    request: pytest.FixtureRequest, spark
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently, since Spark query planning dominates runtime on inputs this small."""

    def run_job(name: str, data_dir: str):
        return JOBS[name](spark, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    executor, futures = ThreadPoolExecutor(6), {}
    for case in cases:
        # A data fixture raises a skip if its dataset is unavailable. Suppress it so the other cases still run.
        with suppress(pytest.skip.Exception):
            futures[case["name"], case["data"]] = executor.submit(
                run_job, case["name"], request.getfixturevalue(case["data"])
            )
    yield futures
    executor.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["city_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", [name for name in JOBS if has_sql(name)])
def test_job_matches_reference_sql(name, data, results, request):
    expected = run_sql(request.getfixturevalue(data), load_sql(name))
    assert_same_rows(results[name, data].result(), expected)


@pytest.mark.parametrize("data", ["empty_dir"])
@pytest.mark.parametrize("name", [name for name in JOBS if not has_sql(name)])
def test_job_without_sql_handles_empty_tables(name, data, results):
    expected_row_count = 1 if name == "approx_distinct_trips" else 0
    assert results[name, data].result().num_rows == expected_row_count
