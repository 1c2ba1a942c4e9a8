"""Test every job that can be expressed in SQL against its reference query in DuckDB.

Each job runs on a stored dataset, and on edge-case rows in a session with large-data settings.
"""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from partflow.jobs import JOBS
from tests.comparing import assert_same_rows, run_sql
from tests.expected import EXPECTED_SQL
from tests.sessions import with_large_data_settings


@pytest.fixture(scope="module")
def folders(data_root, odd_dir) -> dict[str, Path]:
    return {"stored": data_root / "sf0.001", "odd": odd_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected jobs concurrently, since query planning dominates small jobs' runtime."""

    def run_job(job: str, data: str):
        session = (
            with_large_data_settings(spark) if data == "odd" else spark.newSession()
        )
        return JOBS[job](session, str(folders[data])).toArrow()

    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    cases = [item.callspec.params for item in selected_tests]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["job"], case["data"]): pool.submit(run_job, **case) for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["stored", "odd"])
@pytest.mark.parametrize("job", EXPECTED_SQL)
def test_job_matches_sql(job, data, results, folders):
    expected = run_sql(EXPECTED_SQL[job], folders[data])
    assert_same_rows(results[job, data].result(), expected)
    assert data == "stored" or len(
        expected
    ), "the odd rows should give every job something to do"
