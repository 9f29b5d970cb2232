"""Test that jobs without a SQL definition return no rows for empty source tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from tilth.definitions import has_definition
from tilth.jobs import JOBS

JOBS_WITH_SQL = [name for name in JOBS if has_definition(name)]
JOBS_WITHOUT_SQL = [name for name in JOBS if not has_definition(name)]


@pytest.fixture(scope="module")
def results(request, spark, harsh_spark):
    """Run the selected cases concurrently, since query planning dominates runtime on tables this small."""
    with ThreadPoolExecutor(6) as pool:
        futures = {}
        for case in (
            item.callspec.params
            for item in request.session.items
            if item.module is request.module
        ):
            session = harsh_spark if case["tables"] == "awkward_dir" else spark
            job_args = (
                JOBS[case["job"]],
                session,
                request.getfixturevalue(case["tables"]),
            )
            futures[case["job"], case["tables"]] = pool.submit(_run_job, *job_args)
        yield futures
        pool.shutdown(cancel_futures=True)


def _run_job(job, session, data_dir):
    return job(session, data_dir).toArrow()


@pytest.mark.parametrize("job", JOBS_WITHOUT_SQL)
@pytest.mark.parametrize("tables", ["empty_dir"])
def test_job_returns_no_rows_for_empty_tables(results, job, tables):
    assert results[job, tables].result().num_rows == 0
