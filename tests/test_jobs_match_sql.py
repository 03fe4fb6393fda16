"""Check each job that has a SQL equivalent against it on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from spillgate import jobs
from spillgate.jobs.sql import equivalent_sql
from tests.support import assert_matches_sql


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run all selected cases concurrently, since query planning dominates the runtime on tiny tables."""

    def compare(job, data_dir):
        assert_matches_sql(getattr(jobs, job)(spark, data_dir), job, data_dir)

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["job"], case["data"]): pool.submit(
                compare, case["job"], request.getfixturevalue(case["data"])
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["small_data", "awkward_data", "empty_data"])
@pytest.mark.parametrize("job", [name for name in jobs.__all__ if equivalent_sql(name)])
def test_job_matches_equivalent_sql(comparisons, job, data):
    comparisons[job, data].result()
