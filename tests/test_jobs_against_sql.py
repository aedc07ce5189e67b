"""Compare every job that has an exact SQL equivalent with its reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fallow.plans import JOBS
from fallow.plans.statements import has_statement, build_statement
from tests.support import assert_same_rows, run_sql

JOBS_WITH_SQL = [job for job in JOBS if has_statement(job)]


@pytest.fixture(scope="module")
def results(spark, request):
    """Run the selected cases concurrently, since a single small job leaves most cores idle."""

    def run_job(job: str, input_dir: str):
        return JOBS[job](spark, input_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["job"], case["tables"]): pool.submit(
            run_job, case["job"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables", "empty_tables"])
@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_reference_sql(results, request, job, tables):
    expected = run_sql(request.getfixturevalue(tables), build_statement(job))
    assert_same_rows(results[job, tables].result(), expected)
