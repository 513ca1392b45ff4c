"""Test that every job with a reference SQL query returns the same result as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import NO_BROADCAST, assert_matches_reference_sql
from tillwise.jobs import get_reference_sql
from tillwise.jobs.registry import JOBS

# Spark session config for each dataset, keyed by fixture name.
SOURCES = {
    "sample": {},
    "awkward": NO_BROADCAST | {"spark.sql.session.timeZone": "America/New_York"},
    "empty": {},
}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected tests' comparisons concurrently, since one small job leaves most cores idle."""

    def run_comparison(job: str, source: str) -> None:
        session = spark.newSession()
        for key, value in SOURCES[source].items():
            session.conf.set(key, value)
        assert_matches_reference_sql(
            JOBS[job](session, source_dirs[source]), job, source_dirs[source]
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    source_dirs = {
        case["source"]: request.getfixturevalue(case["source"])
        for case in selected_cases
    }
    with ThreadPoolExecutor(5) as pool:
        yield {
            (case["job"], case["source"]): pool.submit(run_comparison, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("source", SOURCES)
@pytest.mark.parametrize("job", [name for name in JOBS if get_reference_sql(name)])
def test_job_matches_reference_sql(comparisons, job, source):
    comparisons[job, source].result()
