"""Compare jobs with plain Python reference implementations on the edge-case tables."""

import pytest

from tests import by_hand
from tests.support import assert_same_rows, collect_sorted_rows
from tillwise.jobs.registry import JOBS


@pytest.fixture(scope="module")
def data(awkward) -> by_hand.Tables:
    return by_hand.Tables(awkward)


@pytest.mark.parametrize("job", [name for name in JOBS if hasattr(by_hand, name)])
def test_job_matches_python_reference(spark, awkward, data, job):
    expected = list(getattr(by_hand, job)(data))
    assert expected
    assert_same_rows(collect_sorted_rows(JOBS[job](spark, awkward)), expected)
