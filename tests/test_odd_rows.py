"""Every job runs over the small copy of the tables with nulls, repeated rows and repeated keys."""

import os

import pytest

from shopledger import jobs

JOBS = sorted(n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
              and getattr(getattr(jobs, n), "__module__", "") == jobs.__name__)


@pytest.fixture(scope="module")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_odd_rows(spark, odd, name):
    df = getattr(jobs, name)(spark, odd)
    assert df.count() >= 0
    assert len(df.columns) == len(set(df.columns))
