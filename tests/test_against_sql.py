"""Each job with a SQL statement returns exactly the rows the statement states."""

from __future__ import annotations

import pytest

from agencyledger.plans import runs
from agencyledger.plans.sql import available, statement

import oracle


@pytest.fixture(scope="module")
def con(sf001):
    return oracle.duck(sf001)


@pytest.mark.parametrize("name", available())
def test_job_matches_sql(spark, sf001, con, name):
    job = getattr(runs, "run_" + name)
    oracle.assert_same(job(spark, sf001), con, statement(name))
