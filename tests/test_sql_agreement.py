"""Tests that every job with a reference SQL query matches it exactly on the sample tables plus edge-case rows."""

import pytest

from plantcast.plans import sql
from plantcast.plans.__main__ import get_jobs
from tests.helpers import assert_same_rows, run_named_query

JOBS = {name: job for name, job in get_jobs().items() if name in sql.names()}


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(spark, data_dir, duck, name):
    result = JOBS[name](spark, data_dir)
    expected = run_named_query(duck, name)
    assert expected
    assert result.columns == list(expected[0])
    assert_same_rows(result, expected)
