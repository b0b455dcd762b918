"""Check that every job with a SQL specification returns the same rows as that query."""

import pytest

from emberdesk.jobs import JOBS
from emberdesk.specifications import sql_for
from tests.support import assert_same_rows, run_sql

parametrize_jobs = pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if sql_for(job)]
)


@parametrize_jobs
def test_job_matches_sql_on_sample_tables(spark, small, name):
    assert_same_rows(JOBS[name](spark, small), run_sql(sql_for(JOBS[name]), small))


@parametrize_jobs
def test_job_matches_sql_on_edge_case_tables_with_hot_keys_split(
    spark, odd, as_if_huge, name
):
    expected = run_sql(sql_for(JOBS[name]), odd)
    assert expected
    assert_same_rows(JOBS[name](spark, odd), expected)
