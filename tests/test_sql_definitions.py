"""Every job with a SQL definition returns exactly the same rows as that query."""

import pytest

from tastemill.jobs import all_jobs
from tests.support import assert_matches_sql, sql_definition

JOBS = {name: job for name, job in all_jobs().items() if sql_definition(job)}

pytestmark = pytest.mark.parametrize("job", JOBS.values(), ids=JOBS)


def test_matches_sql_on_sample_data(spark, small_dir, job):
    assert_matches_sql(job(spark, small_dir), job, small_dir)


@pytest.mark.usefixtures("no_broadcast")
def test_matches_sql_on_skewed_edge_case_data_without_broadcast(spark, odd_dir, job):
    assert_matches_sql(job(spark, odd_dir), job, odd_dir)


def test_matches_sql_on_empty_tables(spark, empty_dir, job):
    assert_matches_sql(job(spark, empty_dir), job, empty_dir)
