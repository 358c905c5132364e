"""Tests that jobs without reference SQL handle empty input tables."""

import inspect

import pytest

from tastemill.jobs import all_jobs
from tastemill.settings import ModelSettings
from tests.support import sql_definition

JOBS = {name: job for name, job in all_jobs().items() if not sql_definition(job)}
EXPECTED_SUMMARY_ROW_COUNTS = {
    "evaluate_rating_model": 1,
    "tune_rating_model": 2,
    "stream_refresh_model": 1,
}
FAST_FIT_KWARGS = {"settings": ModelSettings(iterations=2), "iteration_counts": (2,)}


@pytest.mark.parametrize("name", JOBS)
def test_empty_input_returns_no_rows_or_summary_only(spark, empty_dir, name):
    parameters = inspect.signature(JOBS[name]).parameters
    options = {
        option: value
        for option, value in FAST_FIT_KWARGS.items()
        if option in parameters
    }
    assert len(
        JOBS[name](spark, empty_dir, **options).collect()
    ) == EXPECTED_SUMMARY_ROW_COUNTS.get(name, 0)
