"""Check that each job with a reference SQL definition returns exactly the same result as that query."""

import pytest

from starloom.definitions import definition, has_definition
from tests.runs import JOBS, selected_jobs
from tests.support import assert_same_result

DEFINED_JOBS = list(filter(has_definition, JOBS))


@pytest.fixture(scope="module")
def runs(request, job_runs, any_extracts):
    return {name: job_runs.start(name, any_extracts) for name in selected_jobs(request)}


@pytest.mark.parametrize("name", DEFINED_JOBS)
def test_job_matches_sql_definition(name, runs, any_extracts):
    assert_same_result(runs[name].result().result, definition(name), any_extracts)
