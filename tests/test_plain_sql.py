"""Check that each job with a reference SQL query returns the same rows as that query."""

from starloom.jobs import JOBS
from starloom.plain_sql import has_statement
from tests.support import assert_same_rows, parametrize_job_runs

JOBS_WITH_SQL = [name for name in JOBS if has_statement(name)]


@parametrize_job_runs(JOBS_WITH_SQL, ["odd_dir", "sample_dir"])
def test_job_matches_reference_sql(run):
    expected = run.plain_result(run.job_name)
    assert expected
    assert_same_rows(run.rows, expected)
