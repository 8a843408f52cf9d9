"""Check that each job with a SQL equivalent returns the same rows and schema as its reference query."""

import pytest

from peerloom.plans.catalog import JOBS
from tests.support import SQL_STATEMENTS, normalize_rows, query


@pytest.mark.parametrize("job", SQL_STATEMENTS)
@pytest.mark.parametrize("school", ["crowded", "odd", "tiny", "empty"])
def test_job_matches_reference_sql(school, job, schools):
    session, folder = schools[school]
    actual = JOBS[job](session, folder).toArrow()
    expected = query(folder, SQL_STATEMENTS[job])
    assert actual.schema.names == expected.schema.names
    assert normalize_rows(actual) == normalize_rows(expected)
    assert actual.schema.types == expected.schema.types
