"""Every job with an SQL statement agrees with it on the odd and smallest samples."""

import pytest

from starloom import jobs
from starloom.plans import sql
from tests.compare import same_rows
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sql.available())
def test_job_matches_sql_statement(spark, name, scale):
    folder = data_dir(scale)
    ok, msg = same_rows(getattr(jobs, name)(spark, folder), sql.statement(name), folder, None if sql.is_exact(name) else 1e-9)
    assert ok, msg
