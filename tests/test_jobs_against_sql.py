"""Every job that has expected-result SQL, run on the sf0.01 tables and compared with
DuckDB's answer as a multiset (same column names, same rows)."""

import pytest

from pixflat import jobs, sql
from tests.compare import diff, duck


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", sql.available())
def test_job_matches_sql(spark, folder, con, name):
    result = getattr(jobs, name)(spark, folder)
    problem = diff(result, con, sql.load(name))
    assert problem is None, problem
