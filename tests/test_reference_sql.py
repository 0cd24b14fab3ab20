"""Every job that has reference SQL returns the same rows as DuckDB at sf0.01."""

import pytest

from tests.sql_compare import assert_same_rows, duckdb_over
from webtraffic.plans import jobs
from webtraffic.plans.reference_sql import reference_sql

SQL = reference_sql()


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def con(tables_dir):
    return duckdb_over(tables_dir)


def test_every_sql_file_names_a_job():
    assert all(hasattr(jobs, name) for name in SQL)


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, con, tables_dir, name):
    assert_same_rows(getattr(jobs, name)(spark, tables_dir), con, SQL[name])
