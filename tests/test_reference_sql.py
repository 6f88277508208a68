"""Every job that has reference SQL returns exactly the rows DuckDB computes from the flat tables."""

from __future__ import annotations

import pytest

from nestload import entrypoints
from nestload.plans.sql import reference_sql
from tests.compare import assert_same_rows, duck_rows
from tests.conftest import tables_dir

SQL = reference_sql()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, name, scale):
    folder = tables_dir(scale)
    result = getattr(entrypoints, name)(spark, folder)
    assert_same_rows(result.collect(), duck_rows(folder, SQL[name]), name)
