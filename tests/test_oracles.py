"""Every analysis with reference SQL must agree with DuckDB, on the sf0.01
tables and on the small tables full of NULLs, repeated rows and keys."""

import os

import pytest

from kestrel.jobs.registry import QUERIES
from kestrel.plans.oracle import all_sql
from tests.compare import assert_same, duck
from tests.conftest import data_root

SQL = all_sql()
FOLDERS = [f for f in ("sf0.01", "odd") if os.path.isdir(os.path.join(data_root(), f))]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, name, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_same(QUERIES[name](spark, data_dir), duck(data_dir), SQL[name])
