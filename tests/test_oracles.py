"""Every query with a DuckDB statement of its result, compared row for row."""

import os

import pytest

from tests.compare import assert_same, duck
from tests.conftest import data_dir
from tests.oracle_cases import CASES

DIRS = [d for d in ("sf0.001", "odd") if os.path.isdir(data_dir(d))]


@pytest.fixture(scope="module", params=DIRS)
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_duckdb(spark, folder, con, name):
    query, sql = CASES[name]
    assert_same(query(spark, folder), con, sql)
