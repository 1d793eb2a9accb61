"""Every job that has reference SQL returns the same rows as DuckDB running that SQL."""

import os

import pytest

from salescope.operators.reference_sql import available, reference_sql
from salescope.plans import jobs
from tests.compare import assert_same, duck
from tests.conftest import data_root

# Shared building blocks of the SQL files; they are not jobs of their own.
HELPERS = {"periods", "categories"}
JOBS = [n for n in available() if n not in HELPERS and hasattr(jobs, n)]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request):
    root = os.path.join(data_root(), request.param)
    return root, duck(root)


@pytest.mark.parametrize("name", JOBS)
def test_matches_reference_sql(spark, dataset, name):
    root, con = dataset
    df = getattr(jobs, name)(spark, root)
    assert_same(df, con, reference_sql(name))
