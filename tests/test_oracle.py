"""Every query with reference SQL matches it on the small and mid-size tables."""

from __future__ import annotations

import pytest

from paddock import jobs
from paddock.plans.oracle import ORACLE_SQL
from tests.compare import assert_same
from tests.conftest import sf_dir


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_reference_sql(spark, name, sf):
    folder = sf_dir(sf)
    df = getattr(jobs, name)(spark, folder)
    assert_same(df, ORACLE_SQL[name], folder)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_odd_rows(spark, name):
    folder = sf_dir("odd")
    df = getattr(jobs, name)(spark, folder)
    assert_same(df, ORACLE_SQL[name], folder)
