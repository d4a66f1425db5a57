"""Each query with reference SQL gives the same rows as DuckDB running it."""

import pytest

from bolsaflow.plans import jobs
from oracle import SQL_DIR, compare, reference_sql

NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, small, name):
    assert compare(getattr(jobs, name)(spark, small), small, reference_sql(name)) is None
