"""Jobs against plain reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import pytest

from munitab.plans import crime
from tests.compare import rows_of_spark, rows_of_sql


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_units_fetched_within_five_percent(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    got = {r[0]: r for r in rows_of_spark(crime.approx_units_fetched(spark, tables_dir))}
    want = {r[0]: r for r in rows_of_sql(tables_dir, crime.UNITS_FETCHED_SQL)}
    assert got.keys() == want.keys()
    for preset, (_, n_pages, n_units) in want.items():
        assert got[preset][1] == n_pages
        assert abs(got[preset][2] - n_units) <= 0.05 * n_units
