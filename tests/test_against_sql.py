"""Every query with reference SQL returns exactly what the SQL states."""

from __future__ import annotations

import pytest

from postlens.plans import catalog
from postlens.plans.oracles import oracle_queries
from tests.compare import assert_same_rows, duck_connection

SQL = oracle_queries()
# Doubles are compared to 6 decimals after rounding; distances and
# silhouettes are sums of a few thousand terms.
DIGITS = 6


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_sql(spark, data_root, scale, name):
    tables = f"{data_root}/{scale}"
    df = getattr(catalog, name)(spark, tables)
    got = [tuple(r) for r in df.collect()]
    con = duck_connection(tables)
    rel = con.sql(SQL[name])
    assert df.columns == list(rel.columns)
    want = rel.fetchall()
    assert_same_rows(got, want, DIGITS)
