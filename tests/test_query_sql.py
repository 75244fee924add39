"""Every query that has a plain-SQL statement returns exactly what DuckDB
computes from that statement over the same tables."""

from __future__ import annotations

import os

import pytest

from compare import compare, duckdb_over
from fxstar.plans import queries
from fxstar.streaming import queries as streaming_queries

SQL_NAMES = sorted(p.stem for p in queries.SQL_FOLDER.glob("*.sql"))


def _folders():
    root = os.environ["TEST_DATA_DIR"].rstrip("/")
    out = [f"{root}/sf0.001"]
    if os.path.isdir(f"{root}/odd"):
        out.append(f"{root}/odd")
    return out


@pytest.mark.parametrize("folder", _folders(), ids=lambda f: f.rsplit("/", 1)[-1])
@pytest.mark.parametrize("name", SQL_NAMES)
def test_query_matches_sql(spark, folder, name):
    con = duckdb_over(folder)
    query = getattr(queries, name, None) or getattr(streaming_queries, name)
    df = query(spark, folder)
    ok, message = compare(df, con, queries.query_sql(name))
    assert ok, message
