"""Each query with a plain-SQL statement must return exactly what DuckDB returns."""

from __future__ import annotations

import decimal
import os

import duckdb
import pytest

from cartonledger import run
from cartonledger.plans.expected_sql import BY_QUERY


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return round(v, 6)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_query_matches_sql(spark, folder, name):
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{folder}/{f}'")
    df = getattr(run, name)(spark, folder)
    columns = ", ".join(f'"{c}"' for c in df.columns)
    expected = con.execute(f"SELECT {columns} FROM ({BY_QUERY[name]})").fetchall()
    assert _rows(df.collect()) == _rows(expected)
