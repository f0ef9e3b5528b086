"""Queries against their expected-result SQL run in DuckDB over the same tables (sf0.01)."""

import decimal
import math
import os

import duckdb
import pytest

from cartonwise import jobs
from cartonwise.operators.sql import expected_sql
from cartonwise.sources.tables import INPUT_TABLES

SQL = expected_sql()


def normalise(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if hasattr(value, "isoformat"):
        return value.isoformat().replace("T", " ")
    return value


def rows_key(rows):
    return sorted((tuple(normalise(v) for v in r) for r in rows), key=lambda t: tuple((v is None, str(v)) for v in t))


@pytest.fixture(scope="module")
def duck(data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_expected_sql(spark, data_dir, duck, name):
    folder = os.path.join(data_dir, "sf0.01")
    got = getattr(jobs, name)(spark, folder)
    want = duck.execute(SQL[name]).fetchall()
    spark_rows = [tuple(r) for r in got.collect()]
    assert len(spark_rows) == len(want)
    assert rows_key(spark_rows) == rows_key(want)
