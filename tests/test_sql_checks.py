"""Queries compared with their reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from telestore.plans import requests, sensors
from telestore.plans.sql_checks import ORACLE_SQL

QUERIES = {
    "parameterized_query": sensors.parameterized_query,
    "bulk_append": sensors.bulk_append,
    "explode_resources": requests.explode_resources,
    "explode_metrics": requests.explode_metrics,
    "dedup_metrics": requests.dedup_metrics,
}


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 4)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _duck(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(data_dir, f)}')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_reference_sql(spark, mid_dir, name):
    got = sorted(tuple(_norm(v) for v in r) for r in QUERIES[name](spark, mid_dir).collect())
    want = sorted(tuple(_norm(v) for v in r) for r in _duck(mid_dir, ORACLE_SQL[name]))
    assert len(got) == len(want)
    assert got == want
