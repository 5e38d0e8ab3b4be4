"""Every job with a DuckDB reference query returns exactly what the query states."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from fleetscope.plans import jobs
from fleetscope.plans.reference_sql import reference_sql

TABLES = ["telemetry", "telemetry_files", "performance_summary", "known_nodes"]


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


@pytest.fixture(scope="module")
def duck(medium_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(medium_dir, t)}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_job_matches_reference_sql(spark, duck, medium_dir, name):
    rel = duck.execute(reference_sql()[name])
    exp_cols = [d[0] for d in rel.description]
    expected = sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=_key)
    df = getattr(jobs, name)(spark, medium_dir)
    assert df.columns == exp_cols
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)
    assert got == expected
