"""Every job with a plain-SQL statement returns the same rows as DuckDB does for it."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
import pytest

from hiremap import jobs
from hiremap.plans.statements import job_statements


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    # Floats are compared with a tolerance below, so they do not take part in the order.
    return repr(tuple(None if isinstance(x, float) else x for x in row)), repr(row)


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_sort_key)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


# The small scale and, when present, the copy of the tables with nulls, repeated rows
# and repeated keys.
FOLDERS = ("sf0.001", "odd")


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"create view {name} as select * from read_parquet('{path}')")
    return con


@pytest.mark.parametrize("name", sorted(job_statements()))
def test_job_matches_statement(spark, duck, folder, name):
    df = getattr(jobs, name)(spark, folder)
    res = duck.execute(job_statements()[name])
    assert list(df.columns) == [d[0] for d in res.description]
    got, expected = _rows(df.collect()), _rows(res.fetchall())
    assert len(got) == len(expected)
    bad = [(g, e) for g, e in zip(got, expected) if not _same(g, e)]
    assert not bad, bad[:3]
