"""Each job with reference SQL returns the same rows as DuckDB running that SQL."""

import glob
import math
import os
from collections import Counter
from datetime import datetime

import duckdb
import pytest

from curul.plans import jobs
from curul.streaming import jobs as streaming_jobs
from curul.plans.reference_sql import reference_sql

SQL = reference_sql()


def duck(folder):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return norm(list(v))
    if isinstance(v, datetime):
        return v.isoformat()
    if isinstance(v, int) and not isinstance(v, bool):
        return v
    return v


def compare(spark, folder, name):
    job = getattr(jobs, name, None) or getattr(streaming_jobs, name)
    df = job(spark, folder)
    got = Counter(tuple(norm(x) for x in row) for row in df.collect())
    con = duck(folder)
    rel = con.sql(SQL[name])
    want = Counter(tuple(norm(x) for x in row) for row in rel.fetchall())
    assert list(df.columns) == list(rel.columns)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{name}: {sum(missing.values())} rows missing, {sum(extra.values())} unexpected; "
        f"e.g. missing {list(missing)[:3]} unexpected {list(extra)[:3]}")
    return sum(want.values())


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, data_dir, name):
    n = compare(spark, data_dir, name)
    assert n > 0
