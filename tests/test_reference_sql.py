"""Each job with a reference SQL statement beside it must return the same rows as DuckDB."""

import datetime as dt
import math
import os

import duckdb
import pytest

from conftest import DATA_ROOT
from tabspark.plans import evaluation, preparation, profiling, scoring, search

MODULES = [preparation, profiling, evaluation, search, scoring]
TABLES = ["districts", "district_revisions", "fold_predictions", "search_specs", "search_trials", "scaler_fits",
          "fitted_models"]
FOLDERS = ["sf0.001", "odd"]


def pairs():
    out = []
    for mod in MODULES:
        for name in dir(mod):
            if name.endswith("_SQL") and not name.startswith("_"):
                job = name[:-4].lower()
                if callable(getattr(mod, job, None)):
                    out.append((job, getattr(mod, job), getattr(mod, name)))
    return out


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    if isinstance(v, bool) or v is None or isinstance(v, str):
        return v
    if isinstance(v, (int, float)):
        return float(v)
    return v


def _key(row):
    def k(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, "nan") if math.isnan(v) else (1, f"{v:.7g}")
        return (2, str(v))
    return tuple(k(v) for v in row)


def _same(a, b):
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-7)
    return a == b


@pytest.fixture(scope="module")
def engines():
    cons = {}
    for folder in FOLDERS:
        con = duckdb.connect()
        for t in TABLES:
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(DATA_ROOT, folder, t)}.parquet')")
        cons[folder] = con
    yield cons


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,fn,sql", pairs(), ids=[p[0] for p in pairs()])
def test_job_matches_reference_sql(spark, engines, folder, job, fn, sql):
    got = fn(spark, os.path.join(DATA_ROOT, folder))
    res = engines[folder].sql(sql)
    want_cols = res.columns
    want = [tuple(_norm(v) for v in r) for r in res.fetchall()]
    assert got.columns == want_cols, (got.columns, want_cols)
    have = [tuple(_norm(v) for v in r) for r in got.collect()]
    assert len(have) == len(want)
    have.sort(key=_key)
    want.sort(key=_key)
    bad = [[(c, x, y) for c, x, y in zip(want_cols, h, w) if not _same(x, y)] + [h[0]]
           for h, w in zip(have, want) if not _same(h, w)]
    assert not bad, (len(bad), bad[:3])
