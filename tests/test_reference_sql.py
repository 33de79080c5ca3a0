"""Each query against its reference SQL run by DuckDB over the same tables."""

import glob
import importlib
import math
import os

import duckdb
import pytest

from lending_rates import jobs

MODULES = ("protocols", "indexes", "series", "calendar", "backfill", "quality", "fluid", "analytics",
           "snapshots", "vault_api", "ingest", "verification", "accrual")
# Jobs that write are checked through their read-only parts elsewhere.
WRITERS = {"extend_calendar", "compact_raw_tables", "aave_ingest", "compound_ingest", "dolomite_ingest",
           "silo_ingest", "fluid_ingest", "fluid_api_ingest", "quarantine_bad_results"}


def reference_sql():
    out = {}
    for m in MODULES:
        mod = importlib.import_module(f"lending_rates.operators.{m}")
        for attr, value in vars(mod).items():
            if attr.endswith("_SQL") and not attr.startswith("_") and isinstance(value, str):
                out[attr[:-4].lower()] = value
    return out


CASES = sorted(n for n in reference_sql() if n not in WRITERS)


def _norm(v):
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, float):
        return float(v) if v != int(v) else int(v)
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, f"{x:.9g}" if isinstance(x, float) else str(x)) for x in row)


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-12)
    return a == b


@pytest.fixture(scope="module")
def duck(sf_small):
    con = duckdb.connect()
    for f in glob.glob(os.path.join(sf_small, "*.parquet")):
        name = os.path.basename(f)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    return con


@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, sf_small, duck, name):
    df = getattr(jobs, name)(spark, sf_small)
    got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)
    rel = duck.sql(reference_sql()[name])
    assert [c.lower() for c in rel.columns] == [c.lower() for c in df.columns]
    want = sorted((tuple(_norm(x) for x in r) for r in rel.fetchall()), key=_key)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert all(_close(x, y) for x, y in zip(g, w)), (g, w)
