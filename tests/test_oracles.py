"""Each job that plain SQL can state equals its reference SQL, run in DuckDB."""

import decimal
import os

import duckdb
import pytest

from hostelry import jobs
from hostelry.oracles import ORACLE_SQL
from hostelry.sources.schemas import EXPORTED


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v != 0 else "0"
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    return v


@pytest.fixture(scope="module")
def duck(sf01):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in EXPORTED:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(sf01, name + '.parquet')}')")
    return con


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_reference_sql(spark, sf01, duck, name):
    got = getattr(jobs, name)(spark, sf01)
    cols = got.columns
    ours = sorted(tuple(_norm(r[c]) for c in cols) for r in got.collect())
    ref = duck.execute(ORACLE_SQL[name]).fetchdf()
    assert list(ref.columns) == cols
    theirs = sorted(tuple(_norm(None if (v is None or (isinstance(v, float) and v != v)) else
                                 (decimal.Decimal(str(v)) if isinstance(v, decimal.Decimal) else v))
                          for v in row) for row in duck.execute(ORACLE_SQL[name]).fetchall())
    assert len(ours) == len(theirs)
    assert [tuple(str(x) for x in r) for r in ours] == [tuple(str(x) for x in r) for r in theirs]
