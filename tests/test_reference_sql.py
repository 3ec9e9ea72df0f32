"""Each report with a DuckDB SQL statement gives the same rows on Spark, on a whole table set and odd rows."""

import math
from datetime import date, datetime

import duckdb
import pytest

from edflow import entrypoints
from edflow.sql import reference_sql

TABLES = ("raw_log", "registry", "units", "boxes", "staff_roles")
SQL = reference_sql()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, date):
        return v
    return v


def _sorted(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=lambda t: tuple((v is not None, str(v)) for v in t))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_report_matches_sql(spark, data_dir, folder, name):
    root = str(data_dir / folder)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    expected = con.execute(SQL[name])
    cols = [d[0] for d in expected.description]
    want = _sorted(expected.fetchall())
    got_df = getattr(entrypoints, name)(spark, root)
    got = _sorted(tuple(r[c] for c in cols) for r in got_df.select(*cols).collect())
    assert len(got) == len(want)
    assert got == want
