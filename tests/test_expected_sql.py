"""Reports compared with independent DuckDB SQL over the sf0.01 and odd tables."""

import math
import os

import duckdb
import pytest

from dqspark.plans import queries as Q
from dqspark.plans.expected_sql import EXPECTED_SQL


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else (str(v) if math.isinf(v) else round(v, 6))
    return v


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    folder = f"{data_root}/{request.param}"
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} not present")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("customers_raw", "events_raw", "orders_raw"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


@pytest.mark.parametrize("name", sorted(EXPECTED_SQL))
def test_matches_expected_sql(spark, tables, name):
    folder, con = tables
    df = getattr(Q, name)(spark, folder)
    got = sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)
    exp_rows = con.sql(f"SELECT {', '.join(df.columns)} FROM ({EXPECTED_SQL[name]})").fetchall()
    exp = sorted((tuple(norm(x) for x in r) for r in exp_rows), key=repr)
    assert len(got) > 0 and got == exp
