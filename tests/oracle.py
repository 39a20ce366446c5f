"""Compare a Spark DataFrame with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def norm(v, naive_is_local=False):
    """Comparable form of a value; instants become UTC text.

    Spark returns zone-less datetimes in the local zone of this process;
    DuckDB's zone-less timestamps are UTC wall-clock times.
    """
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None or naive_is_local:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("f", round(float(v), 6))
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else round(v, 6))
    if isinstance(v, dict):
        return tuple(norm(x, naive_is_local) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x, naive_is_local) for x in v.asDict().values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, naive_is_local) for x in v)
    return v


def spark_rows(df):
    return [tuple(norm(x, naive_is_local=True) for x in r) for r in df.collect()]


def assert_same(df, folder: str, sql: str):
    cols, rows = duck(folder, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = sorted(spark_rows(df), key=repr)
    want = sorted((tuple(norm(x) for x in r) for r in rows), key=repr)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
