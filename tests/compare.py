"""Result comparison helpers: Spark rows against DuckDB rows as multisets."""

from __future__ import annotations

import datetime
import decimal
import json
import math
import os

import duckdb
import numpy as np


def canon(v):
    """A hashable, engine-neutral form of one value (floats to 4 places, UTC times)."""
    if v is None:
        return None
    if isinstance(v, (float, np.floating)):
        v = float(v)
        return None if math.isnan(v) else round(v, 4)
    if isinstance(v, np.bool_):
        return bool(v)
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 4)
    if isinstance(v, np.ndarray):
        return tuple(canon(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if hasattr(v, "asDict"):
        return canon(v.asDict())
    if isinstance(v, dict):
        return tuple(sorted((k, canon(x)) for k, x in v.items()))
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    return v


def _sorted(rows):
    return sorted(rows, key=lambda r: json.dumps(r, default=str))


def spark_rows(df):
    return df.columns, _sorted(tuple(canon(x) for x in r) for r in df.collect())


def duckdb_rows(sql: str, folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, _sorted(tuple(canon(x) for x in r) for r in cur.fetchall())


def assert_same(df, sql: str, folder: str):
    cols, got = spark_rows(df)
    ecols, exp = duckdb_rows(sql, folder)
    assert cols == ecols
    assert len(got) == len(exp)
    assert got == exp
