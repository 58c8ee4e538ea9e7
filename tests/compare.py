"""Run a reference SQL statement in DuckDB over the same Parquet files and
compare it with a Spark result, order-insensitively and with float tolerance."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

from shelfcast.sources.tables import TABLES


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (np.floating,)):
        f = float(v)
        return None if math.isnan(f) else f
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x) for x in v)
    if v is pd.NaT:
        return None
    return v


def _rows(df: pd.DataFrame, columns: list[str], date_cols: set[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        row = []
        for c, v in zip(columns, rec):
            v = _norm_value(v)
            if c in date_cols and isinstance(v, dt.datetime):
                v = v.date()
            row.append(v)
        out.append(tuple(row))
    return out


def _sort_key(row):
    return tuple((x is None, str(round(x, 6)) if isinstance(x, float) else str(x)) for x in row)


def _close(a, b, rtol=1e-6, atol=1e-8):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rtol, abs_tol=atol)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rtol, atol) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, root: str, sql: str, keys: list[str] | None = None,
                rtol: float = 1e-6) -> None:
    columns = spark_df.columns
    date_cols = {f.name for f in spark_df.schema.fields if f.dataType.typeName() == "date"}
    got = spark_df.toPandas()
    want = duck(root, sql)
    assert list(want.columns) == columns, (list(want.columns), columns)
    g = _rows(got, columns, date_cols)
    w = _rows(want, columns, date_cols)
    assert len(g) == len(w), f"row counts differ: spark {len(g)} vs sql {len(w)}"
    if keys:
        idx = [columns.index(k) for k in keys]
        gk = {tuple(r[i] for i in idx): r for r in g}
        wk = {tuple(r[i] for i in idx): r for r in w}
        assert len(gk) == len(g), "spark result has duplicate keys"
        assert gk.keys() == wk.keys(), f"key sets differ: {list(gk.keys() ^ wk.keys())[:5]}"
        for k in gk:
            assert _close(gk[k], wk[k], rtol), f"row {k}: spark {gk[k]} vs sql {wk[k]}"
    else:
        g.sort(key=_sort_key)
        w.sort(key=_sort_key)
        for a, b in zip(g, w):
            assert _close(a, b, rtol), f"spark {a} vs sql {b}"
