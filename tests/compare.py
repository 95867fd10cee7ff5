"""Row comparison between a Spark result and DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["lab_tests", "patient_events", "visit_targets", "visit_sheet", "risk_models", "model_features"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        if v and isinstance(v[0], tuple) and len(v[0]) == 2 and not isinstance(v[0][0], (int, float)):
            return tuple(sorted((k, _norm(x, places)) for k, x in v))
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple(_norm(x, places) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), repr(x)) for x in row)


def spark_rows(df, places=6):
    return sorted((tuple(_norm(x, places) for x in r) for r in df.collect()), key=_key)


def duck_rows(con, sql, places=6):
    return sorted((tuple(_norm(x, places) for x in r) for r in con.execute(sql).fetchall()), key=_key)


def assert_same(df, con, sql, places=6):
    got = spark_rows(df, places)
    want = duck_rows(con, sql, places)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if g != w]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
