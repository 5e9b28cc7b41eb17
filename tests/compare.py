"""Comparing a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ("payloads", "companies", "financial_statements", "watchlist", "expected_metrics", "quarantined_records")


def duck(store_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(store_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    table = con.execute(sql).to_arrow_table()
    return table.to_pandas(date_as_object=True, types_mapper=None)


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else repr(v)) for v in row)


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, (int, float)) and isinstance(b, (int, float)):
            return abs(a - b) <= rel * max(abs(a), abs(b), 1.0)
        return False
    if isinstance(a, dt.datetime) and isinstance(b, dt.date) and not isinstance(b, dt.datetime):
        return a.date() == b
    if isinstance(b, dt.datetime) and isinstance(a, dt.date) and not isinstance(a, dt.datetime):
        return b.date() == a
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-9, key: list[str] | None = None):
    """Order-insensitive equality of two results, doubles within a relative tolerance."""
    columns = list(spark_df.columns)
    got_pd = spark_df.toPandas()
    assert list(expected.columns) == columns, (list(expected.columns), columns)
    got, want = rows_of(got_pd, columns), rows_of(expected, columns)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    if key:
        idx = [columns.index(k) for k in key]
        gmap = {tuple(r[i] for i in idx): r for r in got}
        wmap = {tuple(r[i] for i in idx): r for r in want}
        assert len(gmap) == len(got), "key not unique in result"
        assert gmap.keys() == wmap.keys(), sorted(set(gmap) ^ set(wmap), key=repr)[:5]
        pairs = [(gmap[k], wmap[k]) for k in wmap]
    else:
        pairs = list(zip(sorted(got, key=_sort_key), sorted(want, key=_sort_key)))
    bad = [(g, w) for g, w in pairs if not _close(g, w, rel)]
    assert not bad, f"{len(bad)} differing rows, e.g. {bad[:3]}"
