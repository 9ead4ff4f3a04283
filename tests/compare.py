"""Helpers: run reference SQL in DuckDB and compare results with Spark as multisets."""

from __future__ import annotations

import collections
import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

OWN_TABLES = ("listings", "bars", "runs", "requests", "crawl", "ledger", "ledger_dumps", "receipts",
              "history_files", "corporate_actions")


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in OWN_TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime().isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    if v is pd.NaT:
        return None
    return v


def _as_date(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return v.date().isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str], date_cols=()) -> collections.Counter:
    out = collections.Counter()
    for rec in pdf[columns].itertuples(index=False, name=None):
        out[tuple(_as_date(x) if c in date_cols else _norm(x) for c, x in zip(columns, rec))] += 1
    return out


def spark_rows(df) -> collections.Counter:
    out = collections.Counter()
    cols = df.columns
    for r in df.collect():
        out[tuple(_norm(r[c]) for c in cols)] += 1
    return out


def assert_same(spark_df, expected: pd.DataFrame, limit: int = 5) -> None:
    cols = spark_df.columns
    date_cols = {f.name for f in spark_df.schema.fields if f.dataType.typeName() == "date"}
    got = spark_rows(spark_df)
    want = rows_of(expected, cols, date_cols)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, {sum(extra.values())} extra\n"
        f"missing: {list(missing)[:limit]}\nextra: {list(extra)[:limit]}")
