"""Comparison of Spark results with DuckDB statements over the same tables."""

from __future__ import annotations

import datetime
import math
import os
from collections import Counter

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "timetable", "calendar", "week_map", "classifications", "changes", "recorders", "folders",
    "users", "grants", "sessions", "feed_export",
]


def duck(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    """One comparable form for values coming from pandas, numpy or Spark rows."""
    if v is None:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None).to_pydatetime() if v.tzinfo else v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    return v


def bag(pdf: pd.DataFrame, columns: list[str]) -> Counter:
    pdf = pdf[columns].astype(object).where(pdf[columns].notna(), None)
    rows = []
    for rec in pdf.itertuples(index=False, name=None):
        rows.append(tuple(_norm(v) for v in rec))
    return Counter(rows)


def spark_bag(df, columns: list[str] | None = None) -> Counter:
    columns = columns or df.columns
    rows = df.select(*columns).collect()
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_bag(spark_df, sql: str, tables_dir: str, columns: list[str] | None = None) -> None:
    columns = columns or spark_df.columns
    got = spark_bag(spark_df, columns)
    want = bag(duck(sql, tables_dir), columns)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(
            f"bags differ: {sum(got.values())} rows vs {sum(want.values())} expected\n"
            f"unexpected: {extra}\nmissing: {missing}")
