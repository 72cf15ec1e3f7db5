"""Run reference SQL in DuckDB over the same Parquet tables and compare results."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["listings", "price_changes", "search_requests", "searches", "search_results", "users",
          "clap_events", "account_events"]


def duckdb_frame(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con.execute(sql).df()


def _normalize(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]").astype("int64").where(s.notna(), None)
        elif pd.api.types.is_bool_dtype(s):
            out[c] = s.astype(object)
    return out


def _cell(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return ("0null",)
    if isinstance(v, (list, np.ndarray)):
        return ("3list", tuple(map(_cell, v)))
    if isinstance(v, float):
        if math.isnan(v):
            return ("0null",)
        return ("1num", round(v, 9))
    if hasattr(v, "item"):
        return _cell(v.item())
    if v is pd.NaT:
        return ("0null",)
    if isinstance(v, (int, bool)):
        return ("1num", float(v))
    return ("2str", str(v))


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    df = _normalize(df[columns])
    rows = [tuple(_cell(v) for v in r) for r in df.itertuples(index=False, name=None)]
    return sorted(rows)


def compare(spark_df, tables_dir: str, sql: str, columns: list[str] | None = None) -> list[str]:
    """Differences between a Spark result and the SQL result, as messages."""
    got = spark_df.toPandas()
    want = duckdb_frame(tables_dir, sql)
    cols = columns or list(got.columns)
    problems = []
    if list(want.columns) != list(got.columns) and columns is None:
        problems.append(f"columns differ: spark {list(got.columns)} sql {list(want.columns)}")
        cols = [c for c in got.columns if c in want.columns]
    g, w = rows_of(got, cols), rows_of(want, cols)
    if len(g) != len(w):
        problems.append(f"row count: spark {len(g)} sql {len(w)}")
    if g != w:
        gs, ws = set(g), set(w)
        only_g = [r for r in g if r not in ws][:3]
        only_w = [r for r in w if r not in gs][:3]
        problems.append(f"rows differ; spark only {only_g}; sql only {only_w}")
    return problems
