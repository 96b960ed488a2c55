"""Compare a Spark job's result with its DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("readings", "landing_files", "file_ledger")


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.sql(sql).df()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, np.datetime64) and np.isnat(v):
        return None
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (float, np.floating)):
        v = float(v)
        return None if math.isnan(v) else v
    if isinstance(v, (dt.date, pd.Timestamp, np.datetime64)):
        t = pd.Timestamp(v)
        if t.tzinfo is not None:
            t = t.tz_convert("UTC").tz_localize(None)
        return t.isoformat()
    if isinstance(v, (np.integer, np.bool_)):
        return v.item()
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _key(row) -> tuple:
    return tuple(
        (x is None, f"{x:.6g}" if isinstance(x, float) else str(x)) for x in row
    )


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    return sorted(
        (tuple(_norm(v) for v in rec) for rec in pdf.itertuples(index=False, name=None)), key=_key
    )


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def compare(spark_df, folder: str, sql: str, max_show: int = 3) -> list[str]:
    """Differences between the Spark result and the SQL result, as messages."""
    got = spark_df.toPandas()
    want = duck(folder, sql)
    if list(got.columns) != list(want.columns):
        return [f"columns differ: {list(got.columns)} vs {list(want.columns)}"]
    g, w = rows_of(got), rows_of(want)
    if len(g) != len(w):
        return [f"row counts differ: spark {len(g)} reference {len(w)}"]
    bad = [(a, b) for a, b in zip(g, w) if not _close(a, b)]
    if bad:
        return [f"{len(bad)} rows differ, e.g. spark {a} reference {b}" for a, b in bad[:max_show]]
    return []
