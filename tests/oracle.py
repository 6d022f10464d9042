"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("sensor_readings", "telemetry_payloads", "spoilage_labels", "spoilage_predictions",
          "anomaly_events", "alert_dispatch_log", "customers", "customer_settings",
          "route_locations", "app_users", "user_grants", "training_runs")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        return v.tz_localize(None) if v.tzinfo else v
    if isinstance(v, np.generic):
        return _norm(v.item())
    if isinstance(v, np.ndarray):
        return [_norm(x) for x in v.tolist()]
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    return v


def _rows(pdf: pd.DataFrame, cols):
    out = []
    for rec in pdf[list(cols)].itertuples(index=False, name=None):
        row = []
        for v in rec:
            if v is pd.NaT or v is pd.NA:
                v = None
            elif isinstance(v, float) and math.isnan(v):
                v = None
            elif isinstance(v, pd.Timestamp):
                v = v.tz_localize(None) if v.tzinfo else v
                v = v.to_pydatetime()
            elif hasattr(v, "to_pydatetime"):
                v = v.to_pydatetime()
            row.append(_norm(v))
        out.append(row)
    return out


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if hasattr(a, "replace") and hasattr(b, "replace") and hasattr(a, "tzinfo"):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def compare(spark_df, sql: str, folder: str, key, tol: float = 1e-9, columns=None):
    """Assert the Spark frame equals the SQL result as a multiset keyed by ``key``."""
    con = duck(folder)
    expected = con.execute(sql).df()
    cols = list(columns or spark_df.columns)
    actual = spark_df.toPandas()
    assert sorted(expected.columns) == sorted(actual.columns) or set(cols) <= set(expected.columns), (
        f"columns differ: {list(expected.columns)} vs {list(actual.columns)}")
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    erows = _rows(expected, cols)
    arows = _rows(actual, cols)
    kidx = [cols.index(k) for k in key] if key else list(range(len(cols)))

    def sort_key(r):
        return tuple((x is None, str(x)) for x in (r[i] for i in kidx))

    erows.sort(key=sort_key)
    arows.sort(key=sort_key)
    for e, a in zip(erows, arows):
        for i, c in enumerate(cols):
            assert _close(a[i], e[i], tol), f"column {c}: spark={a[i]!r} sql={e[i]!r} row={a} vs {e}"
    return len(actual)
