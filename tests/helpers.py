"""Shared test helpers: table folders, DuckDB reference runs and result comparison."""

from __future__ import annotations

import math
import os
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

SQL_DIR = Path(__file__).resolve().parent.parent / "keyflow" / "plans" / "sql"
TABLES = ["readings", "sensor_lines", "sensor_topic", "text_lines", "sensor_temp", "sensor_temp_copy"]


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR, no default)."""
    return os.environ["TEST_DATA_DIR"]


def tables_dir(scale: str = "sf0.001") -> str:
    return os.path.join(data_root(), scale)


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def duckdb_result(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return pd.DataFrame(cur.fetchall(), columns=cols, dtype=object)


def _norm_value(v):
    if v is None:
        return ("null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", v)
    if isinstance(v, (list, tuple, np.ndarray)):
        seq = v.tolist() if isinstance(v, np.ndarray) else v
        return ("list", tuple(_norm_value(x) for x in seq))
    if isinstance(v, dict):
        return ("map", tuple(sorted((str(k), _norm_value(x)) for k, x in v.items())))
    if isinstance(v, pd.Timestamp):
        ts = v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
        return ("ts", ts.value // 1000)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        ts = pd.Timestamp(v)
        ts = ts.tz_convert("UTC").tz_localize(None) if ts.tzinfo else ts
        return ("ts", ts.value // 1000)
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v)) if abs(v) < 2**53 else ("int", v)
    try:
        if pd.isna(v):
            return ("null",)
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _norm_value(v.item())
    return ("str", str(v))


def _close(a, b, rel: float) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == "num":
        return a[1] == b[1] or math.isclose(a[1], b[1], rel_tol=rel, abs_tol=1e-9)
    if a[0] == "list":
        return len(a[1]) == len(b[1]) and all(_close(x, y, rel) for x, y in zip(a[1], b[1]))
    return a == b


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm_value(v) for v in row) for row in df[columns].itertuples(index=False, name=None)]


def _sort_key(row):
    return tuple((k[0], round(k[1], 6)) if k[0] == "num" else k for k in row)


def compare_frames(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9) -> list[str]:
    """Multiset comparison with a float tolerance; returns a list of problems."""
    problems = []
    if list(actual.columns) != list(expected.columns):
        return [f"columns differ: {list(actual.columns)} vs {list(expected.columns)}"]
    if len(actual) != len(expected):
        problems.append(f"row counts differ: {len(actual)} vs {len(expected)}")
    cols = list(actual.columns)
    a = sorted(rows_of(actual, cols), key=_sort_key)
    e = sorted(rows_of(expected, cols), key=_sort_key)
    bad = 0
    for x, y in zip(a, e):
        if not all(_close(p, q, rel) for p, q in zip(x, y)):
            bad += 1
            if bad <= 3:
                problems.append(f"row differs: {x} vs {y}")
    if bad:
        problems.append(f"{bad} rows differ")
    return problems


def spark_rows(df) -> pd.DataFrame:
    """Collect a (small, test-sized) Spark result as pandas with plain Python values."""
    rows = df.collect()
    return pd.DataFrame([tuple(r) for r in rows], columns=df.columns, dtype=object)
