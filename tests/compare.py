"""Order-insensitive comparison of a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

LANDED = [
    "sleep_docs", "recovery_docs", "activity_docs", "wellness_docs", "body_pulls", "diary_days",
    "glucose_export", "journal_answers", "form_rows", "timed_meals", "stress_labels", "workout_log",
]


def duckdb_frame(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LANDED:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT:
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
        if pd.isna(v):
            return None
        return v.tz_convert(None).to_pydatetime() if v.tzinfo else v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, repr(round(x, 6)) if isinstance(x, float) else repr(x)) for x in row)


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in df[list(columns)].itertuples(index=False, name=None)]
    return sorted(rows, key=_key)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a == b
    if isinstance(a, dt.date) and isinstance(b, dt.date):
        return a == b
    return a == b


def compare(spark_pdf: pd.DataFrame, ref_pdf: pd.DataFrame, rel: float = 1e-9) -> list[str]:
    """Differences between two results (empty when they match)."""
    problems = []
    if list(spark_pdf.columns) != list(ref_pdf.columns):
        problems.append(f"columns {list(spark_pdf.columns)} != {list(ref_pdf.columns)}")
        return problems
    if len(spark_pdf) != len(ref_pdf):
        problems.append(f"row count {len(spark_pdf)} != {len(ref_pdf)}")
    ref_pdf = ref_pdf.copy()
    for c in spark_pdf.columns:
        sample = next((v for v in spark_pdf[c] if v is not None and not (isinstance(v, float) and math.isnan(v))), None)
        if isinstance(sample, dt.date) and not isinstance(sample, dt.datetime):
            ref_pdf[c] = [None if pd.isna(v) else pd.Timestamp(v).date() for v in ref_pdf[c]]
    a, b = rows_of(spark_pdf, spark_pdf.columns), rows_of(ref_pdf, ref_pdf.columns)
    bad = 0
    for x, y in zip(a, b):
        if not all(_close(u, v, rel) for u, v in zip(x, y)):
            bad += 1
            if bad <= 3:
                problems.append(f"row differs: {x} != {y}")
    if bad:
        problems.append(f"{bad} rows differ")
    return problems
