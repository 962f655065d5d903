"""Compare a Spark result with a DuckDB statement over the same tables, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = (
    "areas", "area_groups", "region_map", "commodities", "process_steps", "coproduct_pairs",
    "catalog", "model_baseline", "domain_facts", "trade_matrix",
)


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v + 0.0
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].astype(object).itertuples(index=False):
        out.append(tuple(_norm(x) for x in rec))
    return out


def _key(row: tuple) -> tuple:
    out = []
    for v in row:
        if v is None:
            out.append((0, 0.0, ""))
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            out.append((1, round(float(v), 3), ""))
        else:
            out.append((2, 0.0, str(v)))
    return tuple(out)


def same_rows(got: list[tuple], want: list[tuple], rel: float = 1e-9, abs_: float = 1e-6) -> str | None:
    """None when both bags hold the same rows (floats within tolerance), else a message."""
    if len(got) != len(want):
        return f"{len(got)} rows, expected {len(want)}"
    g, w = sorted(got, key=_key), sorted(want, key=_key)
    for a, b in zip(g, w):
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    if x is not y:
                        return f"row {a} != {b}"
                elif not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_):
                    return f"row {a} != {b}"
            elif isinstance(x, int) and isinstance(y, int) and not isinstance(x, bool):
                if x != y:
                    return f"row {a} != {b}"
            elif (x is None) != (y is None) or (x is not None and str(x) != str(y)):
                return f"row {a} != {b}"
    return None


def spark_rows(df) -> list[tuple]:
    pdf = pd.DataFrame([r.asDict() for r in df.collect()], columns=df.columns)
    return rows_of(pdf, list(df.columns))
