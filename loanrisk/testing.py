"""Result comparison used by the test suite: a Spark DataFrame against the
rows DuckDB returns for a reference SQL statement over the same tables."""

from __future__ import annotations

import math
from datetime import datetime, timezone

import pandas as pd

LOAN_TABLES = ["origination", "performance", "origination_text"]


def duckdb_rows(tables_dir: str, sql: str, table_names=LOAN_TABLES) -> pd.DataFrame:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in table_names:
        con.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')"
        )
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=timezone.utc)
        return v.astimezone(timezone.utc).isoformat()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if isinstance(v, list):
        return tuple(v)
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row: tuple):
    return tuple((v is None, str(type(v).__name__) if v is not None else "", v if v is not None else 0) for v in row)


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def compare_frames(
    actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-6, abs_: float = 1e-9
) -> str | None:
    """None when both frames hold the same multiset of rows (floats within
    tolerance), else a short description of the first difference."""
    if list(actual.columns) != list(expected.columns):
        return f"columns differ: {list(actual.columns)} vs {list(expected.columns)}"
    if len(actual) != len(expected):
        return f"row counts differ: {len(actual)} vs {len(expected)}"
    a = sorted(_rows(actual), key=_sort_key)
    e = sorted(_rows(expected), key=_sort_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        for j, (x, y) in enumerate(zip(ra, re_)):
            if not _close(x, y, rel, abs_):
                return f"row {i} column {actual.columns[j]}: {x!r} vs {y!r}"
    return None
