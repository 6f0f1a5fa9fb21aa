"""Comparison of Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("payloads", "sheet_cells", "stored_files", "period_requests", "catalogs", "managers", "funds")


def duck_rows(tables_dir: str, sql: str, columns: list[str]):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(f"SELECT {', '.join(columns)} FROM ({sql})")
    return [tuple(r) for r in rel.fetchall()]


def _plain(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    if hasattr(v, "__float__") and not isinstance(v, (int, bool, str, bytes, float)):
        return float(v)
    return v


def _order_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{v:.4e}"))
        else:
            out.append((2, repr(v)))
    return out


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def same_rows(left, right, rel: float = 1e-9) -> tuple[bool, str]:
    """Equal as multisets; floats compare with a relative tolerance."""
    a = sorted((tuple(_plain(v) for v in r) for r in left), key=_order_key)
    b = sorted((tuple(_plain(v) for v in r) for r in right), key=_order_key)
    if len(a) != len(b):
        ca, cb = Counter(a), Counter(b)
        return False, f"{len(a)} vs {len(b)} rows; spark only: {list((ca - cb).elements())[:5]}; duckdb only: {list((cb - ca).elements())[:5]}"
    for x, y in zip(a, b):
        if not _close(x, y, rel):
            return False, f"first difference: spark {x} vs duckdb {y}"
    return True, ""
