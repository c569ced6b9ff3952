"""Comparison helpers for tests: order-insensitive row equality with float tolerance."""

import datetime as dt
import math

import duckdb

TABLES = ["listings", "outlets", "travel_times", "rank_requests", "compare_requests", "food_requests",
          "searches", "area_coords", "personas", "landmarks", "vocabulary", "translations"]


def duck(base_dir):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6e}"))
        else:
            out.append((1, str(v)))
    return out


def same_rows(a, b, rel=1e-9, abs_tol=1e-9):
    """(ok, message): equal multisets of rows, floats compared with tolerance."""
    a = sorted([tuple(_norm(v) for v in r) for r in a], key=_sort_key)
    b = sorted([tuple(_norm(v) for v in r) for r in b], key=_sort_key)
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        if len(x) != len(y):
            return False, f"widths differ: {x} vs {y}"
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None:
                    if u is not v:
                        return False, f"{x} != {y}"
                elif not math.isclose(float(u), float(v), rel_tol=rel, abs_tol=abs_tol):
                    return False, f"{x} != {y}"
            elif u != v:
                return False, f"{x} != {y}"
    return True, ""
