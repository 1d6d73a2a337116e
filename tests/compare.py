"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ("bookings", "facility_list", "booking_updates", "extract_cells")


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalize(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def duck_rows(sql: str, data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, rel.fetchall()


def _exact_part(row):
    return tuple(("f", None) if isinstance(v, float) else (type(v).__name__, v) for v in row)


def _sort_key(row):
    return tuple((v is None, repr(v)) for v in _exact_part(row))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-5)
    return a == b


def same_within_tolerance(got, expected) -> bool:
    """Rows equal up to float rounding: matched in order of their non-float
    values, floats compared with a small tolerance."""
    if len(got) != len(expected):
        return False
    g = sorted((tuple(_norm(v) for v in r) for r in got), key=_sort_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    return all(len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y)) for x, y in zip(g, e))


def assert_same(df, sql: str, data_dir: str):
    names, expected = duck_rows(sql, data_dir)
    got = df.select(*names).collect() if names else df.collect()
    a, b = normalize(got), normalize(expected)
    if a != b and not same_within_tolerance(got, expected):
        missing = b - a
        extra = a - b
        raise AssertionError(
            f"{sum(missing.values())} expected rows missing, {sum(extra.values())} unexpected; "
            f"columns {names}; missing e.g. {list(missing)[:3]}; unexpected e.g. {list(extra)[:3]}"
        )
