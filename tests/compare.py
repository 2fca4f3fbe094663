"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ("price_files", "vendor_history", "candle_responses", "universe", "symbol_aliases", "signal_log")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(data_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", v)
    if hasattr(v, "as_tuple"):  # Decimal
        return ("f", float(v))
    if isinstance(v, bool) or v is None or isinstance(v, str):
        return v
    if isinstance(v, int):
        return v
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def _is_float(v) -> bool:
    return isinstance(v, tuple) and v[0] == "f"


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(v[1] if _is_float(v) else v)) for v in row)


def _close(x, y, rel: float) -> bool:
    if x == y:
        return True
    if _is_float(x) and _is_float(y) and isinstance(x[1], float) and isinstance(y[1], float):
        return math.isclose(x[1], y[1], rel_tol=rel, abs_tol=1e-12)
    return False


def _paired(a: list, b: list, rel: float) -> tuple[list, list]:
    """Rows that do not pair up once floats are compared with a relative tolerance."""
    def exact_part(row):
        return tuple("<f>" if _is_float(v) else v for v in row)

    groups: dict = {}
    for r in b:
        groups.setdefault(exact_part(r), []).append(r)
    unmatched_a = []
    for r in a:
        cands = groups.get(exact_part(r), [])
        for i, c in enumerate(cands):
            if all(_close(x, y, rel) for x, y in zip(r, c)):
                cands.pop(i)
                break
        else:
            unmatched_a.append(r)
    unmatched_b = [r for rows in groups.values() for r in rows]
    return unmatched_a, unmatched_b


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def diff(spark_result, duck_result, limit: int = 5, rel: float = 1e-9) -> str:
    s_cols, s_rows = spark_result
    d_cols, d_rows = duck_result
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        return f"columns differ: {s_cols} vs {d_cols}"
    a = [tuple(_norm(v) for v in r) for r in s_rows]
    b = [tuple(_norm(v) for v in r) for r in d_rows]
    if Counter(a) == Counter(b):
        return ""
    only_s, only_d = _paired(a, b, rel)
    if not only_s and not only_d:
        return ""
    return (
        f"rows spark={len(a)} duckdb={len(b)}; "
        f"only in spark: {sorted(only_s, key=_sort_key)[:limit]}; only in duckdb: {sorted(only_d, key=_sort_key)[:limit]}"
    )
