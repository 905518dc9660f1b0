"""Compare a Spark result with a DuckDB reference query over the same input tables.

Used by the test-suite: both sides are brought to sorted lists of tuples and
compared with a small tolerance on floating-point cells.
"""

from __future__ import annotations

import datetime as dt
import math

INPUT_TABLES = ("locations", "payloads", "landing_batches", "landing_files", "daily_history", "service_responses")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    try:
        for t in INPUT_TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
        cur = con.execute(sql)
        cols = [d[0] for d in cur.description]
        return cols, cur.fetchall()
    finally:
        con.close()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def differences(spark_rows, ref_rows, tol: float = 1e-6, limit: int = 5) -> list[str]:
    a, b = normalise(spark_rows), normalise(ref_rows)
    msgs = []
    if len(a) != len(b):
        msgs.append(f"row count {len(a)} != {len(b)}")
    for x, y in zip(a, b):
        if len(x) != len(y):
            msgs.append(f"width {x} vs {y}")
        elif any(not _close(p, q, tol) for p, q in zip(x, y)):
            msgs.append(f"{x} != {y}")
        if len(msgs) >= limit:
            break
    return msgs


def _close(p, q, tol):
    if isinstance(p, float) and isinstance(q, (float, int)) and not isinstance(q, bool):
        return abs(p - q) <= tol * max(1.0, abs(q))
    if isinstance(q, float) and isinstance(p, int) and not isinstance(p, bool):
        return abs(p - q) <= tol * max(1.0, abs(q))
    return p == q
