"""Compare a Spark result with a DuckDB query stating the expected result, order-insensitively."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

TABLES = ("order_feed", "feed_files", "feed_lines", "order_history", "load_runs", "audit_log")


def canonical(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("n", format(v.normalize(), "f") if v == v else "nan")
    if isinstance(v, float):
        return ("n", format(decimal.Decimal(repr(v)).normalize(), "f"))
    if isinstance(v, int):
        return ("n", str(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, (list, tuple)):
        return tuple(canonical(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(canonical(x) for x in v.tolist())
    return v


def duckdb_rows(sql: str, base: str, tables=TABLES) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in tables:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return list(df.columns), [tuple(r) for r in df.collect()]


def diff(spark_result, duck_result, limit: int = 5) -> str:
    """Empty string when equal as multisets, else a short description."""
    s_cols, s_rows = spark_result
    d_cols, d_rows = duck_result
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        return f"columns differ: {s_cols} vs {d_cols}"
    s = Counter(tuple(canonical(v) for v in r) for r in s_rows)
    d = Counter(tuple(canonical(v) for v in r) for r in d_rows)
    if s == d:
        return ""
    only_s = list((s - d).elements())[:limit]
    only_d = list((d - s).elements())[:limit]
    return f"rows {len(s_rows)} vs {len(d_rows)}; only in spark: {only_s}; only in duckdb: {only_d}"
