"""Order-insensitive comparison of Spark and DuckDB results."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ("quote_payloads", "tickers", "served_bars", "refresh_requests")


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if hasattr(value, "item"):
        return value.item()
    return value


def rows_of(records, columns) -> list[tuple]:
    return sorted(
        (tuple(_norm(r[c]) for c in columns) for r in records),
        key=lambda t: tuple((v is None, str(v)) for v in t),
    )


def spark_rows(df) -> list[tuple]:
    return rows_of([r.asDict() for r in df.collect()], df.columns)


def duck_rows(con, sql: str, columns) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    records = [dict(zip(names, r)) for r in rel.fetchall()]
    return rows_of(records, columns)


def same(a: list[tuple], b: list[tuple], rel: float = 1e-9) -> str | None:
    """None when both row lists match (floats to a relative tolerance), else a message."""
    if len(a) != len(b):
        return f"row counts differ: {len(a)} vs {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if not math.isclose(u, v, rel_tol=rel, abs_tol=1e-12):
                    return f"row {i}: {x} vs {y}"
            elif u != v:
                return f"row {i}: {x} vs {y}"
    return None
