"""Compare a Spark job's rows with the rows of reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = [
    "meter_readings", "sheet_rows", "price_rows", "price_payloads", "tariff_plans",
    "plan_changes", "reading_corrections", "subscriber_removals", "price_sheet_rows",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _key(row):
    return tuple((x is None, f"{x:.3f}" if isinstance(x, float) else str(x)) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-9) or (math.isinf(a) and a == b)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def spark_rows(df, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in df.collect()), key=_key)


def sql_rows(con, sql, columns):
    rel = con.execute(f"SELECT {', '.join(columns)} FROM ({sql})")
    return sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=_key)


def diff(df, con, sql, limit: int = 5) -> str | None:
    """None when equal, else a short description of the first differences."""
    cols = df.columns
    a = spark_rows(df, cols)
    b = sql_rows(con, sql, cols)
    if len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)):
        return None
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:limit]
    only_b = [r for r in b if r not in sa][:limit]
    return (f"spark {len(a)} rows, sql {len(b)} rows; columns {cols}\n"
            f"only in spark: {only_a}\nonly in sql: {only_b}")
