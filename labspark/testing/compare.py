"""Compare a Spark result with a DuckDB reference result as multisets of rows.

Rows are normalised to plain Python values (decimals and floats to rounded
floats, timestamps to naive UTC, lists sorted only where the query sorts
them), then compared as sorted lists, so row order never matters.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections.abc import Iterable, Sequence

import duckdb

LAB_TABLES = (
    "cities", "analyzers", "lab_tests", "ref_ranges", "test_sets", "services", "service_sets",
    "lab_clients", "price_list", "lab_orders", "order_lines", "test_results",
    "order_patients", "line_messages",
)


def duckdb_over(root: str, tables: Iterable[str] = LAB_TABLES) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each table below ``root`` registered as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, (int, decimal.Decimal, float)):
        f = float(v)
        if math.isnan(f):
            return (2, "nan")
        return (2, round(f, digits))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (3, v.isoformat())
    if isinstance(v, dt.date):
        return (3, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (4, tuple(_norm(x, digits) for x in v))
    if isinstance(v, dict):
        return (4, tuple(sorted((k, _norm(x, digits)) for k, x in v.items())))
    return (5, str(v))


def normalise(rows: Iterable[Sequence], digits: int = 6) -> list[tuple]:
    return sorted(tuple(_norm(v, digits) for v in row) for row in rows)


def differences(spark_rows: Iterable[Sequence], sql_rows: Iterable[Sequence], digits: int = 6, show: int = 5) -> str:
    """Empty when both multisets are equal; otherwise a short description of the difference."""
    a = normalise(spark_rows, digits)
    b = normalise(sql_rows, digits)
    if a == b:
        return ""
    only_a = [r for r in a if r not in set(b)][:show]
    only_b = [r for r in b if r not in set(a)][:show]
    return f"rows spark={len(a)} sql={len(b)}; only in spark: {only_a}; only in sql: {only_b}"
