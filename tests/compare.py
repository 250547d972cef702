"""Order-insensitive comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter
from decimal import Decimal

import duckdb


def duck(folder: str, sql: str):
    """Run ``sql`` with every ``<name>.parquet`` of ``folder`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cursor = con.execute(sql)
    names = [d[0] for d in cursor.description]
    return names, cursor.fetchall()


def norm(value):
    if isinstance(value, bool) or value is None:
        return value
    if isinstance(value, Decimal):
        return ("dec", str(value.normalize()) if value != 0 else "0")
    if isinstance(value, float):
        return ("num", float(f"{value:.10g}"))
    if isinstance(value, int):
        return ("num", float(value)) if abs(value) < 2**53 else ("int", value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, dt.date):
        return ("date", value.isoformat())
    if isinstance(value, dict):
        return tuple(norm(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(norm(v) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def as_counter(rows) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in rows)


def diff(spark_rows, duck_rows, limit: int = 5) -> str:
    a, b = as_counter(spark_rows), as_counter(duck_rows)
    only_spark = list((a - b).elements())[:limit]
    only_duck = list((b - a).elements())[:limit]
    return f"spark-only {only_spark}\nduckdb-only {only_duck}"
