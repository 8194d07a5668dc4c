"""Helpers to compare a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

TABLES = (
    "event_log",
    "stored_fact_event",
    "stored_dim_browser",
    "stored_dim_os",
    "stored_dim_tld",
    "tld_catalog",
    "agent_rules",
)


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, under $TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalize(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, decimal.Decimal):
        return int(value) if value == value.to_integral_value() else float(value)
    if isinstance(value, (bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(normalize(v) for v in value)
    return value


def as_multiset(rows) -> Counter:
    return Counter(tuple(normalize(v) for v in row) for row in rows)


def reference_rows(con: duckdb.DuckDBPyConnection, sql: str):
    return con.execute(sql).fetchall()


def diff(spark_rows, reference, limit: int = 5) -> str:
    a, b = as_multiset(spark_rows), as_multiset(reference)
    if a == b:
        return ""
    only_spark = list((a - b).elements())[:limit]
    only_ref = list((b - a).elements())[:limit]
    return f"spark-only {sum((a - b).values())}: {only_spark}\nreference-only {sum((b - a).values())}: {only_ref}"
