"""Row-multiset comparison of Spark results with DuckDB results."""

from __future__ import annotations

import math
from collections import Counter
from datetime import UTC, datetime

import duckdb

TABLES = (
    "conversions_na",
    "conversions_apac",
    "conversions_emea",
    "conversions_latam",
    "ledger_users",
    "delivery_profiles",
    "run_requests",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, datetime):
        return v.astimezone(UTC).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same(spark_rows, duck_rows):
    a, b = bag(spark_rows), bag(duck_rows)
    only_spark = list((a - b).items())[:5]
    only_duck = list((b - a).items())[:5]
    assert a == b, f"spark-only {only_spark} duckdb-only {only_duck}"
