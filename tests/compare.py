"""Order-free comparison of query results from Spark, DuckDB and Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal


def norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, Decimal):
        return round(float(value), 6)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def rows(seq):
    return Counter(tuple(norm(v) for v in r) for r in seq)


def spark_rows(df, columns=None):
    df = df.select(*columns) if columns else df
    return rows(tuple(r) for r in df.collect())


def duck_rows(folder, sql, tables, columns=None):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    if columns:
        rel = rel.select(*columns)
    return rows(rel.fetchall())


def assert_same(actual, expected, label=""):
    if actual != expected:
        missing = expected - actual
        extra = actual - expected
        raise AssertionError(
            f"{label}: {sum(missing.values())} rows missing, {sum(extra.values())} unexpected\n"
            f"missing e.g. {list(missing)[:3]}\nunexpected e.g. {list(extra)[:3]}"
        )
