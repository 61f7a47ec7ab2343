"""Compare a Spark result with a DuckDB statement over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

from agencyledger.sources.schemas import SCHEMAS


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = os.path.join(base, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(_norm(x) for x in row) for row in df.collect())


def duck_rows(con, sql: str, columns: list[str]) -> Counter:
    rel = con.sql(sql)
    rel = rel.select(*[f'"{c}"' for c in columns])
    return Counter(tuple(_norm(x) for x in row) for row in rel.fetchall())


def assert_same(df, con, sql: str, show: int = 5) -> None:
    """The Spark frame and the SQL result hold the same rows (as multisets)."""
    cols = df.columns
    got, want = spark_rows(df), duck_rows(con, sql, cols)
    if got != want:
        extra = list((got - want).items())[:show]
        missing = list((want - got).items())[:show]
        raise AssertionError(
            f"columns {cols}\n{sum(got.values())} spark rows vs {sum(want.values())} sql rows\n"
            f"only in spark: {extra}\nonly in sql: {missing}")
