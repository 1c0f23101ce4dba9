"""Comparing a Spark result with DuckDB running the expected SQL, as multisets of rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

VIEW_TABLES = ("quote_messages", "quote_captures", "spread_points", "subscriptions", "events")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the dataset tables registered as views."""
    import os

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in VIEW_TABLES:
        path = f"{data_dir}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def spark_rows(df: DataFrame) -> list[tuple]:
    """Rows with timestamps as epoch microseconds, so no time zone is involved."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(F.unix_micros(F.col(f.name).cast("timestamp")).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return [tuple(_norm(v) for v in r) for r in df.select(*cols).collect()]


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str, columns: Sequence[str]) -> list[tuple]:
    rel = con.sql(sql)
    types = dict(zip(rel.columns, [str(t) for t in rel.types]))
    exprs = []
    for c in columns:
        t = types[c]
        q = f'"{c}"'
        exprs.append(f"epoch_us({q}) AS {q}" if t.startswith("TIMESTAMP") else q)
    out = con.sql(f"SELECT {', '.join(exprs)} FROM ({sql}) AS expected").fetchall()
    return [tuple(_norm(v) for v in r) for r in out]


def _norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row: tuple):
    key = []
    for v in row:
        if isinstance(v, float):
            key.append((1, "nan" if math.isnan(v) else f"{round(v, 6):.6f}"))
        elif v is None:
            key.append((0, ""))
        else:
            key.append((2, repr(v)))
    return key


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple], label: str = "") -> None:
    assert len(actual) == len(expected), f"{label}: {len(actual)} rows, expected {len(expected)}"
    a = sorted(actual, key=_sort_key)
    e = sorted(expected, key=_sort_key)
    for i, (x, y) in enumerate(zip(a, e)):
        assert len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y)), f"{label}: row {i} differs: {x} != {y}"


def assert_matches_sql(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, label: str = "") -> None:
    assert_same_rows(spark_rows(df), duck_rows(con, sql, df.columns), label)
