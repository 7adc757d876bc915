"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

from cartwheel.sources.raw import RAW_TABLE_NAMES, table_path


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLE_NAMES:
        con.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(tables_dir, name)}')"
        )
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (int, decimal.Decimal)):
        return decimal.Decimal(value).normalize() if isinstance(value, decimal.Decimal) else value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_key(_norm(v)) for v in value)
    if isinstance(value, dict):
        return tuple(_key(_norm(v)) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(_key(_norm(v)) for v in value)
    return value


def _key(value):
    if isinstance(value, decimal.Decimal) and value == value.to_integral_value():
        return int(value)
    return value


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_key(_norm(v)) for v in row) for row in df.collect())


def rows_of_duck(con, sql: str) -> Counter:
    return Counter(tuple(_key(_norm(v)) for v in row) for row in con.execute(sql).fetchall())


def assert_same(df, con, sql: str, ordered: bool = False) -> None:
    spark_rows = df.collect()
    duck_rows = con.execute(sql).fetchall()
    assert len(spark_rows) == len(duck_rows), (len(spark_rows), len(duck_rows))
    left = [tuple(_key(_norm(v)) for v in r) for r in spark_rows]
    right = [tuple(_key(_norm(v)) for v in r) for r in duck_rows]
    if ordered:
        assert left == right
    else:
        lc, rc = Counter(left), Counter(right)
        missing = list((rc - lc).items())[:5]
        extra = list((lc - rc).items())[:5]
        assert lc == rc, f"only in duckdb: {missing}; only in spark: {extra}"
