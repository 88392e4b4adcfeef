"""Helpers for comparing Spark results with DuckDB statements."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import os

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType, StructType, TimestampNTZType, TimestampType

TABLE_NAMES = (
    "users",
    "reservations",
    "invoices",
    "vouchers",
    "api_pages",
    "cache_files",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def _spark_plain(df: DataFrame) -> DataFrame:
    """Instants as epoch microseconds, so any year collects in any zone."""

    def fix(c, t):
        if isinstance(t, (TimestampType, TimestampNTZType)):
            return F.unix_micros(c.cast("timestamp")) if isinstance(t, TimestampType) else F.unix_micros(c.cast("timestamp"))
        if isinstance(t, DateType):
            return F.unix_date(c)
        if isinstance(t, ArrayType) and isinstance(t.elementType, StructType):
            fields = t.elementType.fields
            return F.transform(c, lambda e: F.struct(*[fix(e[f.name], f.dataType).alias(f.name) for f in fields]))
        return c

    return df.select(*[fix(F.col(f.name), f.dataType).alias(f.name) for f in df.schema.fields])


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral_value() else v.normalize()
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        delta = v - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        return (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def spark_rows(df: DataFrame) -> collections.Counter:
    return collections.Counter(tuple(_norm(x) for x in r) for r in _spark_plain(df).collect())


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], collections.Counter]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, collections.Counter(tuple(_norm(x) for x in r) for r in cur.fetchall())


def diff(a: collections.Counter, b: collections.Counter, limit: int = 5) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"only in spark ({sum((a - b).values())}): {only_a}\nonly in sql ({sum((b - a).values())}): {only_b}"
