"""Compare a Spark DataFrame with a DuckDB statement as bags of rows."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import math

import duckdb

TABLES = ("voice_messages", "parsed_messages", "transcripts", "audio_files", "command_files")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, int):
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()]


def diff(spark_rows, duck_rows, limit: int = 5) -> str:
    a, b = collections.Counter(spark_rows), collections.Counter(duck_rows)
    if a == b:
        return ""
    only_a, only_b = a - b, b - a
    return (f"spark={sum(a.values())} duck={sum(b.values())} only_spark={sum(only_a.values())} "
            f"only_duck={sum(only_b.values())}\n  spark: {list(only_a)[:limit]}\n  duck:  {list(only_b)[:limit]}")
