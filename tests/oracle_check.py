"""Compare a Spark result with a DuckDB reference query, as multisets."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import duckdb

VIEWS = [
    "chat_messages",
    "block_updates",
    "word_updates",
    "sender_limits",
    "corpus",
    "wire_records",
    "word_requests",
    "block_requests",
]


def _norm(v):
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def duck_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in VIEWS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def diff(got: list[tuple], want: list[tuple]) -> tuple[list, list]:
    g, w = Counter(got), Counter(want)
    return list((g - w).elements())[:5], list((w - g).elements())[:5]
