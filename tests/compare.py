"""Order-insensitive comparison of a Spark result with rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["call_messages", "note_messages", "note_lines", "entity_exchanges",
          "tagger_spans", "completion_log", "alert_replies"]


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("bytes", bytes(v))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, float):
        return ("num", v)
    if isinstance(v, int):
        return ("num", float(v)) if abs(v) < 2 ** 53 else ("int", v)
    if hasattr(v, "asDict"):
        return ("row", tuple(_norm(x) for x in v))
    return ("val", v)


def _close(a, b) -> bool:
    if a[0] == "num" and b[0] == "num":
        x, y = a[1], b[1]
        if math.isnan(x) and math.isnan(y):
            return True
        return x == y or abs(x - y) <= 1e-9 * max(1.0, abs(x), abs(y))
    if a[0] == "list" and b[0] == "list":
        return len(a[1]) == len(b[1]) and all(_close(x, y) for x, y in zip(a[1], b[1]))
    return a == b


def _key(row):
    return tuple((t, round(v, 6)) if t == "num" else (t, repr(v)) for t, v in row)


def assert_same_rows(spark_rows, spark_cols, duck_cols, duck_rows_, label=""):
    assert list(spark_cols) == list(duck_cols), f"{label}: columns {spark_cols} != {duck_cols}"
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows_), key=_key)
    assert len(left) == len(right), f"{label}: {len(left)} rows vs {len(right)} in oracle"
    for a, b in zip(left, right):
        assert all(_close(x, y) for x, y in zip(a, b)), f"{label}: {a} != {b}"
