"""Row-set comparison between a Spark DataFrame and a DuckDB query."""

from __future__ import annotations

import datetime as dt
import math
import os
import time
from collections import Counter

import duckdb

os.environ["TZ"] = "UTC"
time.tzset()

SOURCE_TABLES = ("src_users", "src_bookings", "src_bookings_later", "src_properties", "src_hosts",
                 "src_destinations", "customer_list")


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    if v is None:
        return ("n", None)
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    return ("s", str(v))


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in SOURCE_TABLES:
        path = f"{folder}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def row_bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(df, sql: str, folder: str, check_columns: bool = True) -> int:
    """Assert that ``df`` and the DuckDB query return the same multiset of rows."""
    cols, expected = duckdb_rows(sql, folder)
    if check_columns:
        assert list(df.columns) == cols, f"columns differ:\n{df.columns}\n{cols}"
    got = df.collect()
    a, b = row_bag(got), row_bag(expected)
    if a != b:
        missing = list((b - a).elements())[:5]
        extra = list((a - b).elements())[:5]
        raise AssertionError(
            f"rows differ: spark {len(got)} vs duckdb {len(expected)}\n"
            f"missing from spark: {missing}\nextra in spark: {extra}"
        )
    return len(got)
