"""Multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("feed_lines", "feed_files", "feed_clients", "region_lov", "outlet_regions",
          "customer_increments")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = f"{folder}/{name}.parquet"
        if os.path.isdir(path):
            path = f"{path}/*.parquet"
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, str(type(x).__name__), x) for x in row)


def rows_equal(a: list[tuple], b: list[tuple], rel: float = 1e-9) -> tuple[bool, str]:
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    na = sorted((tuple(_norm(x) for x in r) for r in a), key=_key)
    nb = sorted((tuple(_norm(x) for x in r) for r in b), key=_key)
    for i, (x, y) in enumerate(zip(na, nb)):
        if x == y:
            continue
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float) and math.isclose(u, v, rel_tol=rel, abs_tol=1e-6):
                continue
            if u != v:
                return False, f"first difference at sorted row {i}: {x} vs {y}"
    return True, ""


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_matches(df, folder: str, sql: str) -> None:
    cols, got = spark_rows(df)
    ecols, want = duckdb_rows(folder, sql)
    assert cols == ecols, f"columns differ: {cols} vs {ecols}"
    ok, why = rows_equal(got, want)
    assert ok, why
