"""Compare a Spark DataFrame with the result of expected SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

RAW_TABLES = ("branches", "products", "product_updates", "sale_records", "landing_lines")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _canon(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("n", float(v), v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)):
        return ("n", float(v), v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_canon(x) for x in v))
    if v is None:
        return ("z",)
    return ("s", str(v))


def _sort_key(row):
    out = []
    for c in row:
        if c[0] == "n":
            f = c[1]
            out.append(("n", "nan" if f != f else round(f, 6)))
        else:
            out.append(c)
    return tuple((x[0], repr(x[1:])) for x in out)


def _same(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == "n":
        x, y = a[1], b[1]
        if isinstance(a[2], decimal.Decimal) and isinstance(b[2], decimal.Decimal):
            return a[2] == b[2]
        if math.isnan(x) and math.isnan(y):
            return True
        if math.isinf(x) or math.isinf(y):
            return x == y
        return math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol)
    if a[0] == "l":
        return len(a[1]) == len(b[1]) and all(_same(x, y) for x, y in zip(a[1], b[1]))
    return a == b


def assert_same_rows(spark_df, con, sql: str, name: str = "") -> None:
    """Row multisets equal: same columns, same count, values equal (floats to 1e-9)."""
    got_cols = spark_df.columns
    rel = con.execute(sql)
    want_cols = [d[0] for d in rel.description]
    assert got_cols == want_cols, f"{name}: columns {got_cols} != {want_cols}"
    want = sorted((tuple(_canon(v) for v in r) for r in rel.fetchall()), key=_sort_key)
    got = sorted((tuple(_canon(v) for v in r) for r in spark_df.collect()), key=_sort_key)
    assert len(got) == len(want), f"{name}: {len(got)} rows != {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        for c, (x, y) in enumerate(zip(g, w)):
            assert _same(x, y), f"{name}: row {i} column {got_cols[c]}: {x} != {y}\n got {g}\n want {w}"
