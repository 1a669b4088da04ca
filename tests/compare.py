"""Order-insensitive comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in os.listdir(data_dir):
        if name.endswith(".parquet"):
            con.execute(
                f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(data_dir, name)}')"
            )
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", v)
    if isinstance(v, decimal.Decimal):
        return ("num", float(v))
    if isinstance(v, int) and not isinstance(v, bool):
        return ("num", float(v))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("bytes", bytes(v))
    if isinstance(v, dict):
        return ("map", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if isinstance(v, (list, tuple)):
        return ("seq", tuple(_norm(x) for x in v))
    if hasattr(v, "asDict"):
        return ("seq", tuple(_norm(x) for x in v))
    return ("v", v)


def _rounded(v):
    """``v`` with six significant digits, to bring rows that differ in the last bits into one order."""
    if isinstance(v, tuple):
        return tuple(_rounded(x) for x in v)
    return f"{v:.6g}" if isinstance(v, float) else v


def normalized(rows) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=lambda r: repr(_rounded(r)))


def same(a, b) -> bool:
    """Equal, but for the last bits of floating-point sums."""
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(same, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12)
    return a == b


def spark_rows(df) -> list:
    return normalized(tuple(r) for r in df.collect())


def duck_rows(data_dir: str, sql: str) -> list:
    return normalized(duck(data_dir).execute(sql).fetchall())


def assert_same(df, data_dir: str, sql: str) -> None:
    got = spark_rows(df)
    want = duck_rows(data_dir, sql)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for a, b in zip(got, want):
        assert same(a, b), f"first difference: spark {a} duckdb {b}"
