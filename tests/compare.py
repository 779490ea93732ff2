"""Row comparison between Spark results and DuckDB reference SQL."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

TABLES = ["food_records", "landed_files", "dump_manifest", "store_objects", "catalog_vectors", "user_questions"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each table of ``folder`` as a view of the same name."""
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    return repr(tuple(round(x, 4) if isinstance(x, float) else x for x in row))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (math.isinf(a) and a == b)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(actual: list[tuple], expected: list[tuple], ordered: bool = False) -> None:
    """Equal as multisets (or sequences when ``ordered``), doubles to 1e-9 relative."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for a, e in zip(actual, expected):
        assert _close(a, e), f"row {a!r} != expected {e!r}"
