"""Helpers shared by the tests: data folders and multiset comparison with DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from pathlib import Path

import duckdb

import spendcrawl.plans

TABLES = ("raw_cities", "raw_addresses", "agent_lines", "search_specs", "page_captures")
SQL_DIR = Path(spendcrawl.plans.__file__).parent / "sql"


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


def folder(name: str) -> str:
    """A data folder under TEST_DATA_DIR, such as ``sf0.01`` or ``odd``."""
    path = data_root() / name
    if not path.is_dir():
        path = data_root().parent / name
    return str(path)


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def duck(folder_path: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        path = Path(folder_path) / f"{table}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, decimal.Decimal):
        return value.normalize()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "tolist"):
        return _norm(value.tolist())
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    return value


def spark_rows(df) -> list:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def duck_rows(folder_path: str, sql: str) -> list:
    con = duck(folder_path)
    try:
        return [tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()]
    finally:
        con.close()


def _key(row):
    return tuple((v is None, repr(v)) for v in row)


def assert_same_rows(actual: list, expected: list) -> None:
    a = sorted(actual, key=_key)
    e = sorted(expected, key=_key)
    if a != e:
        missing = [r for r in e if r not in a][:5]
        extra = [r for r in a if r not in e][:5]
        raise AssertionError(
            f"{len(a)} rows vs {len(e)} expected; missing e.g. {missing}; unexpected e.g. {extra}"
        )
