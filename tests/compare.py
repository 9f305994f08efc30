"""Multiset comparison of a Spark result with reference SQL run in DuckDB."""

from __future__ import annotations

import math
from collections import Counter
from decimal import Decimal

import duckdb

from topupflow.sources.schemas import TABLES


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, Decimal):
        return value.normalize()
    return value


def _rows(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def duckdb_result(base_dir: str, sql: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, _rows(cur.fetchall())


def assert_same_rows(df, base_dir: str, sql: str) -> None:
    """The DataFrame and the SQL give the same columns and the same rows, repeats included."""
    columns, expected = duckdb_result(base_dir, sql)
    assert df.columns == columns, (df.columns, columns)
    actual = _rows(df.collect())
    missing, extra = expected - actual, actual - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} rows extra, e.g. {list(extra)[:3]}")
