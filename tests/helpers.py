"""Comparison helpers shared by the tests."""

from __future__ import annotations

import glob
import os
from decimal import Decimal

import duckdb


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table under ``root`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return Decimal(0) if v == 0 else v.normalize()
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same_rows(got, expected) -> None:
    g, e = normalized(got), normalized(expected)
    missing = [r for r in e if r not in set(g)]
    extra = [r for r in g if r not in set(e)]
    assert g == e, f"missing {missing[:5]} extra {extra[:5]} ({len(g)} vs {len(e)} rows)"
